SELECT line_id, accepted, kept[1]::BIGINT AS store, kept[2]::DATE AS week_date,
    kept[3]::DOUBLE AS temperature, kept[4]::DOUBLE AS fuel_price,
    kept[5]::DOUBLE AS markdown1, kept[6]::DOUBLE AS markdown2, kept[7]::DOUBLE AS markdown3,
    kept[8]::DOUBLE AS markdown4, kept[9]::DOUBLE AS markdown5,
    kept[10]::DOUBLE AS cpi, kept[11]::DOUBLE AS unemployment, kept[12]::BOOLEAN AS is_holiday
FROM (SELECT *, CASE WHEN accepted THEN fields END AS kept FROM ${csv_fields})
WHERE file_kind = 'features' AND NOT skipped
