SELECT line_id, accepted, kept[1]::BIGINT AS store, kept[2]::BIGINT AS dept, kept[3]::DATE AS week_date,
    kept[4]::DOUBLE AS weekly_sales, kept[5]::BOOLEAN AS is_holiday
FROM (SELECT *, CASE WHEN accepted THEN fields END AS kept FROM ${csv_fields})
WHERE file_kind = 'train' AND NOT skipped
