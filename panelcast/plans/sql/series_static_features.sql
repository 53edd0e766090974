SELECT store || '_' || dept AS unique_id, store, dept,
    CASE store_type WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 END AS type_code, store_size,
    CASE WHEN stores.store IS NULL THEN 'unknown_store' WHEN type_code IS NULL THEN 'bad_type' ELSE 'ok' END AS status
FROM (SELECT DISTINCT store, dept FROM ${weekly_panel}) LEFT JOIN stores USING (store)
