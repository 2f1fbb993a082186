, file_counts AS (
    SELECT source_file, count_if(NOT is_rejected) AS rows_loaded, count_if(is_rejected) AS rows_rejected FROM trip_bound GROUP BY 1
    UNION ALL
    SELECT source_file, count_if(len(fields) = 200), count_if(len(fields) <> 200) FROM weather_split GROUP BY 1
),
load_history AS (
    SELECT f.table_name, f.file_name,
        CASE WHEN coalesce(c.rows_rejected, 0) = 0 THEN 'Loaded'
             WHEN coalesce(c.rows_loaded, 0) = 0 THEN 'Load failed'
             ELSE 'Partially loaded' END AS status,
        CAST(f.file_last_modified AS TIMESTAMP) AS file_last_modified, CAST(f.loaded_at AS TIMESTAMP) AS loaded_at,
        CAST(coalesce(c.rows_loaded, 0) AS BIGINT) AS rows_loaded, CAST(coalesce(c.rows_rejected, 0) AS BIGINT) AS rows_rejected
    FROM landed_files f LEFT JOIN file_counts c ON c.source_file = f.file_name
),
clock AS (SELECT CAST(max(loaded_at) AS TIMESTAMP) AS as_of FROM landed_files)
SELECT n.source,
  max(CASE WHEN h.status = 'Loaded' AND h.loaded_at >= c.as_of - INTERVAL 7 DAY AND h.loaded_at <= c.as_of THEN h.file_last_modified END) AS last_load
FROM (VALUES ('trips', 'yellow_taxi'), ('weather', 'hourly_lga')) n(source, table_name) CROSS JOIN clock c
LEFT JOIN load_history h ON h.table_name = n.table_name GROUP BY 1
