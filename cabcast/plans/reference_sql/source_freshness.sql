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
SELECT table_name, max_loaded_at,
  CAST(floor((epoch_us(as_of) - epoch_us(max_loaded_at)) / 1000000) AS BIGINT) AS age_seconds,
  CASE WHEN max_loaded_at IS NULL THEN 'error'
       WHEN floor((epoch_us(as_of) - epoch_us(max_loaded_at)) / 1000000) > 24 * 3600 THEN 'error'
       WHEN floor((epoch_us(as_of) - epoch_us(max_loaded_at)) / 1000000) > 6 * 3600 THEN 'warn'
       ELSE 'pass' END AS status
FROM (
  SELECT 'yellow_taxi' AS table_name, (SELECT max(_load_timestamp) FROM raw_trips WHERE _load_timestamp <= (SELECT as_of FROM clock)) AS max_loaded_at
  UNION ALL
  SELECT 'hourly_lga', (SELECT max(_load_timestamp) FROM raw_weather WHERE _load_timestamp <= (SELECT as_of FROM clock))
) CROSS JOIN clock
