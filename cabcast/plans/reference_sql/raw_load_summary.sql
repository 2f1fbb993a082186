SELECT 'yellow_taxi' AS table_name, count(*) AS row_count, max(_load_timestamp) AS last_load FROM raw_trips
UNION ALL SELECT 'hourly_lga', count(*), max(_load_timestamp) FROM raw_weather
