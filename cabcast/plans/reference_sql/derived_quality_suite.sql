SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'not_null:mart_trip_demand_weather.trip_date' AS check_name, CAST((SELECT count(*) FROM mart_trip_demand_weather WHERE trip_date IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:mart_trip_demand_weather.zone_id' AS check_name, CAST((SELECT count(*) FROM mart_trip_demand_weather WHERE zone_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:mart_trip_demand_weather.trip_count' AS check_name, CAST((SELECT count(*) FROM mart_trip_demand_weather WHERE trip_count IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:mart_trip_demand_weather.avg_temp_f' AS check_name, CAST((SELECT count(*) FROM mart_trip_demand_weather WHERE avg_temp_f IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:mart_hourly_demand_vs_temperature.trip_hour' AS check_name, CAST((SELECT count(*) FROM mart_hourly_demand_vs_temperature WHERE trip_hour IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:mart_hourly_demand_vs_temperature.trip_count' AS check_name, CAST((SELECT count(*) FROM mart_hourly_demand_vs_temperature WHERE trip_count IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:mart_hourly_demand_vs_temperature.temperature_f' AS check_name, CAST((SELECT count(*) FROM mart_hourly_demand_vs_temperature WHERE temperature_f IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:mart_trip_weather_detail.trip_id' AS check_name, CAST((SELECT count(*) FROM mart_trip_weather_detail WHERE trip_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:mart_trip_weather_detail.trip_date' AS check_name, CAST((SELECT count(*) FROM mart_trip_weather_detail WHERE trip_date IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:mart_trip_weather_detail.weather_category' AS check_name, CAST((SELECT count(*) FROM mart_trip_weather_detail WHERE weather_category IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'unique:mart_hourly_demand_vs_temperature.trip_hour' AS check_name, CAST((SELECT count(*) FROM (SELECT trip_hour FROM mart_hourly_demand_vs_temperature WHERE trip_hour IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'unique:mart_trip_weather_detail.trip_id' AS check_name, CAST((SELECT count(*) FROM (SELECT trip_id FROM mart_trip_weather_detail WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'accepted_values:mart_trip_weather_detail.weather_category' AS check_name, CAST((SELECT count(DISTINCT weather_category) FROM mart_trip_weather_detail WHERE weather_category NOT IN ('rainy','freezing','cold','hot','mild')) AS BIGINT) AS failures
UNION ALL SELECT 'missing_days:mart_trip_demand_weather.trip_date' AS check_name, CAST((SELECT count(*) FROM (SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS dd FROM mart_trip_demand_weather) WHERE dd NOT IN (SELECT CAST(trip_date AS DATE) FROM mart_trip_demand_weather)) AS BIGINT) AS failures
)
