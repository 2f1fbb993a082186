SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'not_null:stg_weather.station_id' AS check_name, CAST((SELECT count(*) FROM stg_weather WHERE station_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:stg_weather.observation_hour' AS check_name, CAST((SELECT count(*) FROM stg_weather WHERE observation_hour IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:fct_weather_hourly.station_id' AS check_name, CAST((SELECT count(*) FROM fct_weather_hourly WHERE station_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:fct_weather_hourly.observation_hour' AS check_name, CAST((SELECT count(*) FROM fct_weather_hourly WHERE observation_hour IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:fct_weather_hourly.temperature_f' AS check_name, CAST((SELECT count(*) FROM fct_weather_hourly WHERE temperature_f IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:dim_weather_stations.station_id' AS check_name, CAST((SELECT count(*) FROM (SELECT DISTINCT station_id, station_name FROM stg_weather) WHERE station_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:agg_daily_weather.weather_date' AS check_name, CAST((SELECT count(*) FROM agg_daily_weather WHERE weather_date IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:agg_daily_weather.station_id' AS check_name, CAST((SELECT count(*) FROM agg_daily_weather WHERE station_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:agg_daily_weather.avg_temp_f' AS check_name, CAST((SELECT count(*) FROM agg_daily_weather WHERE avg_temp_f IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'unique:dim_weather_stations.station_id' AS check_name, CAST((SELECT count(*) FROM (SELECT station_id FROM (SELECT DISTINCT station_id, station_name FROM stg_weather) WHERE station_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'unique_combination:fct_weather_hourly.station_id+observation_hour' AS check_name, CAST((SELECT count(*) FROM (SELECT station_id, observation_hour FROM fct_weather_hourly GROUP BY 1, 2 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'accepted_range:fct_weather_hourly.temperature_f' AS check_name, CAST((SELECT count(*) FROM fct_weather_hourly WHERE temperature_f < -30 OR temperature_f > 120) AS BIGINT) AS failures
)
