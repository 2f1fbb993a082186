SELECT d AS missing_date FROM (
  SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS d FROM mart_trip_demand_weather)
WHERE d NOT IN (SELECT CAST(trip_date AS DATE) FROM mart_trip_demand_weather)
