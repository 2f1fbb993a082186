SELECT CAST(hour(t.trip_hour) AS INTEGER) AS hour_of_day,
  avg(CASE WHEN w.precipitation_in > 0 THEN t.trip_count END) AS raining,
  avg(CASE WHEN w.precipitation_in > 0 THEN NULL ELSE t.trip_count END) AS not_raining
FROM mart_hourly_demand_vs_temperature t JOIN fct_weather_hourly w ON w.observation_hour = t.trip_hour
WHERE CAST(t.trip_hour AS DATE) IN (SELECT DISTINCT CAST(trip_date AS DATE) FROM mart_trip_demand_weather WHERE total_precip_in > 0)
GROUP BY 1 ORDER BY 1
