SELECT DISTINCT CAST(t.trip_hour AS DATE) AS trip_date
FROM mart_hourly_demand_vs_temperature t JOIN fct_weather_hourly w ON w.observation_hour = t.trip_hour
WHERE w.precipitation_in > 0 ORDER BY 1
