SELECT CAST(hour(t.trip_hour) AS INTEGER) AS hour_of_day, CAST(sum(t.trip_count) AS BIGINT) AS trip_count, max(w.precipitation_in) AS precipitation_in
FROM mart_hourly_demand_vs_temperature t JOIN fct_weather_hourly w ON w.observation_hour = t.trip_hour
WHERE CAST(t.trip_hour AS DATE) = (SELECT min(CAST(t2.trip_hour AS DATE)) FROM mart_hourly_demand_vs_temperature t2
    JOIN fct_weather_hourly w2 ON w2.observation_hour = t2.trip_hour WHERE w2.precipitation_in > 0)
GROUP BY 1 ORDER BY 1
