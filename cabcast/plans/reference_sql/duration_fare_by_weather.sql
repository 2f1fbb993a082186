SELECT weather_category, avg(avg_duration_minutes) AS avg_duration_minutes, avg(avg_fare) AS avg_fare
FROM mart_trip_demand_weather GROUP BY 1 ORDER BY 2 DESC
