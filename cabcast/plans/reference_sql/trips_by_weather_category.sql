SELECT weather_category, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM daily_demand_weather GROUP BY 1 ORDER BY 2 DESC
