SELECT weather_category, avg(avg_tip) AS avg_tip, avg(CASE WHEN avg_fare > 0 THEN avg_tip / avg_fare END) AS avg_tip_rate
FROM mart_trip_demand_weather GROUP BY 1 ORDER BY 3 DESC
