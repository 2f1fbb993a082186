SELECT CASE WHEN total_precip_in > 0 THEN 'Rainy' ELSE 'Dry' END AS condition,
  avg(total_trips) AS avg_daily_trips, count(*) AS day_count FROM daily_demand_weather GROUP BY 1
