SELECT * FROM daily_demand_weather ORDER BY trip_date
