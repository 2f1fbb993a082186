SELECT CAST(hour(trip_hour) AS INTEGER) AS hour_of_day, avg(trip_count) AS avg_trips FROM mart_hourly_demand_vs_temperature GROUP BY 1 ORDER BY 1
