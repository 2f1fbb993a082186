SELECT trip_hour, trip_count, temperature_f FROM mart_hourly_demand_vs_temperature ORDER BY 1
