SELECT CAST(hour(trip_hour) AS INTEGER) AS hour_of_day, CAST(isodow(trip_hour) AS INTEGER) AS day_of_week,
  ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][isodow(trip_hour)] AS day_label, avg(trip_count) AS avg_trips
FROM mart_hourly_demand_vs_temperature GROUP BY 1, 2, 3 ORDER BY 1, 2
