SELECT trip_date, avg_wind_mph, avg_temp_f, total_trips,
  CASE WHEN avg_temp_f <= 50 AND avg_wind_mph > 3
       THEN 35.74 + 0.6215 * avg_temp_f - 35.75 * pow(avg_wind_mph, 0.16) + 0.4275 * avg_temp_f * pow(avg_wind_mph, 0.16)
       ELSE avg_temp_f END AS feels_like_f
FROM (SELECT trip_date, avg(avg_wind_mph) AS avg_wind_mph, avg(avg_temp_f) AS avg_temp_f, CAST(sum(trip_count) AS BIGINT) AS total_trips
      FROM mart_trip_demand_weather GROUP BY 1) ORDER BY 1
