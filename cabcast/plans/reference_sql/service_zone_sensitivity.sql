SELECT weather_category,
  coalesce(avg(CASE WHEN service_zone = 'EWR' THEN trip_count END), 0) AS ewr,
  coalesce(avg(CASE WHEN service_zone = 'Yellow Zone' THEN trip_count END), 0) AS yellow_zone,
  coalesce(avg(CASE WHEN service_zone = 'Boro Zone' THEN trip_count END), 0) AS boro_zone
FROM mart_trip_demand_weather WHERE service_zone IN ('EWR', 'Yellow Zone', 'Boro Zone') GROUP BY 1
