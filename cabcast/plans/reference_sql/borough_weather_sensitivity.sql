SELECT borough, rainy, dry, CASE WHEN dry <> 0 THEN (rainy - dry) / dry * 100 END AS delta_pct FROM (
  SELECT borough,
    coalesce(avg(CASE WHEN total_precip_in > 0 THEN trip_count END), 0) AS rainy,
    coalesce(avg(CASE WHEN total_precip_in > 0 THEN NULL ELSE trip_count END), 0) AS dry
  FROM mart_trip_demand_weather GROUP BY 1) ORDER BY delta_pct NULLS LAST
