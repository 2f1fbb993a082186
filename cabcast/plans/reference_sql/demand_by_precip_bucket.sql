SELECT CASE k WHEN 0 THEN '0 (dry)' WHEN 1 THEN '0–0.1"' WHEN 2 THEN '0.1–0.25"' WHEN 3 THEN '0.25–0.5"' ELSE '>0.5"' END AS precip_bucket,
  avg(trip_count) AS avg_trips, CAST(k AS INTEGER) AS sort_key FROM (
  SELECT trip_count, CASE WHEN precipitation_in = 0 THEN 0 WHEN precipitation_in <= 0.1 THEN 1 WHEN precipitation_in <= 0.25 THEN 2
    WHEN precipitation_in <= 0.5 THEN 3 ELSE 4 END AS k FROM mart_hourly_demand_vs_temperature) GROUP BY k ORDER BY k
