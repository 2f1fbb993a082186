SELECT bucket,
  CASE WHEN bucket = 0 THEN NULL WHEN bucket = 21 THEN 100.0 ELSE (bucket - 1) * 5.0 END::DOUBLE AS lower_bound,
  CASE WHEN bucket = 0 THEN 0.0 WHEN bucket = 21 THEN NULL ELSE bucket * 5.0 END::DOUBLE AS upper_bound,
  count(*) AS trip_count FROM (
  SELECT CAST(CASE WHEN fare_amount < 0 THEN 0 WHEN fare_amount >= 100 THEN 21 ELSE floor(fare_amount / 5) + 1 END AS BIGINT) AS bucket
  FROM fct_trips WHERE fare_amount IS NOT NULL) GROUP BY 1
