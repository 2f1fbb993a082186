SELECT source_file, lower_bound, upper_bound, next_lower_bound FROM (
  SELECT source_file, lower_bound, upper_bound,
    lead(lower_bound) OVER (ORDER BY lower_bound, upper_bound, source_file) AS next_lower_bound,
    row_number() OVER (ORDER BY lower_bound DESC, upper_bound DESC, source_file DESC) = 1 AS is_last
  FROM (SELECT source_file, min(tpep_pickup_datetime) AS lower_bound, max(tpep_pickup_datetime) AS upper_bound
        FROM raw_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1))
WHERE NOT (lower_bound < upper_bound) OR (NOT is_last AND NOT (upper_bound <= next_lower_bound))
