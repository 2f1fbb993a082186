SELECT source_file,
  CASE WHEN vendorid_in IS NOT NULL AND vendorid IS NULL THEN 'vendorid'
       WHEN length(store_and_fwd_flag) > 1 THEN 'store_and_fwd_flag' END AS column_name,
  CASE WHEN vendorid_in IS NOT NULL AND vendorid IS NULL THEN CAST(vendorid_in AS VARCHAR)
       WHEN length(store_and_fwd_flag) > 1 THEN store_and_fwd_flag END AS bad_value,
  tpep_pickup_datetime
FROM trip_bound WHERE is_rejected
