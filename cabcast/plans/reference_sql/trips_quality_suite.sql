SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
SELECT 'not_null:stg_trips.trip_id' AS check_name, CAST((SELECT count(*) FROM stg_trips WHERE trip_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:stg_trips.pickup_datetime' AS check_name, CAST((SELECT count(*) FROM stg_trips WHERE pickup_datetime IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:stg_trips.total_amount' AS check_name, CAST((SELECT count(*) FROM stg_trips WHERE total_amount IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:fct_trips.trip_id' AS check_name, CAST((SELECT count(*) FROM fct_trips WHERE trip_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:dim_pickup_zones.zone_id' AS check_name, CAST((SELECT count(*) FROM dim_pickup_zones WHERE zone_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:dim_pickup_zones.borough' AS check_name, CAST((SELECT count(*) FROM dim_pickup_zones WHERE borough IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:agg_daily_revenue_by_zone.trip_date' AS check_name, CAST((SELECT count(*) FROM agg_daily_revenue_by_zone WHERE trip_date IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:agg_daily_revenue_by_zone.zone_id' AS check_name, CAST((SELECT count(*) FROM agg_daily_revenue_by_zone WHERE zone_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'not_null:agg_daily_revenue_by_zone.trip_count' AS check_name, CAST((SELECT count(*) FROM agg_daily_revenue_by_zone WHERE trip_count IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'unique:stg_trips.trip_id' AS check_name, CAST((SELECT count(*) FROM (SELECT trip_id FROM stg_trips WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'unique:fct_trips.trip_id' AS check_name, CAST((SELECT count(*) FROM (SELECT trip_id FROM fct_trips WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'unique:dim_pickup_zones.zone_id' AS check_name, CAST((SELECT count(*) FROM (SELECT zone_id FROM dim_pickup_zones WHERE zone_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'accepted_values:fct_trips.payment_type' AS check_name, CAST((SELECT count(DISTINCT payment_type) FROM fct_trips WHERE payment_type NOT IN (1,2,3,4,5,6)) AS BIGINT) AS failures
UNION ALL SELECT 'expression:fct_trips.fare_amount' AS check_name, CAST((SELECT count(*) FROM fct_trips WHERE NOT (fare_amount >= 0)) AS BIGINT) AS failures
UNION ALL SELECT 'relationships:fct_trips.pickup_location_id' AS check_name, CAST((SELECT count(*) FROM fct_trips WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT zone_id FROM dim_pickup_zones WHERE zone_id IS NOT NULL)) AS BIGINT) AS failures
)
