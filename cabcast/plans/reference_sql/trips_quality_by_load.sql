, loads AS (SELECT DISTINCT _load_timestamp AS t FROM stg_trips),
found AS (
    SELECT t, (SELECT count(*) FROM stg_trips WHERE _load_timestamp IS NOT DISTINCT FROM t) AS tested_rows, unnest([
        {'name': 'not_null:stg_trips.trip_id', 'n': (SELECT count(*) FROM stg_trips WHERE _load_timestamp IS NOT DISTINCT FROM t AND trip_id IS NULL)},
        {'name': 'not_null:stg_trips.pickup_datetime', 'n': (SELECT count(*) FROM stg_trips WHERE _load_timestamp IS NOT DISTINCT FROM t AND pickup_datetime IS NULL)},
        {'name': 'not_null:stg_trips.total_amount', 'n': (SELECT count(*) FROM stg_trips WHERE _load_timestamp IS NOT DISTINCT FROM t AND total_amount IS NULL)},
        {'name': 'not_null:fct_trips.trip_id', 'n': (SELECT count(*) FROM fct_trips WHERE _load_timestamp IS NOT DISTINCT FROM t AND trip_id IS NULL)},
        {'name': 'unique:stg_trips.trip_id', 'n': (SELECT count(*) FROM (SELECT trip_id, _load_timestamp AS l FROM stg_trips GROUP BY 1, 2 HAVING count(trip_id) > 1) WHERE l IS NOT DISTINCT FROM t)},
        {'name': 'unique:fct_trips.trip_id', 'n': (SELECT count(*) FROM (SELECT trip_id, _load_timestamp AS l FROM fct_trips GROUP BY 1, 2 HAVING count(trip_id) > 1) WHERE l IS NOT DISTINCT FROM t)},
        {'name': 'accepted_values:fct_trips.payment_type', 'n': (SELECT count(DISTINCT payment_type) FROM fct_trips WHERE _load_timestamp IS NOT DISTINCT FROM t AND payment_type NOT BETWEEN 1 AND 6)},
        {'name': 'expression:fct_trips.fare_amount', 'n': (SELECT count(*) FROM fct_trips WHERE _load_timestamp IS NOT DISTINCT FROM t AND fare_amount < 0)},
        {'name': 'relationships:fct_trips.pickup_location_id', 'n': (SELECT count(*) FROM fct_trips f ANTI JOIN dim_pickup_zones z ON z.zone_id = f.pickup_location_id WHERE _load_timestamp IS NOT DISTINCT FROM t AND pickup_location_id IS NOT NULL)}
    ]) AS c FROM loads
)
SELECT t AS _load_timestamp, c.name AS check_name, tested_rows, c.n AS failures, CASE WHEN c.n = 0 THEN 'pass' ELSE 'fail' END AS status FROM found
