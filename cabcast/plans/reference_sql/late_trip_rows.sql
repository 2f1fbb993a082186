, batch_marks AS (
    SELECT _load_timestamp,
        row_number() OVER (ORDER BY _load_timestamp) AS batch_no,
        coalesce(max(batch_max) OVER (ORDER BY _load_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                 TIMESTAMP '1900-01-01 00:00:00') AS mark
    FROM (SELECT _load_timestamp, max(pickup_datetime) AS batch_max FROM fct_trips GROUP BY 1)
),
tagged AS (
    SELECT f.*, m.batch_no, m.mark, (m.batch_no = 1 OR f.pickup_datetime > m.mark) AS admitted
    FROM fct_trips f JOIN batch_marks m USING (_load_timestamp)
),
fct_incremental AS (
    SELECT trip_id, vendor_id, pickup_datetime, dropoff_datetime, trip_duration_minutes, passenger_count, trip_distance,
        rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra,
        mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, total_amount, _load_timestamp
    FROM tagged WHERE admitted
)
, first_admit AS (SELECT trip_id, min(batch_no) AS fa FROM tagged WHERE admitted GROUP BY 1)
SELECT t.trip_id, t.vendor_id, t.pickup_datetime, t.dropoff_datetime, t.pickup_location_id, t.total_amount, t._load_timestamp,
  t.mark AS high_water_mark
FROM tagged t LEFT JOIN first_admit a ON a.trip_id = t.trip_id
WHERE NOT t.admitted AND (a.fa IS NULL OR a.fa >= t.batch_no)
