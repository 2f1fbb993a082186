SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY _load_timestamp DESC NULLS LAST,
  vendor_id DESC NULLS LAST, pickup_datetime DESC NULLS LAST, dropoff_datetime DESC NULLS LAST, passenger_count DESC NULLS LAST,
  trip_distance DESC NULLS LAST, rate_code_id DESC NULLS LAST, store_and_fwd_flag DESC NULLS LAST, pickup_location_id DESC NULLS LAST,
  dropoff_location_id DESC NULLS LAST, payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST, extra DESC NULLS LAST,
  mta_tax DESC NULLS LAST, tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST, improvement_surcharge DESC NULLS LAST,
  total_amount DESC NULLS LAST, congestion_surcharge DESC NULLS LAST, airport_fee DESC NULLS LAST, cbd_congestion_fee DESC NULLS LAST) AS rn
  FROM stg_trips) WHERE rn = 1
