SELECT trip_id, pickup_datetime, total_amount, component_total, difference, tip_share FROM (
  SELECT trip_id, pickup_datetime, total_amount,
    coalesce(fare_amount,0) + coalesce(extra,0) + coalesce(mta_tax,0) + coalesce(tip_amount,0) + coalesce(tolls_amount,0)
      + coalesce(improvement_surcharge,0) + coalesce(congestion_surcharge,0) + coalesce(airport_fee,0) + coalesce(cbd_congestion_fee,0) AS component_total,
    CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount END AS tip_share
  FROM stg_trips) x, LATERAL (SELECT round(coalesce(x.total_amount, 0) - x.component_total, 2) AS difference)
WHERE difference <> 0
