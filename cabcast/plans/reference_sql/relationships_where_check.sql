SELECT trip_id, dropoff_location_id FROM fct_trips
WHERE payment_type IN (1,2,3,4,5,6) AND dropoff_location_id IS NOT NULL
  AND dropoff_location_id NOT IN (SELECT zone_id FROM dim_pickup_zones WHERE service_zone <> 'N/A' AND zone_id IS NOT NULL)
