SELECT trip_id, pickup_location_id FROM fct_trips
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT zone_id FROM dim_pickup_zones WHERE zone_id IS NOT NULL)
