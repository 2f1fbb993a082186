SELECT pickup_location_id,
  count(DISTINCT dropoff_location_id) FILTER (trip_distance <= 2) AS zones_within_2_miles,
  count(DISTINCT dropoff_location_id) FILTER (trip_distance <= 5) AS zones_within_5_miles,
  count(DISTINCT dropoff_location_id) FILTER (trip_distance <= 10) AS zones_within_10_miles,
  count(DISTINCT dropoff_location_id) FILTER (trip_distance <= 20) AS zones_within_20_miles
FROM fct_trips GROUP BY 1
