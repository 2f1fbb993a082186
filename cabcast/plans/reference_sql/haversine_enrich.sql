SELECT trip_id, pickup_location_id, dropoff_location_id, trip_distance,
  2 * 3961.0 * asin(sqrt(pow(sin((radians(d.latitude) - radians(p.latitude)) / 2), 2)
      + cos(radians(p.latitude)) * cos(radians(d.latitude)) * pow(sin((radians(d.longitude) - radians(p.longitude)) / 2), 2))) AS great_circle_distance
FROM fct_trips f LEFT JOIN zone_centroids p ON p.LocationID = f.pickup_location_id LEFT JOIN zone_centroids d ON d.LocationID = f.dropoff_location_id
