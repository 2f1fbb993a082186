, flows AS (
    SELECT pickup_location_id AS a, dropoff_location_id AS b, count(*) AS n,
        CAST(median(trip_duration_minutes) AS DOUBLE) AS minutes, median(fare_amount) AS fare
    FROM fct_trips GROUP BY 1, 2
)
SELECT f.a AS pickup_location_id, f.b AS dropoff_location_id, p.zone AS pickup_zone, d.zone AS dropoff_zone, f.n AS trip_count,
  f.minutes AS median_duration_minutes, f.fare AS median_fare, coalesce(r.n, 0) AS return_trip_count
FROM flows f LEFT JOIN flows r ON r.a IS NOT DISTINCT FROM f.b AND r.b IS NOT DISTINCT FROM f.a
LEFT JOIN dim_pickup_zones p ON p.zone_id = f.a LEFT JOIN dim_pickup_zones d ON d.zone_id = f.b
