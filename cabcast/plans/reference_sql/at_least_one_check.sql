SELECT pickup_location_id, count(*) AS n_records FROM fct_trips GROUP BY 1 HAVING count(passenger_count) = 0
