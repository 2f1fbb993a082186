SELECT trip_id, count(*) AS n_records FROM stg_trips WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
