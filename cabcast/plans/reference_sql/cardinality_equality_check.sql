, ca AS (SELECT trip_id, count(*) AS n_records FROM fct_trips GROUP BY 1),
cb AS (SELECT trip_id, count(*) AS n_records FROM mart_trip_weather_detail GROUP BY 1)
SELECT 'a_only' AS which_side, * FROM (SELECT * FROM ca EXCEPT SELECT * FROM cb)
UNION ALL SELECT 'b_only', * FROM (SELECT * FROM cb EXCEPT SELECT * FROM ca)
