SELECT zone_id, min(trip_count) AS trip_count, count(*) AS day_count FROM agg_daily_revenue_by_zone GROUP BY 1 HAVING count(DISTINCT trip_count) = 1
