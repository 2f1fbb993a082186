SELECT trip_date, CAST(sum(trip_count) AS BIGINT) AS trip_count, sum(total_revenue) AS total_revenue, avg(avg_fare) AS avg_fare
FROM agg_daily_revenue_by_zone GROUP BY 1 ORDER BY 1
