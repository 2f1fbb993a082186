SELECT CAST(sum(trip_count) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue, avg(avg_fare) AS avg_fare FROM (
SELECT trip_date, sum(trip_count) AS trip_count, sum(total_revenue) AS total_revenue, avg(avg_fare) AS avg_fare
FROM agg_daily_revenue_by_zone GROUP BY 1)
