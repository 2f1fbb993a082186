SELECT zone_name, borough, CAST(sum(trip_count) AS BIGINT) AS trip_count, sum(total_revenue) AS total_revenue
FROM agg_daily_revenue_by_zone GROUP BY 1, 2 ORDER BY trip_count DESC, zone_name ASC NULLS LAST, borough ASC NULLS LAST LIMIT 10
