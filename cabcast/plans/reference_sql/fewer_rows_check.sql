SELECT coalesce(a.d, b.d) AS trip_date, a.n AS count_a, b.n AS count_b,
  CASE WHEN a.n IS NULL OR b.n IS NULL THEN 0 WHEN a.n > b.n THEN a.n - b.n WHEN a.n = b.n THEN 1 ELSE 0 END AS row_count_delta
FROM (SELECT CAST(trip_date AS DATE) AS d, count(*) AS n FROM agg_daily_revenue_by_zone GROUP BY 1) a
FULL JOIN (SELECT CAST(pickup_datetime AS DATE) AS d, count(*) AS n FROM fct_trips GROUP BY 1) b ON a.d = b.d
