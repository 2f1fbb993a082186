, spans AS (SELECT min(pickup_datetime) AS lo, max(pickup_datetime) AS hi FROM fct_trips),
periods AS (
    SELECT k.kind, CAST(unnest(generate_series(date_trunc(k.kind, lo), date_trunc(k.kind, hi), k.step)) AS DATE) AS start
    FROM spans, (VALUES ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH), ('quarter', INTERVAL 3 MONTH), ('year', INTERVAL 1 YEAR)) k(kind, step)
)
SELECT kind AS period_type, start AS period_start,
  (SELECT count(*) FROM fct_trips WHERE date_trunc(kind, pickup_datetime) = start) AS trip_count,
  coalesce((SELECT sum(total_amount) FROM fct_trips WHERE date_trunc(kind, pickup_datetime) = start), 0) AS total_revenue,
  (SELECT avg(avg_temp_f) FROM agg_daily_weather WHERE date_trunc(kind, weather_date) = start) AS avg_temp_f,
  (SELECT sum(total_precip_in) FROM agg_daily_weather WHERE date_trunc(kind, weather_date) = start) AS total_precip_in
FROM periods
