SELECT s.date_hour, count(w.observation_hour) AS n_reports
FROM (SELECT unnest(generate_series(TIMESTAMP '2025-09-01 00:00:00', TIMESTAMP '2026-01-31 23:00:00', INTERVAL 1 HOUR)) AS date_hour) s
LEFT JOIN fct_weather_hourly w ON w.observation_hour = s.date_hour GROUP BY 1
