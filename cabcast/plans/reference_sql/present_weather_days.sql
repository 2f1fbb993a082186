SELECT day AS weather_date, count(DISTINCT observation_hour) AS observed_hours,
  count(DISTINCT observation_hour) FILTER (WHERE weather_type LIKE '%RA%') AS rain_hours,
  count(DISTINCT observation_hour) FILTER (WHERE weather_type LIKE '%SN%') AS snow_hours,
  count(DISTINCT observation_hour) FILTER (WHERE weather_type LIKE '%BR%') AS mist_hours,
  coalesce(any_value(trips), 0) AS trip_count
FROM (SELECT *, CAST(observation_hour AS DATE) AS day FROM fct_weather_hourly)
LEFT JOIN (SELECT CAST(pickup_datetime AS DATE) AS day, count(*) AS trips FROM fct_trips GROUP BY 1) USING (day) GROUP BY 1
