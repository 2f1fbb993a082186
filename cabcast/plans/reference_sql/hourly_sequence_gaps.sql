SELECT station_id, observation_hour, previous_hour FROM (
  SELECT station_id, observation_hour, lag(observation_hour) OVER (PARTITION BY station_id ORDER BY observation_hour) AS previous_hour
  FROM fct_weather_hourly WHERE observation_hour IS NOT NULL)
WHERE previous_hour IS NOT NULL AND observation_hour <> previous_hour + INTERVAL 1 HOUR
