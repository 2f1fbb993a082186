SELECT station_id, observation_hour, count(*) AS n_records FROM fct_weather_hourly GROUP BY 1, 2 HAVING count(*) > 1
