SELECT station_id, observation_hour, temperature_f FROM fct_weather_hourly WHERE temperature_f < -30 OR temperature_f > 120
