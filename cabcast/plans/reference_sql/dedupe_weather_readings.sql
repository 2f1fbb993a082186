SELECT station_id, observation_hour, station_name, temperature_f, relative_humidity_pct, wind_speed_mph,
  precipitation_in, sky_conditions, weather_type FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, observation_hour ORDER BY observation_timestamp DESC NULLS LAST,
    _load_timestamp DESC NULLS LAST, station_id DESC NULLS LAST, station_name DESC NULLS LAST, observation_hour DESC NULLS LAST,
    temperature_f DESC NULLS LAST, relative_humidity_pct DESC NULLS LAST, wind_speed_mph DESC NULLS LAST,
    precipitation_in DESC NULLS LAST, sky_conditions DESC NULLS LAST, weather_type DESC NULLS LAST) AS rn
  FROM stg_weather) WHERE rn = 1
