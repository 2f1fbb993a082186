SELECT * FROM stg_weather
