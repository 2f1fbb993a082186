SELECT * FROM raw_weather
