SELECT avg(avg_temp_f) AS avg_temp_f, sum(total_precip_in) AS total_precip_in, avg(avg_wind_mph) AS avg_wind_mph FROM agg_daily_weather
