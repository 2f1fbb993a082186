UNPIVOT (SELECT weather_date, station_id, avg_temp_f, min_temp_f, max_temp_f, total_precip_in, avg_humidity_pct, avg_wind_mph FROM agg_daily_weather)
ON avg_temp_f, min_temp_f, max_temp_f, total_precip_in, avg_humidity_pct, avg_wind_mph INTO NAME field_name VALUE value
