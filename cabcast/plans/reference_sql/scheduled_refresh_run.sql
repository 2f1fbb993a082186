SELECT 'fct_trips' AS table_name, (SELECT count(*) FROM fct_trips) AS row_count
UNION ALL SELECT 'dim_pickup_zones', (SELECT count(*) FROM dim_pickup_zones)
UNION ALL SELECT 'agg_daily_revenue_by_zone', (SELECT count(*) FROM agg_daily_revenue_by_zone)
UNION ALL SELECT 'fct_weather_hourly', (SELECT count(*) FROM fct_weather_hourly)
UNION ALL SELECT 'dim_weather_stations', (SELECT count(*) FROM (SELECT DISTINCT station_id, station_name FROM stg_weather))
UNION ALL SELECT 'agg_daily_weather', (SELECT count(*) FROM agg_daily_weather)
UNION ALL SELECT 'mart_trip_demand_weather', (SELECT count(*) FROM mart_trip_demand_weather)
UNION ALL SELECT 'mart_hourly_demand_vs_temperature', (SELECT count(*) FROM mart_hourly_demand_vs_temperature)
UNION ALL SELECT 'mart_trip_weather_detail', (SELECT count(*) FROM mart_trip_weather_detail)
