SELECT CAST(sum(total_trips) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue,
  avg(avg_temp_f) AS avg_temp_f, sum(total_precip_in) AS total_precip_in FROM daily_demand_weather
