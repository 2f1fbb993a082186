SELECT CAST(floor(avg_temp_f / 5) * 5 AS BIGINT) AS bucket_low,
  CAST(CAST(floor(avg_temp_f / 5) * 5 AS BIGINT) AS VARCHAR) || '–' || CAST(CAST(floor(avg_temp_f / 5) * 5 AS BIGINT) + 5 AS VARCHAR) || '°F' AS temp_range,
  CAST(sum(total_trips) AS BIGINT) AS total_trips
FROM daily_demand_weather WHERE avg_temp_f IS NOT NULL GROUP BY 1, 2 ORDER BY 1
