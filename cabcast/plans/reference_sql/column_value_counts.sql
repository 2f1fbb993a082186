SELECT value, n_records, row_number() OVER (ORDER BY n_records DESC, value ASC NULLS LAST) AS value_rank FROM (
  SELECT sky_conditions AS value, count(*) AS n_records FROM fct_weather_hourly GROUP BY 1)
