SELECT weather_category, 100.0 * count_if(payment_type = 1) / count(*) AS credit_card_pct,
  100.0 * count_if(payment_type = 2) / count(*) AS cash_pct FROM mart_trip_weather_detail GROUP BY 1 ORDER BY 2 DESC
