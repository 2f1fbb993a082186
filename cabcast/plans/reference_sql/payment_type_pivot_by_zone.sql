SELECT pickup_location_id,
  CAST(count_if(payment_type = 0) AS BIGINT) AS pay_0, CAST(count_if(payment_type = 1) AS BIGINT) AS pay_1, CAST(count_if(payment_type = 2) AS BIGINT) AS pay_2,
  CAST(count_if(payment_type = 3) AS BIGINT) AS pay_3, CAST(count_if(payment_type = 4) AS BIGINT) AS pay_4, CAST(count_if(payment_type = 5) AS BIGINT) AS pay_5,
  CAST(count_if(payment_type = 6) AS BIGINT) AS pay_6, count(*) AS trips FROM fct_trips GROUP BY 1
