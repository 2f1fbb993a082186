SELECT trip_id, fare_amount, payment_type FROM fct_trips WHERE NOT (fare_amount >= 0)
