SELECT payment_type, count(*) AS n_records FROM fct_trips WHERE payment_type NOT IN (1,2,3,4,5,6) GROUP BY 1
