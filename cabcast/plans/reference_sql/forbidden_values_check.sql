SELECT rate_code_id, count(*) AS n_records FROM stg_trips WHERE rate_code_id IN (99) GROUP BY 1
