SELECT source_file, count(passenger_count) / count(*) AS non_null_share, count(*) AS n_records FROM raw_trips
GROUP BY 1 HAVING count(passenger_count) / count(*) < 0.95 OR count(passenger_count) / count(*) > 1
