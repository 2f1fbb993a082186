, codes AS (
    SELECT 'vendorid' AS c, CAST(vendorid AS VARCHAR) AS v, _load_timestamp AS t FROM raw_trips
    UNION ALL SELECT 'ratecodeid', CAST(ratecodeid AS VARCHAR), _load_timestamp FROM raw_trips
    UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag, _load_timestamp FROM raw_trips
    UNION ALL SELECT 'payment_type', CAST(payment_type AS VARCHAR), _load_timestamp FROM raw_trips
    UNION ALL SELECT 'sky_condition', sky_condition, _load_timestamp FROM raw_weather
    UNION ALL SELECT 'pres_wx_mw1', pres_wx_mw1, _load_timestamp FROM raw_weather
),
named AS (SELECT unnest(['vendorid', 'ratecodeid', 'store_and_fwd_flag', 'payment_type', 'sky_condition', 'pres_wx_mw1']) AS c)
SELECT n.c AS column_name, k.v AS value, count(k.v) AS n_records, min(k.t) AS first_load, max(k.t) AS last_load,
  row_number() OVER (PARTITION BY n.c ORDER BY min(k.t) NULLS LAST, k.v) AS arrival_rank
FROM named n LEFT JOIN (SELECT * FROM codes WHERE v IS NOT NULL) k ON k.c = n.c GROUP BY n.c, k.v
