, once AS (SELECT DISTINCT * EXCLUDE (_load_timestamp) FROM stg_trips),
fees AS (
    UNPIVOT (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start, vendor_id,
        CAST(mta_tax AS DECIMAL(18, 2)) AS mta_tax, CAST(improvement_surcharge AS DECIMAL(18, 2)) AS improvement_surcharge,
        CAST(congestion_surcharge AS DECIMAL(18, 2)) AS congestion_surcharge, CAST(airport_fee AS DECIMAL(18, 2)) AS airport_fee,
        CAST(cbd_congestion_fee AS DECIMAL(18, 2)) AS cbd_congestion_fee FROM once)
    ON mta_tax, improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee INTO NAME fee_name VALUE amount
)
SELECT month_start, vendor_id, fee_name, count(*) FILTER (amount > 0) AS charged_trips, count(*) FILTER (amount < 0) AS refunded_trips,
    CAST(sum(amount) AS DECIMAL(18, 2)) AS amount_due
FROM fees WHERE amount <> 0 GROUP BY ALL
