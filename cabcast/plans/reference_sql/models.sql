-- The model chain, written independently in plain SQL (DuckDB dialect) over the
-- landed tables trip_records, weather_lines, landed_files and taxi_zones.
-- Each reference query appends its final SELECT to these common tables.
WITH
trip_bound AS (
    SELECT
        TRY_CAST(round(t.VendorID) AS BIGINT) AS vendorid,
        t.VendorID AS vendorid_in,
        CAST(t.tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
        CAST(t.tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
        TRY_CAST(round(t.passenger_count) AS BIGINT) AS passenger_count,
        CAST(t.trip_distance AS DOUBLE) AS trip_distance,
        TRY_CAST(round(t.RatecodeID) AS BIGINT) AS ratecodeid,
        t.store_and_fwd_flag,
        CAST(t.PULocationID AS BIGINT) AS pulocationid,
        CAST(t.DOLocationID AS BIGINT) AS dolocationid,
        TRY_CAST(round(t.payment_type) AS BIGINT) AS payment_type,
        CAST(t.fare_amount AS DOUBLE) AS fare_amount,
        CAST(t.extra AS DOUBLE) AS extra,
        CAST(t.mta_tax AS DOUBLE) AS mta_tax,
        CAST(t.tip_amount AS DOUBLE) AS tip_amount,
        CAST(t.tolls_amount AS DOUBLE) AS tolls_amount,
        CAST(t.improvement_surcharge AS DOUBLE) AS improvement_surcharge,
        CAST(t.total_amount AS DOUBLE) AS total_amount,
        CAST(t.congestion_surcharge AS DOUBLE) AS congestion_surcharge,
        CAST(t.Airport_fee AS DOUBLE) AS airport_fee,
        CAST(t.cbd_congestion_fee AS DOUBLE) AS cbd_congestion_fee,
        CAST(f.loaded_at AS TIMESTAMP) AS _load_timestamp,
        t._source_file AS source_file,
        (t.VendorID IS NOT NULL AND TRY_CAST(round(t.VendorID) AS BIGINT) IS NULL)
            OR (t.passenger_count IS NOT NULL AND TRY_CAST(round(t.passenger_count) AS BIGINT) IS NULL)
            OR (t.RatecodeID IS NOT NULL AND TRY_CAST(round(t.RatecodeID) AS BIGINT) IS NULL)
            OR (t.payment_type IS NOT NULL AND TRY_CAST(round(t.payment_type) AS BIGINT) IS NULL)
            OR coalesce(length(t.store_and_fwd_flag) > 1, false) AS is_rejected
    FROM trip_records t
    LEFT JOIN landed_files f ON f.file_name = t._source_file
),
raw_trips AS (
    SELECT * EXCLUDE (vendorid_in, is_rejected) FROM trip_bound WHERE NOT is_rejected
),
stg_trips AS (
    SELECT
        md5(concat_ws('-',
            coalesce(CAST(vendorid AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            CAST(epoch_us(tpep_pickup_datetime) AS VARCHAR),
            CAST(epoch_us(tpep_dropoff_datetime) AS VARCHAR))) AS trip_id,
        vendorid AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        passenger_count, trip_distance,
        ratecodeid AS rate_code_id,
        store_and_fwd_flag,
        pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id,
        payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
        cbd_congestion_fee, _load_timestamp
    FROM raw_trips
    WHERE tpep_pickup_datetime IS NOT NULL
      AND tpep_dropoff_datetime IS NOT NULL
      AND tpep_dropoff_datetime > tpep_pickup_datetime
),
fct_trips AS (
    SELECT
        trip_id, vendor_id, pickup_datetime, dropoff_datetime,
        CAST(datediff('minute', pickup_datetime, dropoff_datetime) AS BIGINT) AS trip_duration_minutes,
        passenger_count, trip_distance, rate_code_id, store_and_fwd_flag,
        pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra,
        mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
        airport_fee, total_amount, _load_timestamp
    FROM stg_trips
),
dim_pickup_zones AS (
    SELECT CAST(LocationID AS BIGINT) AS zone_id, Borough AS borough, Zone AS zone, service_zone
    FROM taxi_zones
),
agg_daily_revenue_by_zone AS (
    SELECT
        date_trunc('day', f.pickup_datetime) AS trip_date,
        f.pickup_location_id AS zone_id,
        z.zone AS zone_name, z.borough, z.service_zone,
        count(*) AS trip_count,
        sum(f.total_amount) AS total_revenue,
        avg(f.fare_amount) AS avg_fare,
        avg(f.tip_amount) AS avg_tip,
        avg(f.trip_distance) AS avg_distance_miles,
        avg(f.trip_duration_minutes) AS avg_duration_minutes
    FROM fct_trips f
    LEFT JOIN dim_pickup_zones z ON z.zone_id = f.pickup_location_id
    GROUP BY 1, 2, 3, 4, 5
),
weather_split AS (
    SELECT
        w.source_file, w.line_number,
        regexp_extract_all('|' || w.line, '\|("(?:[^"]|"")*"|[^|]*)', 1) AS fields
    FROM weather_lines w
    WHERE w.line_number <> 1
),
weather_fields AS (
    SELECT
        source_file, line_number,
        list_transform(fields, lambda x: CASE
            WHEN regexp_replace(x, '^"(.*)"$', '\1') IN ('', 'NULL', 'null', 'M') THEN NULL
            ELSE regexp_replace(x, '^"(.*)"$', '\1') END) AS f
    FROM weather_split
    WHERE len(fields) = 200
),
raw_weather AS (
    SELECT
        f[1] AS station, f[2] AS station_name, f[3] AS date, f[12] AS temperature,
        f[42] AS wind_speed, f[48] AS wind_gust, f[54] AS precipitation,
        f[60] AS relative_humidity, f[126] AS snow_depth, f[150] AS sky_condition,
        f[72] AS pres_wx_mw1,
        CAST(l.loaded_at AS TIMESTAMP) AS _load_timestamp,
        wf.source_file, wf.line_number
    FROM weather_fields wf
    LEFT JOIN landed_files l ON l.file_name = wf.source_file
),
weather_typed AS (
    SELECT
        station AS station_id, station_name,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END AS observation_timestamp,
        CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(temperature AS DOUBLE) END AS t_c,
        CASE WHEN regexp_full_match(relative_humidity, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(relative_humidity AS DOUBLE) END AS rh,
        CASE WHEN regexp_full_match(wind_speed, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(wind_speed AS DOUBLE) END AS ws,
        CASE WHEN regexp_full_match(wind_gust, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(wind_gust AS DOUBLE) END AS wg,
        CASE WHEN precipitation = 'T' THEN -1.0
             WHEN regexp_full_match(precipitation, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(precipitation AS DOUBLE) END AS pr,
        CASE WHEN regexp_full_match(snow_depth, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(snow_depth AS DOUBLE) END AS sd,
        sky_condition, pres_wx_mw1, _load_timestamp
    FROM raw_weather
    WHERE station = 'USW00014732'
),
stg_weather AS (
    SELECT
        station_id, station_name, observation_timestamp,
        date_trunc('hour', observation_timestamp) AS observation_hour,
        t_c * 9 / 5 + 32 AS temperature_f,
        rh AS relative_humidity_pct,
        ws * 2.23694 AS wind_speed_mph,
        wg * 2.23694 AS wind_gust_mph,
        CASE WHEN pr = -1.0 THEN 0.001 ELSE pr / 25.4 END AS precipitation_in,
        sd / 25.4 AS snow_depth_in,
        sky_condition AS sky_conditions,
        pres_wx_mw1 AS weather_type,
        _load_timestamp
    FROM weather_typed
    WHERE observation_timestamp IS NOT NULL
),
fct_weather_hourly AS (
    SELECT station_id, station_name, observation_hour, temperature_f, relative_humidity_pct,
           wind_speed_mph, precipitation_in, sky_conditions, weather_type
    FROM stg_weather
),
sky_counts AS (
    SELECT date_trunc('day', observation_hour) AS weather_date, station_id, sky_conditions, count(*) AS n
    FROM fct_weather_hourly WHERE sky_conditions IS NOT NULL
    GROUP BY 1, 2, 3
),
sky_mode AS (
    SELECT weather_date, station_id, arg_min(sky_conditions, (-n, sky_conditions)) AS dominant_sky_condition
    FROM sky_counts GROUP BY 1, 2
),
agg_daily_weather AS (
    SELECT
        d.weather_date, d.station_id, d.avg_temp_f, d.min_temp_f, d.max_temp_f, d.total_precip_in,
        d.avg_humidity_pct, d.avg_wind_mph, s.dominant_sky_condition
    FROM (
        SELECT
            date_trunc('day', observation_hour) AS weather_date, station_id,
            avg(temperature_f) AS avg_temp_f, min(temperature_f) AS min_temp_f, max(temperature_f) AS max_temp_f,
            sum(coalesce(precipitation_in, 0)) AS total_precip_in,
            avg(relative_humidity_pct) AS avg_humidity_pct, avg(wind_speed_mph) AS avg_wind_mph
        FROM fct_weather_hourly GROUP BY 1, 2
    ) d
    LEFT JOIN sky_mode s ON s.weather_date = d.weather_date AND s.station_id = d.station_id
),
mart_trip_demand_weather AS (
    SELECT
        z.*,
        w.avg_temp_f, w.min_temp_f, w.max_temp_f, w.total_precip_in, w.avg_humidity_pct,
        w.avg_wind_mph, w.dominant_sky_condition,
        CASE WHEN w.total_precip_in > 0.1 THEN 'rainy'
             WHEN w.max_temp_f < 32 THEN 'freezing'
             WHEN w.max_temp_f < 50 THEN 'cold'
             WHEN w.max_temp_f >= 85 THEN 'hot'
             ELSE 'mild' END AS weather_category
    FROM agg_daily_revenue_by_zone z
    JOIN agg_daily_weather w ON w.weather_date = z.trip_date
),
hourly_trips AS (
    SELECT date_trunc('hour', pickup_datetime) AS trip_hour, count(*) AS trip_count,
           avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance_miles
    FROM fct_trips GROUP BY 1
),
mart_hourly_demand_vs_temperature AS (
    SELECT h.trip_hour, h.trip_count, h.avg_fare, h.avg_distance_miles, w.temperature_f,
           w.precipitation_in, w.relative_humidity_pct, w.wind_speed_mph, w.sky_conditions
    FROM hourly_trips h JOIN fct_weather_hourly w ON w.observation_hour = h.trip_hour
),
mart_trip_weather_detail AS (
    SELECT
        f.trip_id, f.pickup_datetime, CAST(f.pickup_datetime AS DATE) AS trip_date,
        CAST(hour(f.pickup_datetime) AS INTEGER) AS pickup_hour,
        CAST(isodow(f.pickup_datetime) AS INTEGER) AS day_of_week,
        f.pickup_location_id, f.payment_type, f.fare_amount, f.tip_amount,
        CASE WHEN f.fare_amount > 0 THEN f.tip_amount / f.fare_amount END AS tip_rate,
        f.trip_distance, f.trip_duration_minutes, f.total_amount,
        w.temperature_f, w.precipitation_in, w.wind_speed_mph, w.relative_humidity_pct,
        CASE WHEN w.precipitation_in > 0 THEN 'rainy'
             WHEN w.temperature_f < 32 THEN 'freezing'
             WHEN w.temperature_f < 45 THEN 'cold'
             WHEN w.temperature_f > 75 THEN 'hot'
             ELSE 'mild' END AS weather_category
    FROM fct_trips f
    LEFT JOIN fct_weather_hourly w ON w.observation_hour = date_trunc('hour', f.pickup_datetime)
),
daily_demand_weather AS (
    SELECT trip_date, CAST(sum(trip_count) AS BIGINT) AS total_trips, sum(total_revenue) AS total_revenue,
           avg(avg_temp_f) AS avg_temp_f, sum(total_precip_in) AS total_precip_in,
           max(total_precip_in) AS daily_precip_in, max(weather_category) AS weather_category
    FROM mart_trip_demand_weather GROUP BY 1
)
