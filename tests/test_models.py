import datetime as dt

from pyspark.sql import functions as F

from cabcast.plans import dashboards, derived, trips, weather
from cabcast.sources.trips_load import bind_trip_rows


def _raw(spark, rows):
    landed = spark.createDataFrame(
        rows,
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "fare_amount double, tip_amount double, total_amount double, PULocationID int, payment_type long, "
        "_source_file string, _load_timestamp timestamp_ntz",
    )
    return bind_trip_rows(landed).rows


def test_staging_filters_and_shares_ids(spark):
    t = dt.datetime(2025, 9, 7, 10, 0, 59)
    later = dt.datetime(2025, 9, 7, 10, 1, 1)
    rows = [
        (2, t, later, 10.0, 1.0, 12.0, 161, 1, "f", t),
        (2, t, later, 10.0, 1.0, 12.0, 161, 1, "f", t),
        (2, t, t, 10.0, 1.0, 12.0, 161, 1, "f", t),
        (2, None, later, 10.0, 1.0, 12.0, 161, 1, "f", t),
        (1, later, t, 10.0, 1.0, 12.0, 161, 1, "f", t),
    ]
    stg = trips.stg_trips(_raw(spark, rows))
    out = stg.collect()
    assert len(out) == 2 and out[0].trip_id == out[1].trip_id
    fct = trips.fct_trips(stg)
    assert fct.columns[4] == "trip_duration_minutes" and "cbd_congestion_fee" not in fct.columns
    assert fct.first().trip_duration_minutes == 1


def test_daily_category_boundaries(spark):
    df = spark.createDataFrame(
        [(0.1, 32.0), (0.1, 50.0), (0.1, 85.0), (0.11, 20.0), (None, None), (0.0, 31.9)], "p double, t double"
    )
    got = [r[0] for r in df.select(derived.daily_weather_category(F.col("p"), F.col("t"))).collect()]
    assert got == ["cold", "mild", "hot", "rainy", "mild", "freezing"]


def test_hourly_category_boundaries(spark):
    df = spark.createDataFrame([(0.0, 32.0), (0.0, 45.0), (0.0, 75.0), (None, None), (0.001, 90.0)], "p double, t double")
    got = [r[0] for r in df.select(derived.hourly_weather_category(F.col("p"), F.col("t"))).collect()]
    assert got == ["cold", "mild", "mild", "mild", "rainy"]


def test_stg_weather_units_and_station(spark):
    raw = spark.createDataFrame(
        [
            ("USW00014732", "LGA", "2025-09-01T10:51:00", "10", "1", None, "T", "50", "254", "BKN:07", None),
            ("USW00014732", "LGA", "2025-09-01T11:51:00", "-5.5", "0", None, "25.4", None, None, "FEW:02", None),
            ("USW00014732", "LGA", "2025-09-01T12:51:00", "1", "0", None, "0.3s", None, None, None, None),
            ("USW00014732", "LGA", "2025-09-31T12:51:00", "1", "0", None, "0", None, None, None, None),
            ("OTHER", "X", "2025-09-01T12:51:00", "1", "0", None, "0", None, None, None, None),
        ],
        "station string, station_name string, date string, temperature string, wind_speed string, wind_gust string, "
        "precipitation string, relative_humidity string, snow_depth string, sky_condition string, pres_wx_mw1 string",
    ).withColumn("_load_timestamp", F.lit(None).cast("timestamp_ntz"))
    rows = weather.stg_weather(raw).orderBy("observation_timestamp").collect()
    assert len(rows) == 3
    assert rows[0].temperature_f == 50.0 and rows[0].precipitation_in == 0.001 and rows[0].snow_depth_in == 10.0
    assert abs(rows[0].wind_speed_mph - 2.23694) < 1e-12
    assert rows[1].precipitation_in == 1.0 and rows[2].precipitation_in is None
    assert rows[0].observation_hour == dt.datetime(2025, 9, 1, 10)


def test_daily_weather_zero_precip_and_lowest_tied_sky(spark):
    h = dt.datetime(2025, 9, 1, 1)
    hourly = spark.createDataFrame(
        [("S", "n", h, 50.0, None, None, None, "OVC", None), ("S", "n", h, 60.0, None, None, None, "BKN", None)],
        "station_id string, station_name string, observation_hour timestamp_ntz, temperature_f double, "
        "relative_humidity_pct double, wind_speed_mph double, precipitation_in double, sky_conditions string, weather_type string",
    )
    row = weather.agg_daily_weather(hourly).first()
    assert row.total_precip_in == 0.0 and row.dominant_sky_condition == "BKN" and row.avg_temp_f == 55.0


def test_trip_detail_keeps_trips_without_weather(spark):
    sunday = dt.datetime(2025, 9, 7, 10, 5)
    fct = spark.createDataFrame(
        [("a", sunday, 1, 1, 0.0, 1.0, 1.0, 3, 2.0), ("b", sunday.replace(hour=11), 1, 2, 10.0, 2.0, 1.0, 3, 13.0)],
        "trip_id string, pickup_datetime timestamp_ntz, pickup_location_id long, payment_type long, fare_amount double, "
        "tip_amount double, trip_distance double, trip_duration_minutes long, total_amount double",
    )
    hourly = spark.createDataFrame(
        [("S", "n", dt.datetime(2025, 9, 7, 10), 80.0, 50.0, 3.0, 0.0, "CLR", None)],
        "station_id string, station_name string, observation_hour timestamp_ntz, temperature_f double, "
        "relative_humidity_pct double, wind_speed_mph double, precipitation_in double, sky_conditions string, weather_type string",
    )
    rows = {r.trip_id: r for r in derived.mart_trip_weather_detail(fct, hourly).collect()}
    assert rows["a"].tip_rate is None and rows["a"].weather_category == "hot" and rows["a"].day_of_week == 7
    assert rows["b"].temperature_f is None and rows["b"].weather_category == "mild" and rows["b"].tip_rate == 0.2


def test_dashboard_edges(spark):
    daily = spark.createDataFrame([(-0.5, 10), (30.0, 5), (None, 7)], "avg_temp_f double, total_trips long")
    b = dashboards.trips_by_temperature_bucket(daily).collect()
    assert [(r.bucket_low, r.temp_range, r.total_trips) for r in b] == [(-5, "-5–0°F", 10), (30, "30–35°F", 5)]
    mart = spark.createDataFrame([("X", 10, 0.5), ("X", 20, 0.2), ("Y", 4, 0.0)], "borough string, trip_count long, total_precip_in double")
    s = {r.borough: r for r in dashboards.borough_weather_sensitivity(mart).collect()}
    assert s["X"].dry == 0.0 and s["X"].delta_pct is None and s["Y"].rainy == 0.0 and s["Y"].delta_pct == -100.0
    hm = spark.createDataFrame([(0.0, 1), (0.1, 2), (0.25, 3), (0.5, 4), (None, 5), (0.51, 6)], "precipitation_in double, trip_count long")
    bands = [(r.sort_key, r.avg_trips) for r in dashboards.demand_by_precip_bucket(hm).collect()]
    assert bands == [(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0), (4, 5.5)]
    t = spark.createDataFrame([(51.0, 10.0), (40.0, 3.0), (40.0, 10.0)], "t double, v double")
    fl = [r[0] for r in t.select(dashboards.feels_like(F.col("t"), F.col("v"))).collect()]
    assert fl[0] == 51.0 and fl[1] == 40.0 and fl[2] < 40.0
