import datetime as dt

from pyspark.sql import functions as F

from cabcast.sources.trips_load import bind_trip_rows
from cabcast.sources.weather_load import parse_weather_lines

T0 = dt.datetime(2025, 9, 1, 8, 0)
T1 = dt.datetime(2025, 9, 1, 8, 12)


def _landed(spark, rows):
    return spark.createDataFrame(
        rows,
        "VendorID double, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, store_and_fwd_flag string, PULocationID int, fare_amount double, "
        "_source_file string, _load_timestamp timestamp_ntz",
    )


def test_trip_rows_bind_by_name_round_and_reject(spark):
    landed = _landed(
        spark,
        [
            (2.5, T0, T1, 1.0, "N", 161, 10.0, "trips/a.parquet", T1),
            (1.0, T0, T1, 2.0, "N ", 161, 10.0, "trips/a.parquet", T1),
            (float("nan"), T0, T1, 2.0, "n", 7, 5.0, "trips/a.parquet", T1),
            (None, None, T1, None, None, None, None, "trips/a.parquet", T1),
        ],
    )
    files = spark.createDataFrame([("trips/a.parquet", T0)], "file_name string, loaded_at timestamp_ntz")
    load = bind_trip_rows(landed, files)
    rows = load.rows.orderBy("vendorid").collect()
    assert len(rows) == 2
    assert rows[1].vendorid == 3  # 2.5 rounds half away from zero
    assert rows[1]._load_timestamp == T0 and rows[1].source_file == "trips/a.parquet"
    assert rows[0].ratecodeid is None and rows[0].cbd_congestion_fee is None
    rejected = {(r.column_name, r.bad_value) for r in load.rejected.collect()}
    assert rejected == {("store_and_fwd_flag", "N "), ("vendorid", "NaN")}
    counts = load.file_counts().first()
    assert (counts.rows_loaded, counts.rows_rejected) == (2, 2)


def _line(fields):
    return "|".join(fields)


def test_weather_lines_split_quotes_tokens_and_rejects(spark):
    good = [f"f{i}" for i in range(1, 201)]
    good[0], good[1], good[2] = "USW00014732", '"LAGUARDIA, A|P"', "2025-09-01T00:51:00"
    good[11], good[53], good[149] = "M", "T", ""
    short = good[:120]
    lines = [
        ("weather/a.psv", 1, "header|line"),
        ("weather/a.psv", 2, _line(good)),
        ("weather/a.psv", 3, _line(short)),
    ]
    df = spark.createDataFrame(lines, "source_file string, line_number long, line string")
    load = parse_weather_lines(df)
    rows = load.rows.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.station_name == "LAGUARDIA, A|P"
    assert r.temperature is None and r.precipitation == "T" and r.sky_condition is None
    assert r.wind_speed == "f42" and r.pres_wx_mw1 == "f72" and r.snow_depth == "f126"
    bad = load.rejected.collect()
    assert [(b.line_number, b.field_count) for b in bad] == [(3, 120)]
