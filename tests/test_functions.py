import datetime as dt

from pyspark.sql import functions as F

from cabcast.functions import (
    epoch_micros,
    haversine,
    minute_boundaries,
    parse_iso_local,
    strict_number,
    surrogate_key,
    trunc_hour,
    url_host,
    url_parameter,
    url_path,
)


def test_minute_boundaries(spark):
    df = spark.createDataFrame(
        [("2024-01-01 10:00:59", "2024-01-01 10:01:01"), ("2024-01-01 10:00:01", "2024-01-01 10:00:59")],
        "a string, b string",
    ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert [r[0] for r in df.select(minute_boundaries("a", "b")).collect()] == [1, 0]


def test_time_helpers_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2024-03-10 02:30:00.000001' as ts")
        row = df.select(epoch_micros("ts").alias("us"), trunc_hour("ts").alias("h")).first()
        assert row.us == 1710037800000001
        assert row.h == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_iso_local(spark):
    texts = ["2025-09-30T10:51:00", "2025-09-31T10:51:00", "2025-09-30 10:51:00", "2025-09-30T10:51:00Z", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_local("t")).collect()]
    assert got == [dt.datetime(2025, 9, 30, 10, 51), None, None, None, None]


def test_strict_number(spark):
    texts = ["25.4", "-1.5", "0.3s", "NaN", "1.5d", "", " 2", "7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_number("t")).collect()]
    assert got == [25.4, -1.5, None, None, None, None, None, 7.0]


def test_surrogate_key_known_hashes(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "x string, y string, z string")
    got = [r[0] for r in df.select(surrogate_key("x", "y", "z")).collect()]
    assert got == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    row = df.select(haversine("a", "b", "c", "d").alias("mi"), haversine("a", "b", "c", "d", "km").alias("km")).first()
    assert round(row.mi) == 267 and round(row.km) == 430


def test_url_parts(spark):
    urls = [
        "https://www.example.com/some/page?utm_source=news&x=1",
        "android-app://com.example.app/path",
        "example.com?ref=x",
        "http://host.org",
        "https://a.io/p#frag?xref=2&ref=3",
        None,
    ]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    rows = df.select(url_host("u"), url_path("u"), url_parameter("u", "utm_source"), url_parameter("u", "ref")).collect()
    assert [r[0] for r in rows] == ["www.example.com", "com.example.app", "example.com", "host.org", "a.io", None]
    assert [r[1] for r in rows] == ["some/page", "/com.example.app/path", "", "host.org", "p#frag", None]
    assert [r[2] for r in rows] == ["news", None, None, None, None, None]
    assert [r[3] for r in rows] == [None, None, "x", None, "2", None]
