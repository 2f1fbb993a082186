"""Published tables and views, and the queries that publish."""

from pyspark.sql import functions as F

from cabcast.plans import jobs, reports
from cabcast.session import new_run_dir
from cabcast.sources.store import Warehouse


def test_a_frame_can_still_be_read_after_its_table_was_rebuilt(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-store"))
    before = wh.write(spark.range(5), "t")
    after = wh.write(spark.range(9).withColumn("part", F.col("id") % 2), "t", partition_by=["part"])
    assert (before.count(), after.count(), wh.read("t").count()) == (5, 9, 9)
    # A build that fails leaves the last one in force.
    try:
        wh.write(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "t")
    except Exception:
        pass
    assert wh.read("t").count() == 9


def test_a_view_is_read_by_name_without_stored_rows(spark):
    wh, other = (Warehouse(spark, new_run_dir(spark, "test-store")) for _ in range(2))
    wh.publish_view(spark.range(4).withColumn("x", F.lit(1)), "v")
    other.publish_view(spark.range(2), "v")
    assert wh.read_published("v", ["id"]).columns == ["id"] and wh.read_published("v").count() == 4
    assert not wh.exists("v")
    assert spark.newSession().table(f"global_temp.{wh._view('v')}").count() == 4


def test_every_published_column_is_profiled(spark, data_dir):
    found = {(r.model_name, r.column_name): r for r in jobs.data_product_catalog(spark, data_dir).collect()}
    assert len({model for model, _ in found}) == 11
    assert {r.kind for r in found.values() if r.model_name.startswith("stg_")} == {"view"}
    fct = jobs.pipeline(spark, data_dir).fct_trips
    for column in ("trip_id", "passenger_count", "payment_type"):
        row, exact = found["fct_trips", column], fct.agg(F.count("*"), F.count_if(F.col(column).isNull()), F.count_distinct(column)).first()
        assert (row.row_count, row.null_count) == exact[:2]
        assert abs(row.distinct_count - exact[2]) <= max(1, 0.05 * exact[2])


def test_station_months(spark):
    # Made-up readings of two stations; in one hour only one has a temperature.
    rows = [("a", "2026-01-01 00:00", 30.0, 0.1, "-RA"), ("a", "2026-01-01 01:00", 34.0, None, "SN BR"), ("a", "2026-02-01 00:00", None, None, None)]
    rows += [("b", "2026-01-01 00:00", 40.0, 0.0, None), ("b", "2026-01-01 01:00", None, 0.0, "RA")]
    readings = spark.createDataFrame(rows, "station_id string, at string, temperature_f double, precipitation_in double, weather_type string")
    months = reports.station_months(readings.withColumn("observation_hour", F.col("at").cast("timestamp_ntz")), "a").orderBy("station_id", "month_start").collect()
    assert [tuple(r)[2:] for r in months] == [
        (2, 32.0, 30.0, 34.0, 0.1, 1, 1, 1, 0.0), (1, None, None, None, 0.0, 0, 0, 0, None), (2, 40.0, 40.0, 40.0, 0.0, 1, 0, 0, 10.0)
    ]


def test_station_tables_are_found_across_schemas(spark, data_dir):
    p = jobs.pipeline(spark, data_dir)
    found = jobs.station_climate_months(spark, data_dir)
    assert {r.station_id for r in found.collect()} == {r[0] for r in p.raw_weather.select("station").where("station is not null").distinct().collect()}
    own = jobs.dedupe_weather_readings(spark, data_dir)
    assert found.where("station_id = 'USW00014732'").agg(F.sum("observed_hours")).first()[0] == own.count()


def test_profile_of_few_rows_and_of_none(spark):
    df = spark.createDataFrame([(1, "a", 0.0), (1, "A", -0.0), (None, "a ", None)], "n int, s string, d double")
    assert [tuple(r) for r in reports.column_profile(df).collect()] == [("n", 3, 1, 1), ("s", 3, 0, 3), ("d", 3, 1, 1)]
    assert [tuple(r) for r in reports.column_profile(df.where("n > 1")).collect()] == [("n", 0, 0, 0), ("s", 0, 0, 0), ("d", 0, 0, 0)]
