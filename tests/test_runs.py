"""Runs over a landing folder that changes: loads, reports, the incremental fact and its repair."""

import pytest
from pyspark.sql import functions as F

from cabcast.plans import jobs
from cabcast.sources import raw_store

TABLES = ("trip_records", "weather_lines", "landed_files", "taxi_zones")


@pytest.fixture
def landing(spark, data_dir, tmp_path):
    """The smallest landing folder, where one trip file is not listed as landed."""
    unlisted = spark.read.parquet(f"{data_dir}/trip_records.parquet").agg(F.min("_source_file")).first()[0]
    for name in TABLES:
        rows = spark.read.parquet(f"{data_dir}/{name}.parquet")
        if name == "landed_files":
            rows = rows.where(F.col("file_name") != unlisted)
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_reports_read_no_landed_row_once_loaded(spark, landing, monkeypatch):
    trips = jobs.trip_file_load(spark, landing).count()
    jobs.weather_file_load(spark, landing)
    # One more landed file; only a load looks for it.
    more = spark.read.parquet(f"{landing}/trip_records.parquet").limit(3).withColumn("_source_file", F.lit("trips/more.parquet"))
    more.write.mode("append").parquet(f"{landing}/trip_records.parquet")
    history = jobs.load_history(spark, landing)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "trip_records" not in plan and "raw_yellow_taxi/" not in plan.replace("__loaded_files", "")
    assert jobs.pipeline(spark, landing).raw_trips.count() == trips
    assert jobs.trip_file_load(spark, landing).count() == trips + 3
    # Nothing has landed since: the landed rows are not even counted.
    monkeypatch.setattr(raw_store, "store_rows", None)
    monkeypatch.setattr(raw_store, "_last_loads", None)
    assert jobs.trip_file_load(spark, landing).count() == trips + 3


def test_the_load_history_counts_what_the_raw_tables_hold(spark, landing):
    history = {r.file_name: (r.rows_loaded, r.rows_rejected) for r in jobs.load_history(spark, landing).collect()}
    p = jobs.pipeline(spark, landing)
    stored = dict(p.raw_trips.unionByName(p.raw_weather, allowMissingColumns=True).groupBy("source_file").count().collect())
    bad = dict(jobs.trip_rejected_rows(spark, landing).groupBy("source_file").count().collect())
    bad |= dict(jobs.weather_rejected_lines(spark, landing).groupBy("source_file").count().collect())
    assert history == {f: (stored.get(f, 0), bad.get(f, 0)) for f in history}
