"""Invariants of the jobs over the smallest landed tables."""

from pyspark.sql import functions as F

from cabcast.plans import jobs
from cabcast.plans.pipeline import Pipeline


def test_load_partitions_the_input(spark, data_dir):
    p = Pipeline(spark, data_dir)
    n_in = p.trip_records.count()
    assert p.trip_load.rows.count() + p.trip_load.rejected.count() == n_in
    data_lines = p.weather_lines.where("line_number != 1").count()
    assert p.weather_load.rows.count() + p.weather_load.rejected.count() == data_lines


def fingerprint(df):
    """Row count and an order-free sum of row hashes, computed on one side alone."""
    return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()


def same_bag(a, b):
    return fingerprint(a) == fingerprint(b)


def test_stored_raw_tables_equal_lazy_binding(spark, data_dir):
    lazy = Pipeline(spark, data_dir)
    stored = jobs.pipeline(spark, data_dir)
    assert same_bag(stored.raw_trips, lazy.raw_trips)
    assert same_bag(stored.raw_weather, lazy.raw_weather)


def test_daily_zone_counts_sum_to_fact_rows(spark, data_dir):
    p = Pipeline(spark, data_dir)
    total = p.agg_daily_revenue_by_zone.agg(F.sum("trip_count")).first()[0]
    assert total == p.fct_trips.count()


def test_flagship_keys_unique_and_categories_known(spark, data_dir):
    mart = jobs.flagship(spark, data_dir)
    assert mart.count() > 0
    assert mart.groupBy("trip_date", "zone_id").count().where("count > 1").count() == 0
    cats = {r[0] for r in mart.select("weather_category").distinct().collect()}
    assert cats <= {"rainy", "freezing", "cold", "hot", "mild"}


def test_detail_mart_rows_follow_weather_pairs(spark, data_dir):
    p = Pipeline(spark, data_dir)
    per_hour = p.fct_weather_hourly.groupBy("observation_hour").count()
    fct = p.fct_trips.withColumn("h", F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz"))
    expected = fct.join(per_hour, fct.h == per_hour.observation_hour, "left").select(
        F.sum(F.coalesce("count", F.lit(1)))
    ).first()[0]
    assert p.mart_trip_weather_detail.count() == expected


def test_suites_report_every_check(spark, data_dir):
    assert jobs.trips_quality_suite(spark, data_dir).count() == 15
    assert jobs.weather_quality_suite(spark, data_dir).count() == 12
