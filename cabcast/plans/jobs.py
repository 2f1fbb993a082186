"""Runnable jobs: each takes a Spark session and a landing folder and returns a DataFrame.

A job reads the landed tables (``trip_records``, ``weather_lines``,
``landed_files``, ``taxi_zones`` as Parquet under the folder), builds the
models it needs and, where the model is a stored table, writes it to the
warehouse under the shared folder and returns it read back by name.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.numbers import safe_add, safe_divide
from cabcast.functions.time import add_hours, epoch_micros, trunc_month
from cabcast.functions.urls import url_host, url_parameter, url_path
from cabcast.operators import checks, tables
from cabcast.plans import dashboards, derived, projects, quality, refresh, reports, trips, weather
from cabcast.plans.pipeline import Pipeline
from cabcast.plans.trips import FCT_TRIP_COLUMNS
from cabcast.session import NULL_PARTITION, new_run_dir, partition_values, shared_dir, written_in_place
from cabcast.sources import incremental, landing, ledger, raw_store, schemas
from cabcast.sources.store import Warehouse


# Version of the stored table layout; a new layout gets new folders.
WAREHOUSE_LAYOUT = "v4"


def warehouse_for(spark: SparkSession, base: str) -> Warehouse:
    """The warehouse that holds the stored tables built from one landing folder."""
    key = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:16]
    return Warehouse(spark, f"{shared_dir(spark)}/cabcast/warehouse-{WAREHOUSE_LAYOUT}/{key}")


# --------------------------------------------------------------------------- loading


def pipeline(spark: SparkSession, base: str) -> Pipeline:
    """Models over a landing folder, reading the raw tables stored in its warehouse."""
    return Pipeline(spark, base, warehouse_for(spark, base))


def trip_file_load(spark: SparkSession, base: str) -> DataFrame:
    """Load newly landed trip files into the raw trips table and return the table."""
    p = pipeline(spark, base)
    p.load_trips()
    return p.raw_trips


def trip_rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine of landed trip rows whose values do not fit the raw schema."""
    p = pipeline(spark, base)
    p.load_trips()
    return raw_store.trip_quarantine(p.warehouse)


def weather_file_load(spark: SparkSession, base: str) -> DataFrame:
    """Load newly landed weather files into the raw weather table and return the table."""
    p = pipeline(spark, base)
    p.load_weather()
    return p.raw_weather


def weather_rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine of weather lines that do not split into 200 fields."""
    p = pipeline(spark, base)
    p.load_weather()
    return raw_store.weather_quarantine(p.warehouse)


def _history(p: Pipeline) -> DataFrame:
    return ledger.load_history(p.landed_files, *p.file_counts())


def load_history(spark: SparkSession, base: str) -> DataFrame:
    """Per-file load ledger with status and loaded / rejected row counts."""
    return _history(pipeline(spark, base))


def recent_load_gate(spark: SparkSession, base: str, as_of=None, hours: int = 6) -> DataFrame:
    """Per raw table, whether a fully successful load happened in the hours before ``as_of``.

    Without ``as_of`` the run's clock is the latest load time in the ledger.
    """
    p = pipeline(spark, base)
    t = ledger.last_load_time(p.landed_files) if as_of is None else as_of
    return ledger.recent_load_gate(_history(p), t, hours)


def last_load_by_source(spark: SparkSession, base: str, as_of=None, days: int = 7) -> DataFrame:
    """Latest landing time of a fully loaded file per source over the last ``days``."""
    p = pipeline(spark, base)
    t = ledger.last_load_time(p.landed_files) if as_of is None else as_of
    return ledger.last_load_by_source(_history(p), t, days)


def raw_load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Row count and latest load time of both raw tables."""
    p = pipeline(spark, base)
    return ledger.raw_load_summary(p.raw_trips, p.raw_weather)


def source_freshness(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Pass / warn / error freshness of both raw sources at ``as_of``."""
    p = pipeline(spark, base)
    t = ledger.last_load_time(p.landed_files) if as_of is None else as_of
    return ledger.source_freshness(p.raw_trips, p.raw_weather, t)


# --------------------------------------------------------------------------- trip models


def stg_trips(spark: SparkSession, base: str) -> DataFrame:
    """Staged trips (a view: not stored)."""
    return pipeline(spark, base).stg_trips


def store_fct_trips(wh: Warehouse, fct: DataFrame) -> DataFrame:
    """Overwrite the stored fact in full, partitioned by pickup date."""
    stored = fct.withColumn("pickup_date", F.to_date("pickup_datetime"))
    return wh.write(stored, "fct_trips", partition_by=["pickup_date"]).select(*FCT_TRIP_COLUMNS)


def fct_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trip fact built in full and stored partitioned by pickup date."""
    p = pipeline(spark, base)
    wh = p.warehouse
    return store_fct_trips(wh, p.fct_trips)


def dim_pickup_zones(spark: SparkSession, base: str) -> DataFrame:
    """Pickup-zone dimension from the zone lookup, stored in full."""
    p = pipeline(spark, base)
    wh = p.warehouse
    return wh.write(p.dim_pickup_zones, "dim_pickup_zones")


def agg_daily_revenue_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Daily zone revenue mart, stored in full."""
    p = pipeline(spark, base)
    wh = p.warehouse
    return wh.write(p.agg_daily_revenue_by_zone, "agg_daily_revenue_by_zone")


# --------------------------------------------------------------------------- weather models


def stg_weather(spark: SparkSession, base: str) -> DataFrame:
    """Staged weather of the station (a view: not stored)."""
    return pipeline(spark, base).stg_weather


def fct_weather_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly weather fact, stored in full."""
    p = pipeline(spark, base)
    wh = p.warehouse
    return wh.write(p.fct_weather_hourly, "fct_weather_hourly")


def dim_weather_stations(spark: SparkSession, base: str) -> DataFrame:
    """Weather station dimension, stored in full."""
    p = pipeline(spark, base)
    wh = p.warehouse
    return wh.write(p.dim_weather_stations, "dim_weather_stations")


def agg_daily_weather(spark: SparkSession, base: str) -> DataFrame:
    """Daily weather summary, stored in full."""
    p = pipeline(spark, base)
    wh = p.warehouse
    return wh.write(p.agg_daily_weather, "agg_daily_weather")


# --------------------------------------------------------------------------- cross-domain marts


def mart_trip_demand_weather(spark: SparkSession, base: str) -> DataFrame:
    """Flagship mart: publish both daily marts, read them by name, join and store."""
    p = pipeline(spark, base)
    wh = p.warehouse
    wh.write(p.agg_daily_revenue_by_zone, "agg_daily_revenue_by_zone")
    wh.write(p.agg_daily_weather, "agg_daily_weather")
    mart = derived.mart_trip_demand_weather(
        wh.read_published("agg_daily_revenue_by_zone"), wh.read_published("agg_daily_weather")
    )
    return wh.write(mart, "mart_trip_demand_weather")


def mart_hourly_demand_vs_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Hourly demand against the hour's weather, stored in full."""
    p = pipeline(spark, base)
    wh = p.warehouse
    return wh.write(p.mart_hourly_demand_vs_temperature, "mart_hourly_demand_vs_temperature")


def mart_trip_weather_detail(spark: SparkSession, base: str) -> DataFrame:
    """Trip-level weather mart, stored in full."""
    p = pipeline(spark, base)
    wh = p.warehouse
    return wh.write(p.mart_trip_weather_detail, "mart_trip_weather_detail")


def flagship(spark: SparkSession, base: str) -> DataFrame:
    """The flagship mart as one lazy plan over the stored raw tables; no mart is written."""
    return pipeline(spark, base).mart_trip_demand_weather


# --------------------------------------------------------------------------- dashboards


def daily_trip_trend(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.daily_trip_trend(pipeline(spark, base).agg_daily_revenue_by_zone)


def trip_kpis(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.trip_kpis(daily_trip_trend(spark, base))


def top_zones(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return dashboards.top_zones(pipeline(spark, base).agg_daily_revenue_by_zone, n)


def daily_weather_trend(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.daily_weather_trend(pipeline(spark, base).agg_daily_weather)


def weather_kpis(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.weather_kpis(daily_weather_trend(spark, base))


def daily_demand_weather(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.daily_demand_weather(pipeline(spark, base).mart_trip_demand_weather)


def combined_kpis(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.combined_kpis(daily_demand_weather(spark, base))


def trips_by_weather_category(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.trips_by_weather_category(daily_demand_weather(spark, base))


def hourly_demand_series(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.hourly_demand_series(pipeline(spark, base).mart_hourly_demand_vs_temperature)


def trips_by_temperature_bucket(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.trips_by_temperature_bucket(daily_demand_weather(spark, base))


def rainy_vs_dry_days(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.rainy_vs_dry_days(daily_demand_weather(spark, base))


def demand_by_hour_of_day(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.demand_by_hour_of_day(pipeline(spark, base).mart_hourly_demand_vs_temperature)


def raining_vs_not_by_hour(spark: SparkSession, base: str) -> DataFrame:
    p = pipeline(spark, base)
    return dashboards.raining_vs_not_by_hour(
        p.mart_hourly_demand_vs_temperature, p.fct_weather_hourly, p.mart_trip_demand_weather
    )


def rainy_days(spark: SparkSession, base: str) -> DataFrame:
    p = pipeline(spark, base)
    return dashboards.rainy_days(p.mart_hourly_demand_vs_temperature, p.fct_weather_hourly)


def day_drilldown(spark: SparkSession, base: str, day=None) -> DataFrame:
    """One day's hourly trips and precipitation; by default the first rainy day."""
    p = pipeline(spark, base)
    if day is None:
        day = dashboards.rainy_days(p.mart_hourly_demand_vs_temperature, p.fct_weather_hourly).agg(
            F.min("trip_date")
        ).scalar()
    return dashboards.day_drilldown(p.mart_hourly_demand_vs_temperature, p.fct_weather_hourly, day)


def demand_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.demand_heatmap(pipeline(spark, base).mart_hourly_demand_vs_temperature)


def borough_weather_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.borough_weather_sensitivity(pipeline(spark, base).mart_trip_demand_weather)


def tip_rate_by_weather(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.tip_rate_by_weather(pipeline(spark, base).mart_trip_demand_weather)


def duration_fare_by_weather(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.duration_fare_by_weather(pipeline(spark, base).mart_trip_demand_weather)


def demand_by_precip_bucket(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.demand_by_precip_bucket(pipeline(spark, base).mart_hourly_demand_vs_temperature)


def service_zone_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.service_zone_sensitivity(pipeline(spark, base).mart_trip_demand_weather)


def payment_mix_by_weather(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.payment_mix_by_weather(pipeline(spark, base).mart_trip_weather_detail)


def wind_chill_vs_demand(spark: SparkSession, base: str) -> DataFrame:
    return dashboards.wind_chill_vs_demand(pipeline(spark, base).mart_trip_demand_weather)


# --------------------------------------------------------------------------- data-quality suites


def _trip_models(p: Pipeline) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Build and store the trip models the way a run does; staging stays a view."""
    wh = p.warehouse
    fct = store_fct_trips(wh, p.fct_trips)
    dim = wh.write(p.dim_pickup_zones, "dim_pickup_zones")
    daily = wh.write(trips.agg_daily_revenue_by_zone(fct, dim), "agg_daily_revenue_by_zone")
    return p.stg_trips, fct, dim, daily


def _weather_models(p: Pipeline) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    wh = p.warehouse
    hourly = wh.write(p.fct_weather_hourly, "fct_weather_hourly")
    stations = wh.write(p.dim_weather_stations, "dim_weather_stations")
    daily = wh.write(weather.agg_daily_weather(hourly), "agg_daily_weather")
    return p.stg_weather, hourly, stations, daily


def _derived_models(p: Pipeline, trip_models, weather_models) -> tuple[DataFrame, DataFrame, DataFrame]:
    wh = p.warehouse
    _, fct, _, daily_zone = trip_models
    _, hourly, _, daily_weather = weather_models
    demand = wh.write(derived.mart_trip_demand_weather(daily_zone, daily_weather), "mart_trip_demand_weather")
    by_hour = wh.write(derived.mart_hourly_demand_vs_temperature(fct, hourly), "mart_hourly_demand_vs_temperature")
    detail = wh.write(derived.mart_trip_weather_detail(fct, hourly), "mart_trip_weather_detail")
    return demand, by_hour, detail


def trips_quality_suite(spark: SparkSession, base: str) -> DataFrame:
    """The trip domain's declared tests on freshly built models; failures per test."""
    p = pipeline(spark, base)
    return quality.run_suite(quality.trips_suite(*_trip_models(p)), p.warehouse, "trips_quality")


def weather_quality_suite(spark: SparkSession, base: str) -> DataFrame:
    """The weather domain's declared tests on freshly built models; failures per test."""
    p = pipeline(spark, base)
    return quality.run_suite(quality.weather_suite(*_weather_models(p)), p.warehouse, "weather_quality")


def derived_quality_suite(spark: SparkSession, base: str) -> DataFrame:
    """The cross-domain marts' declared tests and the no-missing-day test."""
    p = pipeline(spark, base)
    marts = _derived_models(p, _trip_models(p), _weather_models(p))
    return quality.run_suite(quality.derived_suite(*marts), p.warehouse, "derived_quality")


# --------------------------------------------------------------------------- single checks


def check_missing_days(spark: SparkSession, base: str) -> DataFrame:
    """Calendar days without a row in the flagship mart, between its first and last day."""
    return checks.check_missing_days(pipeline(spark, base).mart_trip_demand_weather, "trip_date")


def duplicate_trip_ids(spark: SparkSession, base: str) -> DataFrame:
    """Staged trip ids found in more than one row."""
    return checks.check_unique(pipeline(spark, base).stg_trips, "trip_id")


def orphan_pickup_zones(spark: SparkSession, base: str) -> DataFrame:
    """Fact trips whose pickup zone is not in the zone dimension."""
    p = pipeline(spark, base)
    return checks.check_relationships(p.fct_trips, "pickup_location_id", p.dim_pickup_zones, "zone_id").select(
        "trip_id", "pickup_location_id"
    )


def invalid_payment_types(spark: SparkSession, base: str) -> DataFrame:
    """Payment types outside the accepted codes, with counts."""
    return checks.check_accepted_values(pipeline(spark, base).fct_trips, "payment_type", quality.PAYMENT_TYPES)


def negative_fares(spark: SparkSession, base: str) -> DataFrame:
    """Fact trips breaking ``fare_amount >= 0``."""
    return checks.check_expression(pipeline(spark, base).fct_trips, ">= 0", col="fare_amount").select(
        "trip_id", "fare_amount", "payment_type"
    )


def temperature_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Hourly weather rows outside -30 to 120 degrees Fahrenheit."""
    lo, hi = quality.TEMPERATURE_RANGE_F
    return checks.check_accepted_range(pipeline(spark, base).fct_weather_hourly, "temperature_f", lo, hi).select(
        "station_id", "observation_hour", "temperature_f"
    )


def duplicate_weather_hours(spark: SparkSession, base: str) -> DataFrame:
    """Station hours with more than one hourly weather row."""
    return checks.check_unique_combination(pipeline(spark, base).fct_weather_hourly, ["station_id", "observation_hour"])


def at_least_one_check(spark: SparkSession, base: str) -> DataFrame:
    """Pickup zones where no fact trip records a passenger count."""
    return checks.check_at_least_one(pipeline(spark, base).fct_trips, "passenger_count", by=["pickup_location_id"])


def not_constant_check(spark: SparkSession, base: str) -> DataFrame:
    """Zones whose daily trip count never changes over the period."""
    daily = pipeline(spark, base).agg_daily_revenue_by_zone
    return checks.check_not_constant(daily, "trip_count", by=["zone_id"]).withColumnRenamed("n_records", "day_count")


def empty_string_check(spark: SparkSession, base: str) -> DataFrame:
    """Raw weather rows whose station name or sky condition is blank after trimming."""
    raw = pipeline(spark, base).raw_weather
    return checks.check_not_empty_string(raw, ["station_name", "sky_condition"], keys=["source_file", "line_number"])


def null_share_check(spark: SparkSession, base: str, at_least: float = 0.95) -> DataFrame:
    """Raw trip files in which too few rows record a passenger count."""
    raw = pipeline(spark, base).raw_trips
    return checks.check_not_null_proportion(raw, "passenger_count", at_least, 1.0, by=["source_file"])


def forbidden_values_check(spark: SparkSession, base: str) -> DataFrame:
    """Forbidden rate codes (99, unknown) that occur in staged trips."""
    return checks.check_not_accepted_values(pipeline(spark, base).stg_trips, "rate_code_id", [99])


def relationships_where_check(spark: SparkSession, base: str) -> DataFrame:
    """Paid trips whose dropoff zone is not a known zone with a real service zone."""
    p = pipeline(spark, base)
    return checks.check_relationships_where(
        p.fct_trips, "dropoff_location_id", p.dim_pickup_zones, "zone_id",
        from_cond=F.col("payment_type").isin(*quality.PAYMENT_TYPES),
        to_cond=F.col("service_zone") != "N/A",
    ).select("trip_id", "dropoff_location_id")


def recency_check(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Vendors whose newest trip is more than a day older than ``as_of``."""
    p = pipeline(spark, base)
    t = ledger.last_load_time(p.landed_files) if as_of is None else ledger.as_of_column(as_of)
    return checks.check_recency(p.fct_trips, "pickup_datetime", t, days=1, by=["vendor_id"])


def hourly_sequence_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Hourly weather rows that do not follow the station's previous row by one hour."""
    hourly = pipeline(spark, base).fct_weather_hourly
    gaps = checks.check_sequential_values(
        hourly, "observation_hour", step=lambda prev: add_hours(prev, 1), by=["station_id"],
        bucket=trunc_month(F.col("observation_hour")), previous_name="previous_hour",
    )
    return gaps.select("station_id", "observation_hour", "previous_hour")


def file_window_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Raw trip files whose pickup range is empty or overlaps the next file's range."""
    raw = pipeline(spark, base).raw_trips
    bounds = raw.where(F.col("tpep_pickup_datetime").isNotNull()).groupBy("source_file").agg(
        F.min("tpep_pickup_datetime").alias("lower_bound"), F.max("tpep_pickup_datetime").alias("upper_bound")
    )
    bad = checks.check_exclusive_ranges(bounds, "lower_bound", "upper_bound", gaps="allowed", key=["source_file"])
    return bad.select("source_file", "lower_bound", "upper_bound", F.col("_next_lower").alias("next_lower_bound"))


def _incremental_fact(p: Pipeline) -> DataFrame:
    return incremental.incremental_result(p.fct_trips, "_load_timestamp", "pickup_datetime")


def equal_rowcount_check(spark: SparkSession, base: str) -> DataFrame:
    """Daily rows of staged trips against the incremental fact."""
    p = pipeline(spark, base)
    a = p.stg_trips.withColumn("trip_date", F.to_date("pickup_datetime"))
    b = _incremental_fact(p).withColumn("trip_date", F.to_date("pickup_datetime"))
    return checks.check_equal_rowcount(a, b, ["trip_date"])


def fewer_rows_check(spark: SparkSession, base: str) -> DataFrame:
    """Per day, that the daily zone mart has fewer rows than the trip fact."""
    p = pipeline(spark, base)
    a = p.agg_daily_revenue_by_zone.withColumn("trip_date", F.to_date("trip_date"))
    b = p.fct_trips.withColumn("trip_date", F.to_date("pickup_datetime"))
    return checks.check_fewer_rows_than(a, b, ["trip_date"])


def cardinality_equality_check(spark: SparkSession, base: str) -> DataFrame:
    """Trip ids whose row count differs between the fact and the trip-weather mart."""
    p = pipeline(spark, base)
    diff = checks.check_cardinality_equality(p.fct_trips, "trip_id", p.mart_trip_weather_detail, "trip_id")
    return diff.select("which_side", F.col("value").alias("trip_id"), "n_records")


# --------------------------------------------------------------------------- incremental fact


def fct_trips_incremental(spark: SparkSession, base: str, full_refresh: bool = False) -> DataFrame:
    """Trip fact maintained run by run, one run per load time, in load order.

    Each run filters on the stored high-water mark and upserts on ``trip_id``,
    rewriting only the pickup dates it touches.  A run's batch is the staged rows
    stamped with that load time, whether or not their file is listed as landed.
    All batches are first written to folders of their own in one job, so that a
    run reads its rows and no others.  The stored table lives in
    a fresh folder of this call, so the result starts from an empty fact.  A full
    refresh builds it from all raw rows in one run.
    """
    p = pipeline(spark, base)
    wh = Warehouse(spark, new_run_dir(spark, "incremental"))
    if full_refresh:
        return refresh.replace_trip_fact(wh, p.fct_trips)
    batches = f"{wh.root}/batches"
    with written_in_place(spark):
        p.fct_trips.withColumn("load", epoch_micros(F.col("_load_timestamp"))).write.partitionBy("load").parquet(batches)
    loads = partition_values(spark, batches, "load")
    for load in sorted(loads, key=lambda v: (v != NULL_PARTITION, v != NULL_PARTITION and int(v))):
        refresh.apply_trip_batch(wh, spark.read.schema(p.fct_trips.schema).parquet(f"{batches}/load={load}"))
    return wh.read("fct_trips", p.fct_trips.schema).select(*FCT_TRIP_COLUMNS) if loads else p.fct_trips.limit(0)


def late_trip_rows(spark: SparkSession, base: str) -> DataFrame:
    """Late trips the incremental fact skips at or before its high-water mark."""
    stg = pipeline(spark, base).stg_trips
    late = incremental.late_rows(stg, "_load_timestamp", "pickup_datetime", "trip_id")
    return late.select(
        "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
        "total_amount", "_load_timestamp", "high_water_mark",
    )


def incremental_equals_full(spark: SparkSession, base: str) -> DataFrame:
    """Distinct rows found only in the incremental fact or only in a full rebuild."""
    p = pipeline(spark, base)
    return checks.check_equality(_incremental_fact(p), p.fct_trips)


# --------------------------------------------------------------------------- table utilities


def dedupe_weather_readings(spark: SparkSession, base: str) -> DataFrame:
    """One weather reading per station and hour: the latest report, then the latest load."""
    kept = weather.fct_weather_hourly(pipeline(spark, base).stg_weather, latest_per_hour=True)
    return kept.select(
        "station_id", "observation_hour", "station_name", "temperature_f", "relative_humidity_pct",
        "wind_speed_mph", "precipitation_in", "sky_conditions", "weather_type",
    )


def dedupe_trips(spark: SparkSession, base: str) -> DataFrame:
    """One staged trip per trip id: the most recently loaded row."""
    stg = pipeline(spark, base).stg_trips
    order = ["_load_timestamp", *[c for c in trips.STG_TRIP_COLUMNS if c != "_load_timestamp"]]
    return tables.deduplicate_few(stg, ["trip_id"], tables.greatest_first(order)).select(*trips.STG_TRIP_COLUMNS)


# Study period of the hourly coverage report: start included, end excluded.
STUDY_START = dt.datetime(2025, 9, 1)
STUDY_END = dt.datetime(2026, 2, 1)


def weather_hour_coverage(spark: SparkSession, base: str, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Hourly spine over the study period with the number of weather rows per hour."""
    hourly = pipeline(spark, base).fct_weather_hourly
    spine = tables.date_spine(spark, "hour", start, end)
    counts = hourly.groupBy(F.col("observation_hour").alias("date_hour")).agg(F.count(F.lit(1)).alias("n_reports"))
    return spine.join(counts, "date_hour", "left").select(
        "date_hour", F.coalesce(F.col("n_reports"), F.lit(0)).cast("bigint").alias("n_reports")
    )


def unpivot_daily_weather(spark: SparkSession, base: str) -> DataFrame:
    """Daily weather measures as one row per day, station and measure."""
    daily = pipeline(spark, base).agg_daily_weather
    return tables.unpivot(daily, ["weather_date", "station_id"], remove=["dominant_sky_condition"], cast_to="double")


def column_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sky condition codes, most frequent first, to drive a pivot."""
    return tables.column_values(pipeline(spark, base).fct_weather_hourly, "sky_conditions")


def haversine_enrich(spark: SparkSession, base: str, unit: str = "mi") -> DataFrame:
    """Every trip with the great-circle distance between its pickup and dropoff zone."""
    distances = reports.trip_distances(pipeline(spark, base).fct_trips, landing.zone_centroids(spark, base), unit)
    return distances.select("trip_id", "pickup_location_id", "dropoff_location_id", "trip_distance", "great_circle_distance")


def trip_distance_plausibility(spark: SparkSession, base: str, max_gap_miles: float = 10.0) -> DataFrame:
    """Trips whose metered distance is far from the straight line between their zones."""
    distances = reports.trip_distances(pipeline(spark, base).fct_trips, landing.zone_centroids(spark, base))
    return reports.implausible_distances(distances, max_gap_miles).select(
        "trip_id", "pickup_datetime", "pickup_location_id", "dropoff_location_id", "trip_distance", "great_circle_distance", "gap_miles"
    )


def fare_histogram(spark: SparkSession, base: str, low: float = 0.0, high: float = 100.0, n: int = 20) -> DataFrame:
    """Trips per equal-width fare bucket, with underflow and overflow buckets."""
    return tables.width_bucket_histogram(pipeline(spark, base).fct_trips, "fare_amount", low, high, n)


FARE_COMPONENTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
]


def fare_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Staged trips whose total differs from the sum of its fare components."""
    stg = pipeline(spark, base).stg_trips
    comp = safe_add(*FARE_COMPONENTS)
    diff = F.round(F.coalesce(F.col("total_amount"), F.lit(0.0)) - F.col("component_total"), 2)
    return (
        stg.withColumn("component_total", comp)
        .withColumn("difference", diff)
        .where(F.col("difference") != 0)
        .select(
            "trip_id", "pickup_datetime", "total_amount", "component_total", "difference",
            safe_divide("tip_amount", "fare_amount").alias("tip_share"),
        )
    )


def payment_type_pivot_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Trips per pickup zone in one count column per payment type 0 to 6."""
    fct = pipeline(spark, base).fct_trips
    codes = list(range(7))
    names = [f"pay_{c}" for c in codes]
    counts = tables.pivot_aggregates("payment_type", codes, agg="sum", names=names)
    pivot = fct.groupBy("pickup_location_id").agg(*counts, F.count(F.lit(1)).alias("trips"))
    return pivot.select("pickup_location_id", *[F.col(n).cast("bigint").alias(n) for n in names], "trips")


def traffic_by_url_host(spark: SparkSession, base: str) -> DataFrame:
    """Pages per URL host."""
    return tables.traffic_by(landing.pages(spark, base), url_host(F.col("url")), "host")


def traffic_by_url_path(spark: SparkSession, base: str) -> DataFrame:
    """Pages per URL path."""
    return tables.traffic_by(landing.pages(spark, base), url_path(F.col("url")), "path")


def traffic_by_url_parameter(spark: SparkSession, base: str, name: str = "utm_source") -> DataFrame:
    """Pages per value of one URL query parameter."""
    return tables.traffic_by(landing.pages(spark, base), url_parameter(F.col("url"), name), "param_value")


# --------------------------------------------------------------------------- reports


def zone_flows(spark: SparkSession, base: str) -> DataFrame:
    """Origin-destination matrix of the pickup and dropoff zones."""
    p = pipeline(spark, base)
    return reports.zone_flows(p.fct_trips, p.dim_pickup_zones)


def zone_reach(spark: SparkSession, base: str) -> DataFrame:
    """Different destinations of each pickup zone within 2, 5, 10 and 20 miles."""
    return reports.zone_reach(pipeline(spark, base).fct_trips)


def surcharge_statement(spark: SparkSession, base: str) -> DataFrame:
    """Monthly statement of the taxes and surcharges that each vendor collected for others."""
    return reports.surcharge_statement(pipeline(spark, base).stg_trips)


def demand_by_calendar_period(spark: SparkSession, base: str) -> DataFrame:
    """Trips, revenue and weather per week, month, quarter and year."""
    p = pipeline(spark, base)
    return reports.demand_by_calendar_period(p.fct_trips, p.agg_daily_weather)


def present_weather_days(spark: SparkSession, base: str) -> DataFrame:
    """Hours with rain, snow and mist per day, next to the day's trips."""
    p = pipeline(spark, base)
    return reports.present_weather_days(p.fct_weather_hourly, p.fct_trips)


def hourly_weather_latest_mart(spark: SparkSession, base: str) -> DataFrame:
    """Hourly demand against the hour's latest reading, stored in full; no hour repeats."""
    p = pipeline(spark, base)
    mart = derived.mart_hourly_demand_vs_temperature(p.fct_trips, dedupe_weather_readings(spark, base))
    return p.warehouse.write(mart, "hourly_weather_latest_mart")


def weather_hourly_filled(
    spark: SparkSession, base: str, station_id: str = weather.DEFAULT_STATION, start=STUDY_START, end=STUDY_END
) -> DataFrame:
    """A station's hourly weather with missing values filled from the feed's other stations."""
    stg = weather.stg_weather(pipeline(spark, base).raw_weather, station_id=None)
    return reports.filled_hourly_weather(weather.fct_weather_hourly(stg, latest_per_hour=True), station_id, start, end)


# First hour to forecast; the model learns from the study period before it.
FORECAST_START = dt.datetime(2026, 1, 1)


def hourly_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """A month of hourly demand, forecast from the calendar and weather of the months before."""
    readings = dedupe_weather_readings(spark, base)
    return reports.hourly_forecast(pipeline(spark, base).fct_trips, readings, STUDY_START, FORECAST_START, STUDY_END)


def code_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """When each code value of the raw feeds first and last arrived."""
    p = pipeline(spark, base)
    return reports.code_arrivals(
        (p.raw_trips, ["vendorid", "ratecodeid", "store_and_fwd_flag", "payment_type"]), (p.raw_weather, ["sky_condition", "pres_wx_mw1"])
    )


def refresh_run_log(spark: SparkSession, base: str) -> DataFrame:
    """The file loads replayed as refresh runs: what ran each time, on how many new rows."""
    return reports.refresh_run_log(_history(pipeline(spark, base)))


def trips_quality_by_load(spark: SparkSession, base: str) -> DataFrame:
    """The trip domain's data tests per load, to find the delivery that brought bad rows."""
    p = pipeline(spark, base)
    return reports.trip_quality_by_load(p.stg_trips, p.dim_pickup_zones)


def table_comparison_suite(spark: SparkSession, base: str) -> DataFrame:
    """Overall scores of the table-to-table comparisons."""
    detail = [f(spark, base) for f in (equal_rowcount_check, fewer_rows_check, cardinality_equality_check, incremental_equals_full)]
    return reports.comparison_scores(*detail)


def full_refresh_run(spark: SparkSession, base: str) -> DataFrame:
    """Replace the incrementally kept fact in full and rebuild its readers; row counts before and after.

    The warehouse of this run is first brought to the state that the
    incremental runs leave.
    """
    p = pipeline(spark, base)
    wh = Warehouse(spark, new_run_dir(spark, "full-refresh"))
    for name, frame in (("fct_weather_hourly", p.fct_weather_hourly), ("agg_daily_weather", p.agg_daily_weather)):
        wh.write(frame, name)
    projects.rebuild_from_fact(wh, refresh.replace_trip_fact(wh, _incremental_fact(p)), p.taxi_zones)
    return refresh.full_refresh(wh, p.fct_trips, p.taxi_zones)


# --------------------------------------------------------------------------- publishing


def data_product_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Publish every project's models, staging as views and marts as tables, and profile their columns."""
    p = pipeline(spark, base)
    wh = p.warehouse
    views = {"stg_trips": wh.publish_view(p.stg_trips, "stg_trips"), "stg_weather": wh.publish_view(p.stg_weather, "stg_weather")}
    models = {
        "trips": ["stg_trips", *projects.run_trips_project(wh, p.raw_trips, p.taxi_zones)],
        "weather": ["stg_weather", *projects.run_weather_project(wh, p.raw_weather)],
        "derived": projects.run_derived_project(wh),
    }
    profiles = []
    for project, names in models.items():
        for name in names:
            columns = FCT_TRIP_COLUMNS if name == "fct_trips" else None
            about = [F.lit(project).alias("project"), F.lit(name).alias("model_name"), F.lit("view" if name in views else "table").alias("kind")]
            profiles.append(reports.column_profile(wh.read_published(name, columns)).select(*about, "*"))
    return reduce(DataFrame.unionAll, profiles)


def station_climate_months(spark: SparkSession, base: str) -> DataFrame:
    """Monthly climate of every station, from the tables that each station has in a schema of its own."""
    stg = weather.stg_weather(pipeline(spark, base).raw_weather, station_id=None).where("station_id is not null")
    readings = weather.fct_weather_hourly(stg, latest_per_hour=True)
    folder = new_run_dir(spark, "stations")
    run = f"stations_{folder[-12:]}"
    # A station's schema is named by its id's digest, as ids may hold any sign.
    # Rows are gathered by station, or each task would write a file for every station.
    tagged = readings.withColumn("schema", F.sha1(F.col("station_id").cast("binary")))
    tagged.hint("rebalance", F.col("schema")).write.partitionBy("schema").parquet(folder)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in readings.schema.fields)
    for station in spark.read.parquet(folder).select("schema").distinct().toLocalIterator():
        schema = f"{run}_{station.schema}"
        spark.sql(f"create database {schema} location '{folder}/_schemas/{schema}'")
        spark.sql(f"create table {schema}.hourly_readings ({columns}) using parquet location '{folder}/schema={station.schema}'")
    if not any(d.name.startswith(run) for d in spark.catalog.listDatabases()):
        return reports.station_months(readings, weather.DEFAULT_STATION)  # no station has a reading
    found = tables.union_by_pattern(spark, "hourly_readings", schema_pattern=f"{run}_%")
    return reports.station_months(found, weather.DEFAULT_STATION)


# --------------------------------------------------------------------------- scheduled run


def scheduled_refresh_run(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Gate on recent loads of both sources, then build all models into a fresh warehouse.

    Without ``as_of`` the run's clock is the latest load time in the ledger.
    """
    p = pipeline(spark, base).load()
    t = p.landed_files.agg(F.max("loaded_at").cast("string")).first()[0] if as_of is None else as_of
    run_wh = Warehouse(spark, new_run_dir(spark, "scheduled"))
    return refresh.scheduled_refresh_run(
        spark, run_wh, _history(p), p.raw_trips, p.raw_weather, p.taxi_zones, t
    )
