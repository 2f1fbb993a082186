"""Reports on demand, zones, loads and data quality, each from the models it names."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabcast.functions.numbers import haversine
from cabcast.functions.time import epoch_micros, trunc_hour, trunc_month
from cabcast.operators import checks
from cabcast.operators.tables import date_spine, pivot_values
from cabcast.plans.quality import PAYMENT_TYPES
from cabcast.session import bounded_broadcast
from cabcast.sources import ledger, schemas

#: Zones that are broadcast at most; more are joined by a shuffle.
MAX_ZONES = 100_000


def _count() -> Column:
    return F.count(F.lit(1))


# --------------------------------------------------------------------------- zones


def trip_distances(fct: DataFrame, centroids: DataFrame, unit: str = "mi") -> DataFrame:
    """Every trip with the great-circle distance between its zones' centres.

    The distance is NULL where a zone is missing or has no centre.
    """

    def centre(side: str) -> DataFrame:
        columns = [F.col(c).alias(f"{side}_{c}") for c in ("latitude", "longitude")]
        return bounded_broadcast(centroids.select(F.col("LocationID").cast("bigint").alias(f"{side}_location_id"), *columns), MAX_ZONES)

    distance = haversine("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude", unit)
    joined = fct.join(centre("pickup"), "pickup_location_id", "left").join(centre("dropoff"), "dropoff_location_id", "left")
    return joined.select(*fct.columns, distance.alias("great_circle_distance"))


def implausible_distances(distances: DataFrame, max_gap_miles: float = 10.0) -> DataFrame:
    """Trips whose metered distance is more than ``max_gap_miles`` off the straight line."""
    gap = F.col("trip_distance") - F.col("great_circle_distance")
    return distances.withColumn("gap_miles", gap).where(F.abs("gap_miles") > max_gap_miles)


def zone_flows(fct: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, median duration and median fare between each pair of zones, with the trips back.

    The return count comes from the aggregated pairs: each is sent to its own
    key and to the reversed one. NULL is a zone of its own.
    """
    ends = ("pickup_location_id", "dropoff_location_id")
    pairs = fct.groupBy(*ends).agg(
        _count().alias("trip_count"),
        F.median("trip_duration_minutes").alias("median_duration_minutes"),
        F.median("fare_amount").alias("median_fare"),
    )
    measures = ("trip_count", "median_duration_minutes", "median_fare")
    there = F.struct(*ends, *measures, F.lit(0).cast("bigint").alias("back"))
    nothing = [F.lit(None).cast(pairs.schema[m].dataType).alias(m) for m in measures]
    back = F.struct(F.col(ends[1]).alias(ends[0]), F.col(ends[0]).alias(ends[1]), *nothing, F.col("trip_count").alias("back"))
    both = pairs.select(F.inline(F.array(there, back))).groupBy(*ends)
    flows = both.agg(*[F.max(m).alias(m) for m in measures], F.max("back").alias("return_trip_count")).where("trip_count is not null")
    for end in ("pickup", "dropoff"):
        names = zones.select(F.col("zone_id").alias(f"{end}_location_id"), F.col("zone").alias(f"{end}_zone"))
        flows = flows.join(bounded_broadcast(names, MAX_ZONES), f"{end}_location_id", "left")
    return flows.select(*ends, "pickup_zone", "dropoff_zone", *measures, "return_trip_count")


# --------------------------------------------------------------------------- calendar and weather


def demand_by_calendar_period(fct: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Trips, revenue and weather of every week, month, quarter and year that the fact spans."""
    lengths = {"week": "interval 7 days", "month": "interval 1 month", "quarter": "interval 3 months", "year": "interval 1 year"}
    days = fct.groupBy(F.to_date("pickup_datetime").alias("day")).agg(
        _count().alias("trips"), F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("revenue")
    )
    bounds = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")

    def per_period(rows: DataFrame, day: str, *measures: Column) -> DataFrame:
        starts = F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc(day, p).alias("period_start")) for p in lengths])
        return rows.select("*", F.inline(starts)).groupBy("period_type", "period_start").agg(*measures)

    spine = [
        bounds.select(F.lit(p).alias("period_type"), F.explode(F.sequence(F.trunc("first", p), F.trunc("last", p), F.expr(step))).alias("period_start"))
        for p, step in lengths.items()
    ]
    trips = per_period(days, "day", F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    weather = per_period(daily_weather, "weather_date", F.avg("avg_temp_f").alias("avg_temp_f"), F.sum("total_precip_in").alias("total_precip_in"))
    periods = spine[0].unionAll(spine[1]).unionAll(spine[2]).unionAll(spine[3])
    keys = ["period_type", "period_start"]
    return periods.join(trips, keys, "left").join(weather, keys, "left").select(
        *keys,
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trip_count"),
        F.coalesce("revenue", F.lit(0.0)).alias("total_revenue"),
        "avg_temp_f",
        "total_precip_in",
    )


def present_weather_days(hourly: DataFrame, fct: DataFrame) -> DataFrame:
    """Hours with rain, snow and mist by the reported codes, and trips, per day with weather reports."""
    hours = lambda code: F.count_distinct(F.when(F.col("weather_type").contains(code), F.col("observation_hour")))
    days = hourly.groupBy(F.to_date("observation_hour").alias("weather_date")).agg(
        F.count_distinct("observation_hour").alias("observed_hours"),
        hours("RA").alias("rain_hours"),
        hours("SN").alias("snow_hours"),
        hours("BR").alias("mist_hours"),
    )
    trips = fct.groupBy(F.to_date("pickup_datetime").alias("weather_date")).agg(_count().alias("trips"))
    return days.join(trips, "weather_date", "left").select(*days.columns, F.coalesce("trips", F.lit(0)).cast("bigint").alias("trip_count"))


FILLED_MEASURES = ("temperature_f", "relative_humidity_pct", "wind_speed_mph", "precipitation_in")


def filled_hourly_weather(readings: DataFrame, station_id: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One station's hourly series without gaps in time, missing values taken from the other stations' mean.

    ``readings`` has one row per station and hour.
    """
    own = F.col("station_id") == station_id
    values = [F.max(F.when(own, F.col(m))).alias(m) for m in FILLED_MEASURES]
    others = [F.avg(F.when(~own, F.col(m))).alias(f"other_{m}") for m in FILLED_MEASURES]
    hours = readings.groupBy("observation_hour").agg(*values, *others)
    filled = sum((F.col(m).isNull() & F.col(f"other_{m}").isNotNull()).cast("int") for m in FILLED_MEASURES)
    spine = date_spine(readings.sparkSession, "hour", start, end).withColumnRenamed("date_hour", "observation_hour")
    return spine.join(hours, "observation_hour", "left").select(
        "observation_hour", *[F.coalesce(m, f"other_{m}").alias(m) for m in FILLED_MEASURES], filled.alias("filled_measures")
    )


def hourly_forecast(fct: DataFrame, readings: DataFrame, start: dt.datetime, split: dt.datetime, end: dt.datetime) -> DataFrame:
    """Hourly trips from ``split`` to ``end``, forecast from calendar and weather since ``start``.

    The baseline is the mean of the same weekday and clock hour. A linear model
    learns how temperature, humidity, wind and precipitation raise or lower it,
    so that a weather effect is a share of the usual demand. Missing weather
    counts as the training hours' mean, which changes nothing.
    """
    hour = trunc_hour("pickup_datetime")
    trips = fct.groupBy(hour.alias("date_hour")).agg(_count().alias("trips"))
    weather = readings.select(F.col("observation_hour").alias("date_hour"), *FILLED_MEASURES)
    hours = (
        date_spine(fct.sparkSession, "hour", start, end)
        .join(trips, "date_hour", "left")
        .join(weather, "date_hour", "left")
        .withColumn("trips", F.coalesce("trips", F.lit(0)).cast("bigint"))
        .withColumn("wet", (F.col("precipitation_in") > 0).cast("double"))
        .withColumn("known", F.col("date_hour") < F.lit(split.isoformat(sep=" ")).cast("timestamp_ntz"))
    )
    slot = [F.weekday("date_hour").alias("weekday"), F.hour("date_hour").alias("hour")]
    usual = hours.where("known").groupBy(*slot).agg(F.avg("trips").alias("baseline_trips"))
    features = (*FILLED_MEASURES, "wet")
    means = hours.where("known").agg(*[F.coalesce(F.avg(f), F.lit(0.0)).alias(f"mean_{f}") for f in features])
    change = [((F.coalesce(f, f"mean_{f}") - F.col(f"mean_{f}")) * F.col("baseline_trips")).alias(f) for f in features]
    rows = hours.select("date_hour", "trips", "known", *features, *slot).join(usual, ["weekday", "hour"]).join(F.broadcast(means))
    rows = VectorAssembler(inputCols=["baseline_trips", *features], outputCol="features").transform(
        rows.select("date_hour", "trips", "known", "baseline_trips", *change)
    )
    model = LinearRegression(labelCol="trips", fitIntercept=False, regParam=0.01, predictionCol="predicted").fit(rows.where("known"))
    return model.transform(rows.where("not known")).select(
        F.col("date_hour").alias("trip_hour"),
        F.col("trips").alias("actual_trips"),
        "baseline_trips",
        F.greatest("predicted", F.lit(0.0)).alias("predicted_trips"),
    )


# --------------------------------------------------------------------------- loads


def code_arrivals(*tables: tuple[DataFrame, list[str]]) -> DataFrame:
    """First and last load of every code value, for the code columns of each raw table.

    A column without any value keeps one row with a NULL value.
    """
    found = None
    for df, columns in tables:
        codes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        counts = df.select("_load_timestamp", F.inline(codes)).groupBy("column_name", "value").agg(
            F.count("value").alias("n_records"), F.min("_load_timestamp").alias("first_load"), F.max("_load_timestamp").alias("last_load")
        )
        found = counts if found is None else found.unionAll(counts)
    names = found.sparkSession.createDataFrame([(c,) for _, columns in tables for c in columns], "column_name string")
    listed = names.join(found.where("value is not null"), "column_name", "left")
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("first_load").asc_nulls_last(), "value"))
    return listed.select(
        "column_name", "value", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"), "first_load", "last_load",
        rank.cast("bigint").alias("arrival_rank"),
    )


def refresh_run_log(history: DataFrame, hours: int = 6) -> DataFrame:
    """For each load time, which project would have run and how many new raw rows it took in.

    A project takes the rows loaded since its last run. The windows go over one
    row per load time, not over raw rows.
    """
    tables = {"trips": schemas.TRIPS_TABLE, "weather": schemas.WEATHER_TABLE}
    of = lambda table, value: F.when(F.col("table_name") == table, value)
    projects = F.array(*[F.struct(F.lit(p).alias("project"), F.col(f"{p}_loaded").alias("loaded"), F.col(f"{p}_rows").alias("rows")) for p in tables])
    loads = history.groupBy(F.col("loaded_at").alias("run_at")).agg(
        *[F.coalesce(F.max(of(t, (F.col("status") == ledger.LOADED).cast("int"))), F.lit(0)).alias(f"{p}_loaded") for p, t in tables.items()],
        *[F.coalesce(F.sum(of(t, F.col("rows_loaded"))), F.lit(0)).alias(f"{p}_rows") for p, t in tables.items()],
    )
    by_time = Window.partitionBy("project").orderBy("at")
    runs = (
        loads.select("run_at", epoch_micros("run_at").alias("at"), F.inline(projects))
        .withColumn("has_run", F.max("loaded").over(by_time.rangeBetween(-hours * 3_600_000_000, 0)) == 1)
        .withColumn("earlier_runs", F.coalesce(F.sum(F.col("has_run").cast("int")).over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("since_last", F.sum("rows").over(Window.partitionBy("project", "earlier_runs")))
        .select("run_at", "project", "has_run", F.when(F.col("has_run"), F.col("since_last")).otherwise(0).cast("bigint").alias("new_raw_rows"))
    )
    derived = runs.groupBy("run_at").agg(F.bool_and("has_run").alias("has_run"))
    return runs.unionAll(derived.select("run_at", F.lit("derived"), "has_run", F.lit(None).cast("bigint")))


def refund_register(trips: DataFrame, relation: str) -> DataFrame:
    """Distinct refunds among raw trips, with exact amounts and how often each was delivered."""
    money = [F.col(c).try_cast("decimal(12,2)").alias(c) for c in ("fare_amount", "tip_amount", "tolls_amount", "total_amount")]
    keys = [relation, "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid", "payment_type"]
    return trips.where("total_amount < 0").groupBy(*keys, *money).agg(_count().alias("n_rows"))


def station_months(readings: DataFrame, reference_station: str) -> DataFrame:
    """Monthly climate of each station from its hourly readings, and how much warmer it is than a reference station.

    The gap is taken over the hours in which both have a temperature.
    """
    usual = readings.where(F.col("station_id") == reference_station).select(F.col("observation_hour").alias("usual_hour"), F.col("temperature_f").alias("usual_f"))
    both = readings.join(usual, F.col("observation_hour") == F.col("usual_hour"), "left")
    days_with = lambda code: F.count_distinct(F.when(F.col("weather_type").contains(code), F.to_date("observation_hour")))
    return both.groupBy("station_id", F.trunc(F.to_date("observation_hour"), "month").alias("month_start")).agg(
        _count().alias("observed_hours"),
        *[how("temperature_f").alias(f"{name}_temp_f") for name, how in (("avg", F.avg), ("min", F.min), ("max", F.max))],
        F.coalesce(F.sum("precipitation_in"), F.lit(0.0)).alias("total_precip_in"),
        *[days_with(code).alias(f"{name}_days") for name, code in (("rain", "RA"), ("snow", "SN"), ("mist", "BR"))],
        F.avg(F.col("temperature_f") - F.col("usual_f")).alias("temp_gap_f"),
    )


# --------------------------------------------------------------------------- data quality


#: Taxes and surcharges that a vendor collects for others.
COLLECTED_FEES = ["mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee", "cbd_congestion_fee"]


def surcharge_statement(stg: DataFrame) -> DataFrame:
    """Exact amounts of the fees that each vendor collected for others, per month of pickup.

    Rows that differ in nothing but their load time were delivered twice and
    count once. Amounts are rounded to cents before they are added up, and refunds
    reduce what is due. Fees without any amount in a month have no row.
    """
    trips = stg.dropDuplicates([c for c in stg.columns if c != "_load_timestamp"])
    cents = trips.select(
        F.to_date(trunc_month("pickup_datetime")).alias("month_start"), "vendor_id",
        *[F.col(fee).try_cast("decimal(18,2)").alias(fee) for fee in COLLECTED_FEES],
    )
    sums = [f.alias(f"{kind}_{fee}") for fee in COLLECTED_FEES for kind, f in (
        ("charged", F.count_if(F.col(fee) > 0)), ("refunded", F.count_if(F.col(fee) < 0)), ("due", F.sum(fee).cast("decimal(18,2)")),
    )]
    rows = [
        F.struct(
            F.lit(fee).alias("fee_name"), F.col(f"charged_{fee}").alias("charged_trips"),
            F.col(f"refunded_{fee}").alias("refunded_trips"), F.col(f"due_{fee}").alias("amount_due"),
        )
        for fee in COLLECTED_FEES
    ]
    statement = cents.groupBy("month_start", "vendor_id").agg(*sums).select("month_start", "vendor_id", F.inline(F.array(*rows)))
    return statement.where("charged_trips + refunded_trips > 0")


#: Trip lengths in miles up to which a zone's destinations are counted.
REACH_MILES = [2, 5, 10, 20]


def zone_reach(fct: DataFrame) -> DataFrame:
    """How many different zones the trips from each pickup zone reach within some distances."""
    return pivot_values(
        fct, ["pickup_location_id"], "trip_distance", REACH_MILES, agg="count", then_value=F.col("dropoff_location_id"),
        else_value=None, names=[f"zones_within_{m}_miles" for m in REACH_MILES], cmp="<=", distinct=True,
    )


def column_profile(df: DataFrame) -> DataFrame:
    """``column_name, row_count, null_count, distinct_count`` of every column, from one pass.

    Distinct values are estimated with a standard error of one percent. The
    sketches are single binary values, so wide tables keep a short plan.
    """
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), 14))
    numbers = [(F.count_if(F.col(c).isNull()), distinct(c)) for c in df.columns]
    counts = df.agg(_count().alias("n"), *[f.alias(f"{kind}_{i}") for i, pair in enumerate(numbers) for kind, f in zip(("nulls", "values"), pair, strict=True)])
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col("n").alias("row_count"), F.col(f"nulls_{i}").alias("null_count"), F.col(f"values_{i}").alias("distinct_count"))
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.inline(F.array(*rows)))



def _scored(name: str, rows: DataFrame, failures: Column) -> DataFrame:
    return rows.agg(F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures", F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")
    )


def comparison_scores(rowcounts: DataFrame, fewer: DataFrame, cardinality: DataFrame, equality: DataFrame) -> DataFrame:
    """Overall failure score of four table comparisons, given their detailed results.

    An equality test scores its differing rows, and once more by how many more
    of them one side has.
    """
    side = lambda name: F.count_if(F.col("which_diff") == name)
    suite = [
        _scored("equal_rowcount:stg_trips.fct_trips_incremental", rowcounts, F.sum("diff_count")),
        _scored("fewer_rows_than:agg_daily_revenue_by_zone.fct_trips", fewer, F.sum("row_count_delta")),
        _scored("cardinality_equality:fct_trips.mart_trip_weather_detail", cardinality, _count()),
        _scored("equality:fct_trips_incremental.fct_trips", equality, _count() + F.abs(side("a_minus_b") - side("b_minus_a"))),
    ]
    return suite[0].unionAll(suite[1]).unionAll(suite[2]).unionAll(suite[3])


def trip_quality_by_load(stg: DataFrame, zones: DataFrame) -> DataFrame:
    """The staged trips' and the trip fact's data tests for each load's rows on their own.

    The fact has the staged rows, so both tables' tests come from one pass over
    them; only repeated ids and unknown codes need groups of their own.
    """
    load = "_load_timestamp"
    known = bounded_broadcast(zones.select(F.col("zone_id").alias("pickup_location_id"), F.lit(True).alias("known")).distinct(), MAX_ZONES)
    row_tests = {
        "not_null:stg_trips.trip_id": F.col("trip_id").isNull(),
        "not_null:stg_trips.pickup_datetime": F.col("pickup_datetime").isNull(),
        "not_null:stg_trips.total_amount": F.col("total_amount").isNull(),
        "not_null:fct_trips.trip_id": F.col("trip_id").isNull(),
        "expression:fct_trips.fare_amount": F.col("fare_amount") < 0,
        "relationships:fct_trips.pickup_location_id": F.col("pickup_location_id").isNotNull() & F.col("known").isNull(),
    }
    unique, accepted = ("unique:stg_trips.trip_id", "unique:fct_trips.trip_id"), "accepted_values:fct_trips.payment_type"

    def listed(rows: DataFrame, tested: Column, failures: dict[str, Column]) -> DataFrame:
        tests = [F.struct(F.lit(n).alias("check_name"), tested.alias("tested"), f.cast("bigint").alias("failures")) for n, f in failures.items()]
        return rows.select(load, F.inline(F.array(*tests)))

    zero = F.lit(0).cast("bigint")
    counts = stg.join(known, "pickup_location_id", "left").groupBy(load).agg(_count().alias("n"), *[F.count_if(t).alias(n) for n, t in row_tests.items()])
    repeated = checks.check_unique_combination(stg.where("trip_id is not null"), [load, "trip_id"]).groupBy(load).agg(_count().alias("n"))
    unknown = stg.where(~F.col("payment_type").isin(PAYMENT_TYPES)).select(load, "payment_type").distinct().groupBy(load).agg(_count().alias("n"))
    found = (
        listed(counts, F.col("n"), {n: F.col(f"`{n}`") for n in row_tests} | dict.fromkeys((*unique, accepted), zero))
        .unionAll(listed(repeated, zero, dict.fromkeys(unique, F.col("n"))))
        .unionAll(listed(unknown, zero, {accepted: F.col("n")}))
    )
    total = found.groupBy(load, "check_name").agg(F.sum("tested").alias("tested_rows"), F.sum("failures").alias("failures"))
    return total.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
