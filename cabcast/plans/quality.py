"""Declared data tests of the three domains, run as one report per suite.

A suite is a list of named checks, each a DataFrame of violations.  The
report counts the violations of every check in one Spark job. The checks of
single rows share one pass over each table. The report keeps the offending rows of failing checks in side
tables, the way a test run stores its failures.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.operators import checks
from cabcast.sources.store import Warehouse

PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]
WEATHER_CATEGORIES = ["rainy", "freezing", "cold", "hot", "mild"]
TEMPERATURE_RANGE_F = (-30, 120)


@dataclass
class Check:
    """A named data test and its violations (rows or offending values).

    The check fails when the failure count exceeds ``error_after`` and warns
    when it exceeds ``warn_after`` (both default to 0: any failure fails).
    """

    name: str
    violations: DataFrame
    warn_after: int | None = None
    error_after: int = 0
    table: DataFrame | None = None
    failing: Column | None = None

    @classmethod
    def of_rows(cls, name: str, df: DataFrame, failing: Column, **limits) -> "Check":
        """A check that single rows fail; all those on one DataFrame are counted together."""
        return cls(name, df.where(failing), table=df, failing=failing, **limits)

    @classmethod
    def on(cls, name: str, df: DataFrame, rule: Callable[[DataFrame], DataFrame], where: Column | str | None = None, **limits) -> "Check":
        """A check of the rows of ``df`` that meet a condition; ``rule`` gives the violations among them."""
        return cls(name, rule(df if where is None else df.where(where)), **limits)


def trips_suite(stg: DataFrame, fct: DataFrame, dim: DataFrame, daily: DataFrame) -> list[Check]:
    """The trip domain's 15 declared tests."""
    nn = [
        ("stg_trips", stg, "trip_id"), ("stg_trips", stg, "pickup_datetime"),
        ("stg_trips", stg, "total_amount"), ("fct_trips", fct, "trip_id"),
        ("dim_pickup_zones", dim, "zone_id"), ("dim_pickup_zones", dim, "borough"),
        ("agg_daily_revenue_by_zone", daily, "trip_date"), ("agg_daily_revenue_by_zone", daily, "zone_id"),
        ("agg_daily_revenue_by_zone", daily, "trip_count"),
    ]
    out = [Check.of_rows(f"not_null:{m}.{c}", df, F.col(c).isNull()) for m, df, c in nn]
    out += [
        Check("unique:stg_trips.trip_id", checks.check_unique(stg, "trip_id", few_repeats=True)),
        Check("unique:fct_trips.trip_id", checks.check_unique(fct, "trip_id", few_repeats=True)),
        Check("unique:dim_pickup_zones.zone_id", checks.check_unique(dim, "zone_id")),
        Check("accepted_values:fct_trips.payment_type", checks.check_accepted_values(fct, "payment_type", PAYMENT_TYPES)),
        Check.of_rows("expression:fct_trips.fare_amount", fct, F.col("fare_amount") < 0),
        Check(
            "relationships:fct_trips.pickup_location_id",
            checks.check_relationships(fct, "pickup_location_id", dim, "zone_id"),
        ),
    ]
    return out


def weather_suite(stg: DataFrame, hourly: DataFrame, stations: DataFrame, daily: DataFrame) -> list[Check]:
    """The weather domain's 12 declared tests."""
    nn = [
        ("stg_weather", stg, "station_id"), ("stg_weather", stg, "observation_hour"),
        ("fct_weather_hourly", hourly, "station_id"), ("fct_weather_hourly", hourly, "observation_hour"),
        ("fct_weather_hourly", hourly, "temperature_f"), ("dim_weather_stations", stations, "station_id"),
        ("agg_daily_weather", daily, "weather_date"), ("agg_daily_weather", daily, "station_id"),
        ("agg_daily_weather", daily, "avg_temp_f"),
    ]
    out = [Check.of_rows(f"not_null:{m}.{c}", df, F.col(c).isNull()) for m, df, c in nn]
    lo, hi = TEMPERATURE_RANGE_F
    out += [
        Check("unique:dim_weather_stations.station_id", checks.check_unique(stations, "station_id")),
        Check(
            "unique_combination:fct_weather_hourly.station_id+observation_hour",
            checks.check_unique_combination(hourly, ["station_id", "observation_hour"]),
        ),
        Check.of_rows("accepted_range:fct_weather_hourly.temperature_f", hourly, ~F.col("temperature_f").between(lo, hi)),
    ]
    return out


def derived_suite(demand: DataFrame, hourly: DataFrame, detail: DataFrame) -> list[Check]:
    """The cross-domain marts' 13 declared tests and the no-missing-day test."""
    nn = [
        ("mart_trip_demand_weather", demand, "trip_date"), ("mart_trip_demand_weather", demand, "zone_id"),
        ("mart_trip_demand_weather", demand, "trip_count"), ("mart_trip_demand_weather", demand, "avg_temp_f"),
        ("mart_hourly_demand_vs_temperature", hourly, "trip_hour"),
        ("mart_hourly_demand_vs_temperature", hourly, "trip_count"),
        ("mart_hourly_demand_vs_temperature", hourly, "temperature_f"),
        ("mart_trip_weather_detail", detail, "trip_id"), ("mart_trip_weather_detail", detail, "trip_date"),
        ("mart_trip_weather_detail", detail, "weather_category"),
    ]
    out = [Check.of_rows(f"not_null:{m}.{c}", df, F.col(c).isNull()) for m, df, c in nn]
    out += [
        Check("unique:mart_hourly_demand_vs_temperature.trip_hour", checks.check_unique(hourly, "trip_hour")),
        Check("unique:mart_trip_weather_detail.trip_id", checks.check_unique(detail, "trip_id")),
        Check(
            "accepted_values:mart_trip_weather_detail.weather_category",
            checks.check_accepted_values(detail, "weather_category", WEATHER_CATEGORIES),
        ),
        Check("missing_days:mart_trip_demand_weather.trip_date", checks.check_missing_days(demand, "trip_date")),
    ]
    return out


def failure_counts(suite: list[Check]) -> DataFrame:
    """``check_name, failures, status`` for every check, in one job with one pass over each table for its row checks."""
    by_table: dict[int, list[Check]] = {}
    for c in suite:
        by_table.setdefault(id(c.violations if c.table is None else c.table), []).append(c)
    return reduce(DataFrame.unionByName, map(_counted_together, by_table.values()))


def _counted_together(group: list[Check]) -> DataFrame:
    """The counts of checks that read the same DataFrame."""
    table = group[0].violations if group[0].table is None else group[0].table
    counts = [F.count(F.lit(1)) if c.failing is None else F.count_if(c.failing) for c in group]
    rows = []
    for i, c in enumerate(group):
        n = F.col(f"n{i}")
        status = F.when(n > c.error_after, "fail")
        if c.warn_after is not None:
            status = status.when(n > c.warn_after, "warn")
        rows.append(F.struct(F.lit(c.name).alias("check_name"), n.cast("bigint").alias("failures"), status.otherwise("pass").alias("status")))
    return table.agg(*[n.alias(f"n{i}") for i, n in enumerate(counts)]).select(F.inline(F.array(*rows)))


def run_suite(suite: list[Check], wh: Warehouse, name: str) -> DataFrame:
    """Store the report and the offending rows of each failing check; return the report."""
    report = wh.write(failure_counts(suite), f"{name}__report")
    failing = {r.check_name for r in report.where(F.col("status") != "pass").select("check_name").collect()}
    for c in suite:
        table = f"{name}__failures/" + c.name.replace(":", "__").replace(".", "__").replace("+", "_")
        if c.name in failing:
            wh.write(c.violations, table)
        elif wh.exists(table):  # of an earlier run: the check passes now
            wh.write(c.violations.limit(0), table)
    return report
