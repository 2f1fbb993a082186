"""Weather domain models: staging, hourly fact, station dimension, daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.numbers import strict_number
from cabcast.functions.time import parse_iso_local, trunc_day, trunc_hour

# The station the application reads.
DEFAULT_STATION = "USW00014732"

# Unit conversions: m/s to mph, mm to inches, and the trace-precipitation value.
MPH_PER_MS = 2.23694
MM_PER_INCH = 25.4
TRACE_PRECIP_IN = 0.001

# Fixed descriptive attributes of the station dimension.
STATION_ATTRIBUTES = {
    "common_name": "LaGuardia Airport",
    "iata_code": "LGA",
    "latitude": 40.7769,
    "longitude": -73.874,
    "city": "Queens, New York",
}

HOURLY_COLUMNS = [
    "station_id", "station_name", "observation_hour", "temperature_f",
    "relative_humidity_pct", "wind_speed_mph", "precipitation_in", "sky_conditions",
    "weather_type",
]


def stg_weather(raw: DataFrame, station_id: str | None = DEFAULT_STATION, mm_per_inch: float = MM_PER_INCH) -> DataFrame:
    """One station's reports whose time parses, with units converted; every station's for None.

    Temperatures become Fahrenheit, speeds mph, depths inches; a ``T``
    precipitation is a trace of 0.001 inches.  Repeated reports stay.
    """
    ts = parse_iso_local(F.col("date"))
    precip = F.col("precipitation")
    return (
        raw.where(F.col("station").isNotNull() if station_id is None else F.col("station") == station_id)
        .select(
            F.col("station").alias("station_id"),
            "station_name",
            ts.alias("observation_timestamp"),
            (strict_number(F.col("temperature")) * 9 / 5 + 32).alias("temperature_f"),
            strict_number(F.col("relative_humidity")).alias("relative_humidity_pct"),
            (strict_number(F.col("wind_speed")) * MPH_PER_MS).alias("wind_speed_mph"),
            (strict_number(F.col("wind_gust")) * MPH_PER_MS).alias("wind_gust_mph"),
            F.when(precip == "T", F.lit(TRACE_PRECIP_IN))
            .otherwise(strict_number(precip) / mm_per_inch)
            .alias("precipitation_in"),
            (strict_number(F.col("snow_depth")) / mm_per_inch).alias("snow_depth_in"),
            F.col("sky_condition").alias("sky_conditions"),
            F.col("pres_wx_mw1").alias("weather_type"),
            "_load_timestamp",
        )
        .where(F.col("observation_timestamp").isNotNull())
        .select(
            "station_id", "station_name", "observation_timestamp",
            trunc_hour(F.col("observation_timestamp")).alias("observation_hour"),
            "temperature_f", "relative_humidity_pct", "wind_speed_mph", "wind_gust_mph",
            "precipitation_in", "snow_depth_in", "sky_conditions", "weather_type", "_load_timestamp",
        )
    )


def latest_reading_per_hour(stg: DataFrame) -> DataFrame:
    """One staged report per (station, hour): the latest report, then the latest load,
    then the greatest values; NULLs group together and sort lowest."""
    from cabcast.operators.tables import deduplicate, greatest_first

    order = ["observation_timestamp", "_load_timestamp", *HOURLY_COLUMNS]
    return deduplicate(stg, ["station_id", "observation_hour"], greatest_first(order))


def fct_weather_hourly(stg: DataFrame, latest_per_hour: bool = False) -> DataFrame:
    """One row per staged report; repeated hours stay unless ``latest_per_hour``
    keeps only the latest reading of each station hour."""
    rows = latest_reading_per_hour(stg) if latest_per_hour else stg
    return rows.select(*HOURLY_COLUMNS)


def dim_weather_stations(stg: DataFrame) -> DataFrame:
    """Distinct (station id, name) pairs with the station's fixed attributes."""
    return stg.select("station_id", "station_name").distinct().select(
        "station_id",
        "station_name",
        *[F.lit(v).alias(k) for k, v in STATION_ATTRIBUTES.items()],
    )


def agg_daily_weather(hourly: DataFrame) -> DataFrame:
    """Daily temperature, precipitation, humidity, wind and dominant sky per station.

    Precipitation sums NULL as 0; the dominant sky condition is the most
    frequent non-NULL code, the lowest code among ties.
    """
    return hourly.groupBy(
        trunc_day(F.col("observation_hour")).alias("weather_date"), "station_id"
    ).agg(
        F.avg("temperature_f").alias("avg_temp_f"),
        F.min("temperature_f").alias("min_temp_f"),
        F.max("temperature_f").alias("max_temp_f"),
        F.sum(F.coalesce(F.col("precipitation_in"), F.lit(0.0))).alias("total_precip_in"),
        F.avg("relative_humidity_pct").alias("avg_humidity_pct"),
        F.avg("wind_speed_mph").alias("avg_wind_mph"),
        F.mode("sky_conditions", deterministic=True).alias("dominant_sky_condition"),
    )
