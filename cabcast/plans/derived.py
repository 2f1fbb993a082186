"""Cross-domain marts joining trip demand with the weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.functions.time import iso_weekday, trunc_hour
from cabcast.session import bounded_broadcast

# Broadcast the hourly weather of one station only up to this many rows
# (about a century of hourly reports); beyond it Spark shuffles both sides.
HOURLY_BROADCAST_ROWS = 1_000_000


def daily_weather_category(total_precip: Column, max_temp: Column) -> Column:
    """Daily category, first match wins; NULL comparisons fall through to mild."""
    return (
        F.when(total_precip > 0.1, "rainy")
        .when(max_temp < 32, "freezing")
        .when(max_temp < 50, "cold")
        .when(max_temp >= 85, "hot")
        .otherwise("mild")
    )


def hourly_weather_category(precip: Column, temp: Column) -> Column:
    """Hourly category, first match wins; missing weather is mild."""
    return (
        F.when(precip > 0, "rainy")
        .when(temp < 32, "freezing")
        .when(temp < 45, "cold")
        .when(temp > 75, "hot")
        .otherwise("mild")
    )


DAILY_WEATHER_MEASURES = [
    "avg_temp_f", "min_temp_f", "max_temp_f", "total_precip_in", "avg_humidity_pct",
    "avg_wind_mph", "dominant_sky_condition",
]


def mart_trip_demand_weather(daily_zone: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Zone-days joined with that day's weather; days without weather drop out."""
    w = daily_weather.select(F.col("weather_date").alias("trip_date"), *DAILY_WEATHER_MEASURES)
    joined = daily_zone.join(w, "trip_date", "inner")
    return joined.withColumn(
        "weather_category",
        daily_weather_category(F.col("total_precip_in"), F.col("max_temp_f")),
    )


def hourly_trips(fct: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per pickup hour."""
    return fct.groupBy(trunc_hour(F.col("pickup_datetime")).alias("trip_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance_miles"),
    )


def mart_hourly_demand_vs_temperature(fct: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hourly demand joined with each weather row of that hour (aggregate first)."""
    w = hourly.select(
        F.col("observation_hour").alias("trip_hour"), "temperature_f", "precipitation_in",
        "relative_humidity_pct", "wind_speed_mph", "sky_conditions",
    )
    return hourly_trips(fct).join(w, "trip_hour", "inner")


def mart_trip_weather_detail(fct: DataFrame, hourly: DataFrame, broadcast_rows: int = HOURLY_BROADCAST_ROWS) -> DataFrame:
    """Every trip with calendar parts, tip rate and its pickup hour's weather.

    A trip whose hour has no weather stays once with NULL weather; an hour
    with two reports gives two rows.  The hourly weather is broadcast after a
    row-count check, so the trip fact is never shuffled for this join.
    """
    w = hourly.select(
        F.col("observation_hour").alias("_w_hour"), "temperature_f", "precipitation_in",
        "wind_speed_mph", "relative_humidity_pct",
    )
    w = bounded_broadcast(w, broadcast_rows)
    pickup = F.col("pickup_datetime")
    trips = fct.select(
        "trip_id", "pickup_datetime", "pickup_location_id", "payment_type", "fare_amount",
        "tip_amount", "trip_distance", "trip_duration_minutes", "total_amount",
        trunc_hour(pickup).alias("_t_hour"),
    )
    joined = trips.join(w, F.col("_t_hour") == F.col("_w_hour"), "left")
    return joined.select(
        "trip_id",
        "pickup_datetime",
        F.to_date(pickup).alias("trip_date"),
        F.hour(pickup).alias("pickup_hour"),
        iso_weekday(pickup).alias("day_of_week"),
        "pickup_location_id",
        "payment_type",
        "fare_amount",
        "tip_amount",
        F.when(F.col("fare_amount") > 0, F.col("tip_amount") / F.col("fare_amount")).alias("tip_rate"),
        "trip_distance",
        "trip_duration_minutes",
        "total_amount",
        "temperature_f",
        "precipitation_in",
        "wind_speed_mph",
        "relative_humidity_pct",
        hourly_weather_category(F.col("precipitation_in"), F.col("temperature_f")).alias("weather_category"),
    )
