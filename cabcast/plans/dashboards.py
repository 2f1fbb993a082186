"""Dashboard series and headline figures, as DataFrame jobs over the marts.

Averages of averages are unweighted on purpose: each day or zone-day counts
once, as the dashboards show them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.functions.time import iso_weekday

# Weekday labels for ISO day of week 1 (Monday) to 7 (Sunday).
DAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Precipitation bands of an hour: label and sort key.  Upper bounds are inclusive.
PRECIP_BANDS = ["0 (dry)", "0–0.1\"", "0.1–0.25\"", "0.25–0.5\"", ">0.5\""]

# Service zones compared by the sensitivity table, with their output columns.
SERVICE_ZONES = [("EWR", "ewr"), ("Yellow Zone", "yellow_zone"), ("Boro Zone", "boro_zone")]


def _rainy(precip: Column) -> Column:
    return F.when(precip > 0, "Rainy").otherwise("Dry")


def daily_trip_trend(daily_zone: DataFrame) -> DataFrame:
    """Trips, revenue and mean zone fare per day."""
    return (
        daily_zone.groupBy("trip_date")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("total_revenue").alias("total_revenue"),
            F.avg("avg_fare").alias("avg_fare"),
        )
        .orderBy("trip_date")
    )


def trip_kpis(trend: DataFrame) -> DataFrame:
    """Total trips and revenue, and the mean of the daily mean fare."""
    return trend.agg(
        F.sum("trip_count").cast("bigint").alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("avg_fare").alias("avg_fare"),
    )


def top_zones(daily_zone: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (zone name, borough) groups with most trips; ties by name, borough."""
    return (
        daily_zone.groupBy("zone_name", "borough")
        .agg(F.sum("trip_count").alias("trip_count"), F.sum("total_revenue").alias("total_revenue"))
        .orderBy(F.desc("trip_count"), F.asc_nulls_last("zone_name"), F.asc_nulls_last("borough"))
        .limit(n)
    )


def daily_weather_trend(daily_weather: DataFrame) -> DataFrame:
    """Daily temperature, precipitation, humidity and wind of the station."""
    return daily_weather.select(
        "weather_date", "avg_temp_f", "min_temp_f", "max_temp_f", "total_precip_in",
        "avg_humidity_pct", "avg_wind_mph",
    ).orderBy("weather_date")


def weather_kpis(trend: DataFrame) -> DataFrame:
    """Mean temperature, total precipitation and mean wind over the period."""
    return trend.agg(
        F.avg("avg_temp_f").alias("avg_temp_f"),
        F.sum("total_precip_in").alias("total_precip_in"),
        F.avg("avg_wind_mph").alias("avg_wind_mph"),
    )


def daily_demand_weather(mart: DataFrame) -> DataFrame:
    """Per day: trips, revenue, mean temperature, precipitation and category.

    ``total_precip_in`` sums the day's figure over its zone rows, as the
    dashboard shows it; ``daily_precip_in`` is the day's own figure.
    """
    return (
        mart.groupBy("trip_date")
        .agg(
            F.sum("trip_count").alias("total_trips"),
            F.sum("total_revenue").alias("total_revenue"),
            F.avg("avg_temp_f").alias("avg_temp_f"),
            F.sum("total_precip_in").alias("total_precip_in"),
            F.max("total_precip_in").alias("daily_precip_in"),
            F.max("weather_category").alias("weather_category"),
        )
        .orderBy("trip_date")
    )


def combined_kpis(daily: DataFrame) -> DataFrame:
    """Total trips, revenue and (zone-inflated) precipitation; mean daily temperature."""
    return daily.agg(
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("avg_temp_f").alias("avg_temp_f"),
        F.sum("total_precip_in").alias("total_precip_in"),
    )


def trips_by_weather_category(daily: DataFrame) -> DataFrame:
    """Total trips per daily weather category, most first."""
    return (
        daily.groupBy("weather_category")
        .agg(F.sum("total_trips").alias("total_trips"))
        .orderBy(F.desc("total_trips"), "weather_category")
    )


def hourly_demand_series(hourly_mart: DataFrame) -> DataFrame:
    """Hourly trips with the hour's temperature, in time order."""
    return hourly_mart.select("trip_hour", "trip_count", "temperature_f").orderBy("trip_hour")


def trips_by_temperature_bucket(daily: DataFrame, width: int = 5) -> DataFrame:
    """Total trips per band of the day's mean temperature, labelled ``low–high°F``."""
    low = (F.floor(F.col("avg_temp_f") / width) * width).cast("bigint")
    banded = daily.where(F.col("avg_temp_f").isNotNull()).withColumn("bucket_low", low)
    return (
        banded.groupBy("bucket_low")
        .agg(F.sum("total_trips").alias("total_trips"))
        .select(
            "bucket_low",
            F.concat(
                F.col("bucket_low").cast("string"), F.lit("–"),
                (F.col("bucket_low") + width).cast("string"), F.lit("°F"),
            ).alias("temp_range"),
            "total_trips",
        )
        .orderBy("bucket_low")
    )


def rainy_vs_dry_days(daily: DataFrame) -> DataFrame:
    """Mean daily trips and day count on days with and without precipitation."""
    return daily.groupBy(_rainy(F.col("total_precip_in")).alias("condition")).agg(
        F.avg("total_trips").alias("avg_daily_trips"), F.count(F.lit(1)).alias("day_count")
    )


def demand_by_hour_of_day(hourly_mart: DataFrame) -> DataFrame:
    """Mean trips per clock hour."""
    return (
        hourly_mart.groupBy(F.hour("trip_hour").alias("hour_of_day"))
        .agg(F.avg("trip_count").alias("avg_trips"))
        .orderBy("hour_of_day")
    )


def _hour_pairs(hourly_mart: DataFrame, hourly: DataFrame) -> DataFrame:
    """Each hourly mart row with each weather row of the same hour."""
    w = hourly.select(F.col("observation_hour").alias("trip_hour"), F.col("precipitation_in").alias("w_precip"))
    return hourly_mart.select("trip_hour", "trip_count").join(w, "trip_hour", "inner")


def raining_vs_not_by_hour(hourly_mart: DataFrame, hourly: DataFrame, mart: DataFrame) -> DataFrame:
    """On days with precipitation: mean trips per clock hour, raining or not in that hour."""
    wet_days = mart.where(F.col("total_precip_in") > 0).select(F.to_date("trip_date").alias("_day")).distinct()
    pairs = _hour_pairs(hourly_mart, hourly).withColumn("_day", F.to_date("trip_hour"))
    pairs = pairs.join(wet_days, "_day", "left_semi")
    raining = F.col("w_precip") > 0
    return (
        pairs.groupBy(F.hour("trip_hour").alias("hour_of_day"))
        .agg(
            F.avg(F.when(raining, F.col("trip_count"))).alias("raining"),
            F.avg(F.when(~raining | F.col("w_precip").isNull(), F.col("trip_count"))).alias("not_raining"),
        )
        .orderBy("hour_of_day")
    )


def rainy_days(hourly_mart: DataFrame, hourly: DataFrame) -> DataFrame:
    """Dates with an hour that had both trips and measurable precipitation."""
    pairs = _hour_pairs(hourly_mart, hourly).where(F.col("w_precip") > 0)
    return pairs.select(F.to_date("trip_hour").alias("trip_date")).distinct().orderBy("trip_date")


def day_drilldown(hourly_mart: DataFrame, hourly: DataFrame, day) -> DataFrame:
    """For one day: trips (summed over weather pairs) and max precipitation per hour."""
    d = day if isinstance(day, Column) else F.lit(str(day)).cast("date")
    pairs = _hour_pairs(hourly_mart, hourly).where(F.to_date("trip_hour") == d)
    return (
        pairs.groupBy(F.hour("trip_hour").alias("hour_of_day"))
        .agg(F.sum("trip_count").alias("trip_count"), F.max("w_precip").alias("precipitation_in"))
        .orderBy("hour_of_day")
    )


def demand_heatmap(hourly_mart: DataFrame) -> DataFrame:
    """Mean trips per (clock hour, ISO weekday) with a Mon..Sun label."""
    labels = F.array(*[F.lit(x) for x in DAY_LABELS])
    return (
        hourly_mart.groupBy(
            F.hour("trip_hour").alias("hour_of_day"), iso_weekday(F.col("trip_hour")).alias("day_of_week")
        )
        .agg(F.avg("trip_count").alias("avg_trips"))
        .select("hour_of_day", "day_of_week", F.element_at(labels, F.col("day_of_week")).alias("day_label"), "avg_trips")
        .orderBy("hour_of_day", "day_of_week")
    )


def borough_weather_sensitivity(mart: DataFrame) -> DataFrame:
    """Mean zone-day trips per borough on rainy and dry days, and the change in percent."""
    rainy = F.col("total_precip_in") > 0
    per = mart.groupBy("borough").agg(
        F.coalesce(F.avg(F.when(rainy, F.col("trip_count"))), F.lit(0.0)).alias("rainy"),
        F.coalesce(F.avg(F.when(~rainy | F.col("total_precip_in").isNull(), F.col("trip_count"))), F.lit(0.0)).alias("dry"),
    )
    delta = F.when(F.col("dry") != 0, (F.col("rainy") - F.col("dry")) / F.col("dry") * 100)
    return per.withColumn("delta_pct", delta).orderBy(F.asc_nulls_last("delta_pct"), "borough")


def tip_rate_by_weather(mart: DataFrame) -> DataFrame:
    """Mean tip and mean tip rate of zone-days per daily weather category."""
    rate = F.when(F.col("avg_fare") > 0, F.col("avg_tip") / F.col("avg_fare"))
    return (
        mart.groupBy("weather_category")
        .agg(F.avg("avg_tip").alias("avg_tip"), F.avg(rate).alias("avg_tip_rate"))
        .orderBy(F.desc_nulls_last("avg_tip_rate"), "weather_category")
    )


def duration_fare_by_weather(mart: DataFrame) -> DataFrame:
    """Mean duration and fare of zone-days per daily weather category."""
    return (
        mart.groupBy("weather_category")
        .agg(F.avg("avg_duration_minutes").alias("avg_duration_minutes"), F.avg("avg_fare").alias("avg_fare"))
        .orderBy(F.desc_nulls_last("avg_duration_minutes"), "weather_category")
    )


def precip_band(precip: Column) -> tuple[Column, Column]:
    """Band label and sort key of an hour's precipitation; NULL lands in the top band."""
    key = (
        F.when(precip == 0, 0)
        .when(precip <= 0.1, 1)
        .when(precip <= 0.25, 2)
        .when(precip <= 0.5, 3)
        .otherwise(4)
    )
    labels = F.array(*[F.lit(x) for x in PRECIP_BANDS])
    return F.element_at(labels, key + 1), key


def demand_by_precip_bucket(hourly_mart: DataFrame) -> DataFrame:
    """Mean hourly trips per precipitation band, dry first."""
    label, key = precip_band(F.col("precipitation_in"))
    return (
        hourly_mart.groupBy(key.alias("sort_key"))
        .agg(F.avg("trip_count").alias("avg_trips"))
        .select(F.element_at(F.array(*[F.lit(x) for x in PRECIP_BANDS]), F.col("sort_key") + 1).alias("precip_bucket"),
                "avg_trips", F.col("sort_key").cast("int").alias("sort_key"))
        .orderBy("sort_key")
    )


def service_zone_sensitivity(mart: DataFrame) -> DataFrame:
    """Mean zone-day trips per weather category in three service zones; 0 where none."""
    kept = mart.where(F.col("service_zone").isin(*[z for z, _ in SERVICE_ZONES]))
    aggs = [
        F.coalesce(F.avg(F.when(F.col("service_zone") == z, F.col("trip_count"))), F.lit(0.0)).alias(name)
        for z, name in SERVICE_ZONES
    ]
    return kept.groupBy("weather_category").agg(*aggs).orderBy("weather_category")


def payment_mix_by_weather(detail: DataFrame) -> DataFrame:
    """Card and cash shares of trips per hourly weather category."""
    n = F.count(F.lit(1))
    return (
        detail.groupBy("weather_category")
        .agg(
            (F.count_if(F.col("payment_type") == 1) * 100.0 / n).cast("double").alias("credit_card_pct"),
            (F.count_if(F.col("payment_type") == 2) * 100.0 / n).cast("double").alias("cash_pct"),
        )
        .orderBy(F.desc("credit_card_pct"), "weather_category")
    )


def feels_like(t: Column, v: Column) -> Column:
    """Wind-chill temperature when t <= 50 and v > 3, else t."""
    p = F.pow(v, 0.16)
    chill = 35.74 + 0.6215 * t - 35.75 * p + 0.4275 * t * p
    return F.when((t <= 50) & (v > 3), chill).otherwise(t)


def wind_chill_vs_demand(mart: DataFrame) -> DataFrame:
    """Per day: mean wind and temperature, total trips and the feels-like temperature."""
    daily = mart.groupBy("trip_date").agg(
        F.avg("avg_wind_mph").alias("avg_wind_mph"),
        F.avg("avg_temp_f").alias("avg_temp_f"),
        F.sum("trip_count").alias("total_trips"),
    )
    return daily.withColumn("feels_like_f", feels_like(F.col("avg_temp_f"), F.col("avg_wind_mph"))).orderBy("trip_date")
