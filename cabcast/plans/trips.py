"""Trip domain models: staging, fact, pickup-zone dimension and daily zone mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.keys import surrogate_key
from cabcast.functions.time import epoch_micros, minute_boundaries, trunc_day

# Staged column order; the fact drops cbd_congestion_fee and adds the duration.
STG_TRIP_COLUMNS = [
    "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "rate_code_id", "store_and_fwd_flag", "pickup_location_id",
    "dropoff_location_id", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
    "airport_fee", "cbd_congestion_fee", "_load_timestamp",
]

FCT_TRIP_COLUMNS = [
    "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "trip_duration_minutes",
    "passenger_count", "trip_distance", "rate_code_id", "store_and_fwd_flag",
    "pickup_location_id", "dropoff_location_id", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
    "airport_fee", "total_amount", "_load_timestamp",
]

_RENAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}


def stg_trips(raw: DataFrame) -> DataFrame:
    """Trips with both times set and the dropoff strictly after the pickup.

    ``trip_id`` hashes the vendor and both times as epoch microseconds, so
    rows with the same vendor and times share an id; repeats are kept.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    valid = raw.where(pickup.isNotNull() & dropoff.isNotNull() & (dropoff > pickup))
    trip_id = surrogate_key(F.col("vendorid"), epoch_micros(pickup), epoch_micros(dropoff))
    renamed = [F.col(c).alias(_RENAMES.get(c, c)) for c in raw.columns if c != "source_file"]
    return valid.select(trip_id.alias("trip_id"), *renamed).select(*STG_TRIP_COLUMNS)


def fct_trips(stg: DataFrame) -> DataFrame:
    """Staged trips with ``trip_duration_minutes``; one row per staged row."""
    duration = minute_boundaries(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return stg.withColumn("trip_duration_minutes", duration.cast("bigint")).select(*FCT_TRIP_COLUMNS)


def dim_pickup_zones(zones: DataFrame) -> DataFrame:
    """The zone lookup renamed; ``N/A`` is a value and repeated names stay."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("zone_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def zone_day_figures(fct: DataFrame) -> DataFrame:
    """Trips, revenue and means per (pickup day, pickup zone)."""
    return fct.groupBy(
        trunc_day(F.col("pickup_datetime")).alias("trip_date"),
        F.col("pickup_location_id").alias("zone_id"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("trip_distance").alias("avg_distance_miles"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def with_zone_attributes(daily: DataFrame, zones: DataFrame) -> DataFrame:
    """Figures of zone-days with their zone's attributes, from the broadcast 265-row dimension.

    Zones missing from the dimension keep their rows with NULL attributes.
    """
    dim = F.broadcast(
        zones.select(
            "zone_id",
            F.col("zone").alias("zone_name"),
            "borough",
            "service_zone",
        )
    )
    return daily.join(dim, "zone_id", "left").select(
        "trip_date", "zone_id", "zone_name", "borough", "service_zone", "trip_count",
        "total_revenue", "avg_fare", "avg_tip", "avg_distance_miles", "avg_duration_minutes",
    )


def agg_daily_revenue_by_zone(fct: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and means per (pickup day, pickup zone), with zone attributes.

    The fact is aggregated before the join (partial aggregation runs map-side,
    which also absorbs hot zones).
    """
    return with_zone_attributes(zone_day_figures(fct), zones)
