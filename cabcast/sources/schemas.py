"""Fixed schemas of the raw tables and of the landed files."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trips table: column, type.  Id, count and code columns are whole numbers,
# money and distance are doubles, times are zone-less wall-clock values.
RAW_TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.LongType()),
    ("dolocationid", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]

# Longest text the one-character flag column can hold.
FLAG_WIDTH = {"store_and_fwd_flag": 1}

RAW_TRIPS = T.StructType(
    [T.StructField(n, t) for n, t in RAW_TRIP_COLUMNS]
    + [
        T.StructField("_load_timestamp", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Landed trip file layout: the feed's own field names and physical types.
LANDED_TRIP_FILE = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)

# Weather report fields kept at load: 1-based position in the pipe-delimited
# line and raw column name.
WEATHER_FIELDS: list[tuple[int, str]] = [
    (1, "station"),
    (2, "station_name"),
    (3, "date"),
    (12, "temperature"),
    (42, "wind_speed"),
    (48, "wind_gust"),
    (54, "precipitation"),
    (60, "relative_humidity"),
    (126, "snow_depth"),
    (150, "sky_condition"),
    (72, "pres_wx_mw1"),
]

# Number of fields in a well-formed weather report line.
WEATHER_FIELD_COUNT = 200

# Whole-field tokens that mean a missing value in weather files.
WEATHER_NULL_TOKENS = ["", "NULL", "null", "M"]

RAW_WEATHER = T.StructType(
    [T.StructField(n, T.StringType()) for _, n in WEATHER_FIELDS]
    + [
        T.StructField("_load_timestamp", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
    ]
)

# Zone lookup seed, read with this schema rather than inferred.
TAXI_ZONES = T.StructType(
    [
        T.StructField("LocationID", T.LongType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

LANDED_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("file_last_modified", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Lists of landed files are broadcast up to this many files.
MAX_BROADCAST_FILES = 1_000_000

# Raw table names used by the load ledger.
TRIPS_TABLE = "yellow_taxi"
WEATHER_TABLE = "hourly_lga"
