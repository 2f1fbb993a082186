"""Append-only raw tables with their quarantine, loaded once per landed file.

Each raw table is stored partitioned by ``source_file``.  A load first compares
the landing area's listing (names, sizes and times) with that of the last load
and reads nothing if they are equal.  Otherwise it counts the landed rows of
each file and compares them with the table's small load ledger.
It binds only rows of files that are new, have grown or landed again, listed
as landed or not, and overwrites exactly those files' partitions (dynamic
partition overwrite) before recording them in the ledger.  A load retried after a failure rewrites
the same partitions, so no file is ever stored twice.  Loaded and rejected
rows of a file are written by the same job, and their numbers are kept in the
ledger, so that load reports need not read the raw tables.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.session import bounded_broadcast, written_in_place
from cabcast.sources import schemas
from cabcast.sources.store import Warehouse
from cabcast.sources.trips_load import bind_trip_rows
from cabcast.sources.weather_load import parse_weather_lines

TRIPS = "raw_yellow_taxi"
WEATHER = "raw_hourly_lga"

_TRIP_STORED = T.StructType(
    [f for f in schemas.RAW_TRIPS.fields if f.name != "source_file"]
    + [
        T.StructField("_reject_column", T.StringType()),
        T.StructField("_reject_value", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

_WEATHER_STORED = T.StructType(
    [f for f in schemas.RAW_WEATHER.fields if f.name != "source_file"]
    + [
        T.StructField("field_count", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

_LEDGER = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("rows_landed", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

_LISTING = "path string, modificationTime timestamp, length long"

# What marks a stored row as rejected, per raw table.
_REJECTED = {TRIPS: "_reject_column", WEATHER: "line"}


def landing_listing(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Path, time and size of the files that ``landed`` is read from; their contents are not read."""
    files = landed.inputFiles()
    if not files:
        return wh.spark.createDataFrame([], _LISTING)
    return wh.spark.read.format("binaryFile").load([unquote(f) for f in files]).select("path", "modificationTime", "length")


def _unchanged(wh: Warehouse, name: str, listing: DataFrame) -> bool:
    """Whether the landing area is as the last load of the table left it."""
    seen = f"{name}__landing"
    if not wh.exists(seen):
        return False
    last = wh.read(seen, _LISTING)
    return listing.exceptAll(last).isEmpty() and last.exceptAll(listing).isEmpty()


def _last_loads(wh: Warehouse, name: str) -> DataFrame:
    """The newest ledger entry of each file."""
    values = F.struct(*[f.name for f in _LEDGER.fields if f.name != "file_name"])
    return wh.read(f"{name}__loaded_files", _LEDGER).groupBy("file_name").agg(F.max_by(values, "recorded_at").alias("last")).select("file_name", "last.*")


def _load_new_files(
    wh: Warehouse,
    name: str,
    table_name: str,
    landed: DataFrame,
    file_column: str,
    files: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    stored: T.StructType,
) -> None:
    """Load the rows of ``landed`` whose file the ledger lacks or knows with another row count or time."""
    listed = files.where(F.col("table_name") == table_name).groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
    listing = landing_listing(wh, landed).unionAll(landing_listing(wh, files))
    # Rows that are not read from files have no listing to go by.
    if landed.inputFiles() and _unchanged(wh, name, listing):
        return
    listing = listing.checkpoint()
    pieces = landed.select(F.col(file_column).alias("file_name"), F.spark_partition_id().alias("task")).groupBy("file_name", "task").agg(F.count("*").alias("n"))
    counted = pieces.groupBy("file_name").agg(F.sum("n").alias("rows_landed"), F.count("*").alias("pieces"), F.max("task").alias("last_task"))
    pending = counted.join(listed, "file_name", "left").select("file_name", "loaded_at", "rows_landed", "pieces", "last_task")
    if wh.exists(f"{name}__loaded_files"):
        last = _last_loads(wh, name).withColumnRenamed("file_name", "known")
        same = (
            (pending.file_name == last.known)
            & pending.loaded_at.eqNullSafe(last.loaded_at)
            & (pending.rows_landed == last.rows_landed)
        )
        pending = pending.join(last, same, "left_anti")
    # One row a file, fixed before the load so that the ledger records what was loaded.
    pending = bounded_broadcast(pending.checkpoint(), schemas.MAX_BROADCAST_FILES)
    found = pending.agg(F.count("*").alias("files"), F.sum("pieces").alias("pieces"), F.max("last_task").alias("last_task")).first()
    if found.files:
        new = landed.join(pending.select(F.col("file_name").alias("_new_file")), F.col(file_column) == F.col("_new_file"), "left_semi")
        # Where files lie one after the other, only the tasks' edges cut them.
        together = found.pieces <= 2 * (found.files + found.last_task + 1)
        store_rows(wh, name, build(new).select(*[f.name for f in stored.fields]), together)
        record_loaded(wh, name, pending, stored)
    listing.write.mode("overwrite").parquet(wh.path(f"{name}__landing"))


def store_rows(wh: Warehouse, name: str, rows: DataFrame, together: bool = False) -> None:
    """Overwrite the partitions of the files present in ``rows``; others stay.

    Rows are gathered by file first, so that few tasks write to a partition;
    Spark splits large files again. If the rows of a file already lie
    ``together``, each task writes the ones it has, and none is moved.
    """
    with written_in_place(rows.sparkSession):
        (
            (rows if together else rows.hint("rebalance", F.col("source_file")))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file")
            .parquet(wh.path(name))
        )


def record_loaded(wh: Warehouse, name: str, files: DataFrame, stored: T.StructType) -> None:
    """Add ``file_name, loaded_at, rows_landed`` rows to the ledger, with what the files' partitions now hold."""
    bad = F.col(_REJECTED[name]).isNotNull()
    written = (
        wh.read(name, stored)
        .join(files.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
        .groupBy(F.col("source_file").alias("written"))
        .agg(F.count_if(~bad).alias("rows_loaded"), F.count_if(bad).alias("rows_rejected"))
    )
    entries = files.join(written, F.col("file_name") == F.col("written"), "left").select(
        "file_name", "loaded_at", "rows_landed",
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("rows_loaded", "rows_rejected")],
        F.current_timestamp().alias("recorded_at"),
    )
    entries.write.mode("append").parquet(wh.path(f"{name}__loaded_files"))


def trip_stored_rows(checked: DataFrame) -> DataFrame:
    """Bound trip rows in the stored layout of the raw trips table."""
    return checked.select(*[f.name for f in _TRIP_STORED.fields])


def weather_stored_rows(load) -> DataFrame:
    """Parsed weather lines in the stored layout of the raw weather table."""
    good = load.rows.select(
        *[F.col(f.name) for f in schemas.RAW_WEATHER.fields],
        F.lit(schemas.WEATHER_FIELD_COUNT).cast("bigint").alias("field_count"),
        F.lit(None).cast("string").alias("line"),
    )
    bad = load.rejected.select(
        *[
            F.lit(None).cast(f.dataType).alias(f.name)
            for f in schemas.RAW_WEATHER.fields
            if f.name not in ("source_file", "line_number")
        ],
        "source_file",
        "line_number",
        "field_count",
        "line",
    )
    return good.unionByName(bad).select(*[f.name for f in _WEATHER_STORED.fields])


def load_trips(wh: Warehouse, trip_records: DataFrame, files: DataFrame) -> None:
    """Load the rows of newly landed trip files into the raw trips table."""

    def build(landed: DataFrame) -> DataFrame:
        return bind_trip_rows(landed, files).checked

    _load_new_files(wh, TRIPS, schemas.TRIPS_TABLE, trip_records, "_source_file", files, build, _TRIP_STORED)


def load_weather(wh: Warehouse, weather_lines: DataFrame, files: DataFrame) -> None:
    """Load the lines of newly landed weather files into the raw weather table."""

    def build(landed: DataFrame) -> DataFrame:
        return weather_stored_rows(parse_weather_lines(landed, files))

    _load_new_files(wh, WEATHER, schemas.WEATHER_TABLE, weather_lines, "source_file", files, build, _WEATHER_STORED)


def _stored(wh: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    if not wh.exists(name):
        return wh.spark.createDataFrame([], schema)
    return wh.read(name, schema)


def raw_trips(wh: Warehouse) -> DataFrame:
    return _stored(wh, TRIPS, _TRIP_STORED).where(F.col("_reject_column").isNull()).select(
        *[f.name for f in schemas.RAW_TRIPS.fields]
    )


def trip_quarantine(wh: Warehouse) -> DataFrame:
    return _stored(wh, TRIPS, _TRIP_STORED).where(F.col("_reject_column").isNotNull()).select(
        "source_file",
        F.col("_reject_column").alias("column_name"),
        F.col("_reject_value").alias("bad_value"),
        "tpep_pickup_datetime",
    )


def raw_weather(wh: Warehouse) -> DataFrame:
    return _stored(wh, WEATHER, _WEATHER_STORED).where(F.col("line").isNull()).select(
        *[f.name for f in schemas.RAW_WEATHER.fields]
    )


def weather_quarantine(wh: Warehouse) -> DataFrame:
    return _stored(wh, WEATHER, _WEATHER_STORED).where(F.col("line").isNotNull()).select(
        "source_file", "line_number", "field_count", "line"
    )


def is_loaded(wh: Warehouse, name: str) -> bool:
    """Whether the raw table has been loaded before."""
    return wh.exists(f"{name}__loaded_files")


def file_counts(wh: Warehouse) -> list[DataFrame]:
    """Loaded and rejected rows per stored file, for both raw tables, from their ledgers."""
    return [
        _last_loads(wh, name).select(F.col("file_name").alias("source_file"), "rows_loaded", "rows_rejected")
        for name in (TRIPS, WEATHER)
        if is_loaded(wh, name)
    ]
