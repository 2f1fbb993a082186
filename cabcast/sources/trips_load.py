"""Loading landed trip rows into the raw trips table.

Fields bind by name, ignoring case, and are cast to the raw schema.  A row is
rejected, not loaded, when one of its non-NULL values cannot be stored in its
raw column; the load goes on with the other rows.  Good and rejected rows come
from the same projection, so the two always partition the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.session import bounded_broadcast
from cabcast.sources import schemas


def _store_value(src: Column, src_type: T.DataType, name: str, target: T.DataType) -> Column:
    """``src`` converted to the raw column type, NULL where it cannot be stored."""
    if isinstance(target, T.LongType):
        if isinstance(src_type, (T.FloatType, T.DoubleType, T.DecimalType)):
            # Whole-number columns round halves away from zero.
            return F.round(src, 0).try_cast("bigint")
        if isinstance(src_type, T.StringType):
            return F.round(src.try_cast("double"), 0).try_cast("bigint")
        return src.try_cast("bigint")
    if isinstance(target, T.DoubleType):
        return src.try_cast("double")
    if isinstance(target, T.TimestampNTZType):
        if isinstance(src_type, T.TimestampNTZType):
            return src
        if isinstance(src_type, (T.LongType, T.IntegerType)):
            seconds = (src.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
            return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
        return src.try_cast("timestamp_ntz")
    if isinstance(target, T.StringType):
        text = src.cast("string")
        width = schemas.FLAG_WIDTH.get(name)
        return F.when(F.length(text) <= width, text) if width else text
    return src.try_cast(target)


@dataclass
class TripLoad:
    """Result of binding landed trip rows to the raw schema.

    ``checked`` has every raw column plus ``_reject_column`` / ``_reject_value``
    (NULL for rows that load); ``rows`` and ``rejected`` are its two halves.
    """

    checked: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.checked.where(F.col("_reject_column").isNull()).select(
            *[f.name for f in schemas.RAW_TRIPS.fields]
        )

    @property
    def rejected(self) -> DataFrame:
        return self.checked.where(F.col("_reject_column").isNotNull()).select(
            "source_file",
            F.col("_reject_column").alias("column_name"),
            F.col("_reject_value").alias("bad_value"),
            "tpep_pickup_datetime",
        )

    def file_counts(self) -> DataFrame:
        """Rows loaded and rejected per source file."""
        bad = F.col("_reject_column").isNotNull()
        return self.checked.groupBy("source_file").agg(
            F.count_if(~bad).alias("rows_loaded"), F.count_if(bad).alias("rows_rejected")
        )


def bind_trip_rows(
    landed: DataFrame,
    files: DataFrame | None = None,
    file_column: str = "_source_file",
) -> TripLoad:
    """Bind landed trip rows to the raw trips schema.

    ``landed`` carries the file's own field names and physical types and a
    ``file_column`` naming the landed file.  ``files`` is the landed-file
    ledger; each row is stamped with its file's ``loaded_at``.  Without a
    ledger the row's own ``_load_timestamp`` is kept.
    """
    by_lower = {f.name.lower(): f for f in landed.schema.fields}
    values, sources, present = [], [], []
    for i, (name, dtype) in enumerate(schemas.RAW_TRIP_COLUMNS):
        field = by_lower.get(name)
        if field is None:
            values.append(F.lit(None).cast(dtype).alias(name))
            continue
        src = F.col(f"`{field.name}`")
        values.append(_store_value(src, field.dataType, name, dtype).alias(name))
        sources.append(src.cast("string").alias(f"_src_{i}"))
        present.append((i, name))

    src_file = F.col(f"`{file_column}`")
    if files is not None:
        ledger = files.select(F.col("file_name").alias("_ledger_file"), F.col("loaded_at").alias("_ledger_loaded_at"))
        ledger = bounded_broadcast(ledger, schemas.MAX_BROADCAST_FILES)
        landed = landed.join(ledger, src_file == F.col("_ledger_file"), "left")
        own = F.col("`_load_timestamp`") if "_load_timestamp" in by_lower else F.lit(None)
        load_ts = F.coalesce(F.col("_ledger_loaded_at"), own.cast("timestamp_ntz"))
    else:
        load_ts = F.col("`_load_timestamp`").cast("timestamp_ntz")

    # Two projections: stored values first, then the rejection test on them,
    # which keeps each generated expression small.
    stored = landed.select(*values, load_ts.alias("_load_timestamp"), src_file.alias("source_file"), *sources)
    bad = [(F.col(f"_src_{i}").isNotNull() & F.col(name).isNull(), name, F.col(f"_src_{i}")) for i, name in present]
    reject_column = F.coalesce(*[F.when(b, F.lit(n)) for b, n, _ in bad], F.lit(None).cast("string"))
    reject_value = F.coalesce(*[F.when(b, v) for b, _, v in bad], F.lit(None).cast("string"))
    checked = stored.select(
        *[f.name for f in schemas.RAW_TRIPS.fields],
        reject_column.alias("_reject_column"),
        reject_value.alias("_reject_value"),
    )
    return TripLoad(checked)


def trip_file_load(trip_records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Rows of landed trip files that load into the raw trips table."""
    return bind_trip_rows(trip_records, files).rows


def trip_rejected_rows(trip_records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Landed trip rows the load skips, with the first offending column and value."""
    return bind_trip_rows(trip_records, files).rejected
