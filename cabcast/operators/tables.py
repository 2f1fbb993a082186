"""Reusable table utilities: dedup, spines, pivots, unions, value counts, histograms."""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.functions.numbers import haversine

# Name of the column that tags each unioned row with the relation it came from.
SOURCE_RELATION_COLUMN = "_dbt_source_relation"


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """First row of each key under ``order_by``; NULL keys form one group.

    ``row_number() == 1`` lets Spark insert a per-task group limit before the
    shuffle, so only one candidate per key and task is exchanged.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Repeated keys are broadcast up to this number.
MAX_REPEATED_KEYS = 5_000_000


def split_by_repeats(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is in no other row, and the rest, for tables in which few keys repeat.

    A first pass counts the keys by their hashes, so the rest may hold a few
    single rows too. With too many repeated keys it is the whole table.
    """
    hashes = df.groupBy(F.xxhash64(*keys).alias("key_hash")).agg(F.count(F.lit(1)).alias("n"))
    repeated = hashes.where("n > 1").select("key_hash").checkpoint()
    if repeated.count() > MAX_REPEATED_KEYS:
        return df.limit(0), df
    hashed = df.withColumn("key_hash", F.xxhash64(*keys))
    return tuple(hashed.join(F.broadcast(repeated), "key_hash", how).select(*df.columns) for how in ("left_anti", "left_semi"))


def deduplicate_few(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """:func:`deduplicate` for tables in which few keys repeat.

    Only rows with repeated keys are shuffled and compared; the others are
    kept as they are.
    """
    once, several = split_by_repeats(df, keys)
    return once.unionByName(deduplicate(several, keys, order_by))


def greatest_first(cols: list[str]) -> list[Column]:
    """Ordering that puts the greatest row first, comparing ``cols`` in turn, NULL lowest."""
    return [F.col(c).desc_nulls_last() for c in cols]


_FIXED_STEPS = {
    "second": dt.timedelta(seconds=1), "minute": dt.timedelta(minutes=1), "hour": dt.timedelta(hours=1),
    "day": dt.timedelta(days=1), "week": dt.timedelta(weeks=1),
}
_MONTH_STEPS = {"month": 1, "quarter": 3, "year": 12}


def date_spine(spark: SparkSession, datepart: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One ``date_<part>`` row per period from ``start`` (included) to ``end`` (excluded).

    Periods are counted from ``start``, from seconds to years. A month without
    the day of ``start`` gets its last day. Built from ``spark.range``, so the
    spine is generated in parallel.
    """
    k = F.col("id").cast("int")
    if datepart in _FIXED_STEPS:
        step = _FIXED_STEPS[datepart]
        n = -(-(end - start) // step)
        offset = F.make_dt_interval(k * step.days, F.lit(0), F.lit(0), k * F.lit(step.seconds).cast("decimal(18,6)"))
    elif datepart in _MONTH_STEPS:
        months = _MONTH_STEPS[datepart]
        n = ((end.year - start.year) * 12 + end.month - start.month) // months + 1
        offset = F.make_ym_interval(F.lit(0), k * months)
    else:
        raise ValueError(f"datepart must be one of {sorted(_FIXED_STEPS | _MONTH_STEPS)}")
    origin, last = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (start, end))
    return spark.range(max(0, n)).select((origin + offset).alias(f"date_{datepart}")).where(F.col(f"date_{datepart}") < last)


def generate_series(spark: SparkSession, n: int) -> DataFrame:
    """``generated_number`` 1 to n."""
    if n <= 0:
        raise ValueError("n must be positive")
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


def pivot_values(
    df: DataFrame,
    by: list[str],
    col: str,
    values: list,
    agg: str = "sum",
    then_value=1,
    else_value=0,
    prefix: str = "",
    suffix: str = "",
    names: list[str] | None = None,
    cmp: str = "=",
    distinct: bool = False,
) -> DataFrame:
    """One conditional aggregate per value: ``agg(when(col == v, then).otherwise(else))``.

    Unlike ``groupBy().pivot()``, a value absent from a group gives ``else``
    (0 by default) instead of NULL. ``cmp`` compares the column with the value
    in another way, such as ``>=`` or ``like``. With ``distinct``, equal values
    count once; ``then_value`` may be a column.
    """
    return df.groupBy(*by).agg(
        *pivot_aggregates(col, values, agg, then_value, else_value, prefix, suffix, names, cmp, distinct)
    )


_COMPARISONS = {
    "=": Column.__eq__, "!=": Column.__ne__, "<": Column.__lt__, "<=": Column.__le__, ">": Column.__gt__, ">=": Column.__ge__,
    "like": F.like, "ilike": F.ilike,
}


def pivot_aggregates(
    col: str,
    values: list,
    agg: str = "sum",
    then_value=1,
    else_value=0,
    prefix: str = "",
    suffix: str = "",
    names: list[str] | None = None,
    cmp: str = "=",
    distinct: bool = False,
) -> list[Column]:
    """The conditional aggregates of ``pivot_values``, to combine with other aggregates."""
    fn = getattr(F, f"{agg}_distinct" if distinct and agg in ("count", "sum") else agg)
    holds = _COMPARISONS[cmp]
    out = []
    for i, v in enumerate(values):
        name = names[i] if names else f"{prefix}{v}{suffix}"
        out.append(fn(F.when(holds(F.col(col), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))).alias(name))
    return out


def unpivot(
    df: DataFrame,
    exclude: list[str],
    remove: list[str] | None = None,
    field_name: str = "field_name",
    value_name: str = "value",
    cast_to: str = "string",
) -> DataFrame:
    """Columns to rows: ``exclude`` columns stay as ids, ``remove`` columns are dropped.

    NULL values are kept as rows.
    """
    drop = set(exclude) | set(remove or [])
    measures = [c for c in df.columns if c not in drop]
    casted = df.select(*exclude, *[F.col(c).cast(cast_to).alias(c) for c in measures])
    return casted.unpivot(exclude, measures, field_name, value_name)


# Relations that are united in one plan.
MAX_UNITED = 50


def _united(parts: list[DataFrame]) -> DataFrame:
    """All rows of DataFrames with the same columns.

    Every task reports on all relations in its plan. Many relations are
    therefore united and stored in groups first, so that these reports grow
    with the number of relations and not with its square.
    """
    while True:
        groups = [reduce(DataFrame.unionByName, parts[i : i + MAX_UNITED]) for i in range(0, len(parts), MAX_UNITED)]
        if len(groups) == 1:
            return groups[0]
        parts = [group.checkpoint() for group in groups]


def union_relations(
    named: dict[str, DataFrame],
    source_column: str = SOURCE_RELATION_COLUMN,
    include: list[str] | None = None,
    exclude: list[str] | None = None,
    column_override: dict[str, str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Union all rows by column name; missing columns are NULL; the first-seen type wins.

    Each row is tagged with the name of the relation it came from.
    ``column_override`` names other types for some columns. ``where`` is applied
    to every relation as it is, before the union.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    columns: dict[str, T.DataType | str] = {}
    for df in named.values():
        for f in df.schema.fields:
            columns.setdefault(f.name.lower(), f.dataType)
    columns |= {name.lower(): kind for name, kind in (column_override or {}).items() if name.lower() in columns}
    keep = [c for c in columns if (not include or c in include) and c not in set(exclude or [])]
    parts = []
    for rel, df in named.items():
        lower = {f.name.lower(): f.name for f in df.schema.fields}
        parts.append(
            (df if where is None else df.where(where)).select(
                *[
                    (F.col(f"`{lower[c]}`") if c in lower else F.lit(None)).cast(columns[c]).alias(c)
                    for c in keep
                ],
                F.lit(rel).alias(source_column),
            )
        )
    return _united(parts)


def union_by_pattern(
    spark: SparkSession,
    table_pattern: str,
    database: str | None = None,
    exclude: list[str] | None = None,
    source_column: str = SOURCE_RELATION_COLUMN,
    schema_pattern: str | None = None,
) -> DataFrame:
    """Union every catalog table whose name matches ``table_pattern`` (``%`` and ``_``
    wildcards, case-insensitive), by column name, tagging each row with its table.

    Tables are looked for in one database, or in all those that match ``schema_pattern``.
    """
    matches = lambda pattern, name: re.fullmatch(re.escape(pattern).replace("%", ".*").replace("_", "."), name, re.IGNORECASE | re.DOTALL)
    skip = {e.lower() for e in exclude or []}
    schemas = [database] if schema_pattern is None else sorted(d.name for d in spark.catalog.listDatabases() if matches(schema_pattern, d.name))
    found = {}
    for schema in schemas:
        for t in sorted(spark.catalog.listTables(schema), key=lambda t: t.name):
            if matches(table_pattern, t.name) and t.name.lower() not in skip:
                name = t.name if schema is None or schema_pattern is None else f"{schema}.{t.name}"
                found[name] = spark.table(f"{schema}.{t.name}" if schema else t.name)
    if not found:
        raise ValueError(f"no table matches {table_pattern!r}")
    return union_relations(found, source_column=source_column)


def select_star(df: DataFrame, exclude: list[str] | None = None, prefix: str = "", suffix: str = "") -> DataFrame:
    """Every column except ``exclude`` (ignoring case), optionally renamed."""
    ex = {c.lower() for c in exclude or []}
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in ex])


def column_values(
    df: DataFrame,
    col: str,
    max_records: int | None = None,
    where: Column | str | None = None,
    order_by: Column | None = None,
    default: list | None = None,
) -> DataFrame:
    """Distinct values with counts, most frequent first (ties by value, NULL last).

    ``order_by`` is another aggregate to rank the values by, greatest first.
    If no row meets ``where``, the ``default`` values are returned in their
    order, with counts of 0. ``value_rank`` is a global rank over the distinct
    values, which are few by nature (codes of a column), not over the rows.
    """
    rows = df if where is None else df.where(where)
    if default is not None and rows.isEmpty():
        kind = df.select(F.col(col)).schema[0].dataType.simpleString()
        ranked = df.sparkSession.createDataFrame([(v, 0, i) for i, v in enumerate(default, 1)], f"value {kind}, n_records long, value_rank long")
    else:
        n = F.count(F.lit(1))
        counts = rows.groupBy(F.col(col).alias("value")).agg(n.alias("n_records"), (n if order_by is None else order_by).alias("_order"))
        w = Window.orderBy(F.desc_nulls_last("_order"), F.desc("n_records"), F.asc_nulls_last("value"))
        ranked = counts.select("value", "n_records", F.row_number().over(w).cast("bigint").alias("value_rank"))
    if max_records is not None:
        ranked = ranked.where(F.col("value_rank") <= max_records)
    return ranked


def blank_to_null(df: DataFrame) -> DataFrame:
    """The empty string becomes NULL in every string column."""
    return df.select(
        *[
            F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def width_bucket_histogram(df: DataFrame, col: str, low: float, high: float, n: int) -> DataFrame:
    """Rows per equal-width bucket: 0 below ``low``, ``n + 1`` at or above ``high``."""
    w = (high - low) / n
    bucket = F.width_bucket(F.col(col), F.lit(float(low)), F.lit(float(high)), F.lit(n))
    counts = df.where(F.col(col).isNotNull()).groupBy(bucket.cast("bigint").alias("bucket")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    b = F.col("bucket")
    lower = F.when(b == 0, F.lit(None).cast("double")).when(b == n + 1, F.lit(float(high))).otherwise(low + (b - 1) * w)
    upper = F.when(b == 0, F.lit(float(low))).when(b == n + 1, F.lit(None).cast("double")).otherwise(low + b * w)
    return counts.select("bucket", lower.cast("double").alias("lower_bound"), upper.cast("double").alias("upper_bound"), "trip_count")


def haversine_enrich(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, unit: str = "mi", name: str | None = None) -> DataFrame:
    """Adds the great-circle distance between two points of each row."""
    return df.withColumn(name or f"distance_{unit}", haversine(lat1, lon1, lat2, lon2, unit))


def traffic_by(df: DataFrame, key: Column, name: str, count_name: str = "n_pages") -> DataFrame:
    """Rows per value of a derived key (NULL is one group)."""
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
