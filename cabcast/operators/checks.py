"""Generic data-quality checks.

Each check returns the violating rows (or groups) as a DataFrame, so an empty
result means the check passes.  Row-level checks are a filter; grouped checks
aggregate with partial (map-side) aggregation first, so a hot key costs one
combined row per task rather than all its rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.time import add_days, add_hours
from cabcast.operators.tables import split_by_repeats


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, few_repeats: bool = False) -> DataFrame:
    """Non-NULL values seen more than once, with their counts.

    ``few_repeats`` suits large tables with hardly any repeated value: a first
    pass then picks out the rows to count.
    """
    rows = df.where(F.col(col).isNotNull()).select(col)
    return (
        (split_by_repeats(rows, [col])[1] if few_repeats else rows)
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Non-NULL values outside the accepted list, with counts; NULL passes."""
    return (
        df.where(~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_not_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Forbidden values that occur, with counts; NULL is never forbidden."""
    return df.where(F.col(col).isin(*values)).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))


def check_relationships(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL key has no row in the parent (an anti join)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_relationships_where(
    df: DataFrame, col: str, parent: DataFrame, field: str, from_cond=None, to_cond=None
) -> DataFrame:
    """``check_relationships`` with a filter on each side."""
    child = df if from_cond is None else df.where(_expr(from_cond))
    par = parent if to_cond is None else parent.where(_expr(to_cond))
    return check_relationships(child, col, par, field)


def _expr(e) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def check_expression(df: DataFrame, expression, col: str | None = None) -> DataFrame:
    """Rows where the predicate is false; an unknown (NULL) result passes.

    With ``col`` the expression is a suffix applied to that column, such as ``">= 0"``.
    """
    pred = F.expr(f"`{col}` {expression}") if col is not None else _expr(expression)
    return df.where(~pred)


def check_accepted_range(
    df: DataFrame, col: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    """Rows outside either optional bound; NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    return df.where(bad)


def check_unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key tuples seen more than once; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)


def check_at_least_one(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Groups without a single non-NULL value, with their row counts."""
    agg = (df.groupBy(*by) if by else df.groupBy()).agg(
        F.count(col).alias("_non_null"), F.count(F.lit(1)).alias("n_records")
    )
    return agg.where(F.col("_non_null") == 0).drop("_non_null")


def check_not_constant(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Groups whose non-NULL values hold exactly one distinct value, with that value."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(
        F.count_distinct(col).alias("_distinct"),
        F.min(col).alias(col),
        F.count(F.lit(1)).alias("n_records"),
    )
    return agg.where(F.col("_distinct") == 1).drop("_distinct")


def check_not_empty_string(df: DataFrame, cols: list[str], keys: list[str], trim: bool = True) -> DataFrame:
    """One row per (row, column) whose value is the empty string, after an optional trim."""
    parts = []
    for c in cols:
        v = F.trim(F.col(c)) if trim else F.col(c)
        parts.append(df.where(v == "").select(*keys, F.lit(c).alias("column_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null_proportion(
    df: DataFrame, col: str, at_least: float, at_most: float = 1.0, by: list[str] | None = None
) -> DataFrame:
    """Groups whose share of non-NULL values lies outside the inclusive bounds."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    agg = grouped.agg(
        F.try_divide(F.count(col).cast("double"), F.count(F.lit(1)).cast("double")).alias("non_null_share"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return agg.where((F.col("non_null_share") < at_least) | (F.col("non_null_share") > at_most))


def check_recency(
    df: DataFrame, field: str, as_of, days: int = 0, hours: int = 0, by: list[str] | None = None,
    ignore_time: bool = False,
) -> DataFrame:
    """Groups whose newest value is before ``as_of`` minus the interval."""
    t = as_of if isinstance(as_of, Column) else F.lit(
        as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    ).cast("timestamp_ntz")
    threshold = add_hours(add_days(t, -days), -hours)
    grouped = df.groupBy(*by) if by else df.groupBy()
    newest = grouped.agg(F.max(field).alias("most_recent"))
    if ignore_time:
        bad = F.to_date("most_recent") < F.to_date(threshold)
    else:
        bad = F.col("most_recent") < threshold
    return newest.where(bad)


def check_sequential_values(
    df: DataFrame,
    col: str,
    step=None,
    by: list[str] | None = None,
    bucket: Column | None = None,
    previous_name: str = "previous_value",
) -> DataFrame:
    """Rows whose value is not the previous row's value plus one step.

    ``step`` maps the previous value (a Column) to the expected one; the
    default adds 1.  The
    first row of each group passes; a repeated value fails.  With ``bucket``
    (an expression coarser than ``col``, such as the value's month) the
    ordering window is split into buckets so no single task holds a whole
    group; the first row of a bucket is compared with the last value of the
    group's previous non-empty bucket, taken from a small per-bucket aggregate.
    """
    by = by or []
    prev_name = previous_name
    rows = df.where(F.col(col).isNotNull())
    if bucket is None:
        w = Window.partitionBy(*by).orderBy(col)
        with_prev = rows.withColumn(prev_name, F.lag(col).over(w))
    else:
        rows = rows.withColumn("_bucket", bucket)
        w = Window.partitionBy(*by, "_bucket").orderBy(col)
        with_prev = rows.withColumn("_lag", F.lag(col).over(w))
        edges = rows.groupBy(*by, "_bucket").agg(F.max(col).alias("_bucket_max"))
        wb = Window.partitionBy(*by).orderBy("_bucket")
        edges = edges.withColumn("_prev_bucket_max", F.lag("_bucket_max").over(wb)).drop("_bucket_max")
        # Null group values are a group too.
        edges = edges.select(*[F.col(c).alias(f"_edge_{c}") for c in [*by, "_bucket"]], "_prev_bucket_max")
        same_group = [F.col(c).eqNullSafe(F.col(f"_edge_{c}")) for c in [*by, "_bucket"]]
        with_prev = with_prev.join(edges, same_group, "left").select(
            *[c for c in rows.columns if c != "_bucket"],
            F.coalesce(F.col("_lag"), F.col("_prev_bucket_max")).alias(prev_name),
        )
    expected = step(F.col(prev_name)) if step is not None else F.col(prev_name) + 1
    return with_prev.where(F.col(prev_name).isNotNull() & ~(F.col(col) == expected))


def check_exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: list[str] | None = None,
    gaps: str = "allowed",
    zero_length: bool = False,
    key: list[str] | None = None,
) -> DataFrame:
    """Ranges that are empty or overlap the next range of their partition.

    Rules: ``lower < upper`` (``<=`` with zero-length ranges allowed), and
    ``upper OP next lower`` with OP ``<=`` (gaps allowed), ``=`` (not allowed)
    or ``<`` (required).  A NULL bound fails; the last range skips the second
    rule.  ``key`` breaks ties in the ordering.
    """
    ops = {"allowed": lambda a, b: a <= b, "not_allowed": lambda a, b: a == b, "required": lambda a, b: a < b}
    order = [lower, upper, *(key or [])]
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    lo, hi = F.col(lower), F.col(upper)
    nxt = F.lead(lower).over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    with_next = df.withColumn("_next_lower", nxt).withColumn("_is_last", is_last)
    first_ok = (lo <= hi) if zero_length else (lo < hi)
    second_ok = F.col("_is_last") | ops[gaps](hi, F.col("_next_lower"))
    ok = F.coalesce(first_ok, F.lit(False)) & F.coalesce(second_ok, F.lit(False))
    return with_next.where(~ok)


def _grouped_counts(df: DataFrame, by: list[str], name: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def check_equal_rowcount(a: DataFrame, b: DataFrame, by: list[str]) -> DataFrame:
    """Row counts of both sides per group; ``diff_count`` is 0 where a side lacks the group."""
    ca, cb = _grouped_counts(a, by, "count_a"), _grouped_counts(b, by, "count_b")
    joined = ca.join(cb, by, "full")
    diff = F.coalesce(F.abs(F.col("count_a") - F.col("count_b")), F.lit(0)).cast("bigint")
    return joined.select(*by, "count_a", "count_b", diff.alias("diff_count"))


def check_fewer_rows_than(a: DataFrame, b: DataFrame, by: list[str]) -> DataFrame:
    """Per group: the excess of a over b, 1 when equal, 0 when fewer or a side is absent."""
    ca, cb = _grouped_counts(a, by, "count_a"), _grouped_counts(b, by, "count_b")
    joined = ca.join(cb, by, "full")
    a_, b_ = F.col("count_a"), F.col("count_b")
    delta = (
        F.when(a_.isNull() | b_.isNull(), F.lit(0))
        .when(a_ > b_, a_ - b_)
        .when(a_ == b_, F.lit(1))
        .otherwise(F.lit(0))
    ).cast("bigint")
    return joined.select(*by, "count_a", "count_b", delta.alias("row_count_delta"))


def _tagged(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both sides, so that one grouping compares them and reads each side once."""
    return a.withColumn("_in_a", F.lit(True)).unionAll(b.withColumn("_in_a", F.lit(False)))


def check_cardinality_equality(a: DataFrame, col_a: str, b: DataFrame, col_b: str) -> DataFrame:
    """(value, count) pairs found on one side only, tagged ``a_only`` / ``b_only``."""
    both = _tagged(a.select(F.col(col_a).alias("value")), b.select(F.col(col_b).alias("value")))
    counts = both.groupBy("value").agg(F.count_if("_in_a").alias("a_only"), F.count_if(~F.col("_in_a")).alias("b_only"))
    sides = F.array(*[F.struct(F.col(side).alias("n_records"), F.lit(side).alias("which_side")) for side in ("a_only", "b_only")])
    return counts.where("a_only != b_only").select("value", F.inline(sides)).where("n_records > 0")


def check_equality(
    a: DataFrame,
    b: DataFrame,
    compare_columns: list[str] | None = None,
    exclude_columns: list[str] | None = None,
    precision: int | None = None,
) -> DataFrame:
    """Distinct rows on one side only, tagged ``which_diff`` ``a_minus_b`` / ``b_minus_a``.

    NULLs compare equal.  With ``precision`` numeric columns are rounded first.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    cols = compare_columns or [c for c in a.columns if c not in set(exclude_columns or [])]

    def prep(df: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            t = df.schema[c].dataType.typeName()
            if precision and t in ("double", "float", "decimal"):
                out.append(F.round(F.col(c), precision).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    one_sided = _tagged(prep(a), prep(b)).groupBy(*cols).agg(F.bool_and("_in_a").alias("_only_a"), F.bool_or("_in_a").alias("_any_a"))
    return one_sided.where("_only_a or not _any_a").select(F.when(F.col("_only_a"), "a_minus_b").otherwise("b_minus_a").alias("which_diff"), *cols)


def check_missing_days(df: DataFrame, col: str) -> DataFrame:
    """Calendar days between the first and last value of ``col`` with no row.

    The day list is one ``sequence`` over the date range, which is bounded
    by the calendar span, not by the row count.
    """
    days = df.select(F.to_date(col).alias("_d")).where(F.col("_d").isNotNull())
    bounds = days.agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi")).where(F.col("_lo").isNotNull())
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 day"))).alias("missing_date"))
    present = days.select(F.col("_d").alias("missing_date")).distinct()
    return spine.join(present, "missing_date", "left_anti")
