"""Filters captures by the site lists that were in force when they were fetched.

List changes are dated: a site is added to a list, changes its category or is
taken off. Each change holds until the site's next one on the same list, which
makes validity intervals. A capture is compared with the entries for its host
and all parent domains whose interval contains the time of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name, site, category, valid_from, valid_to`` from ``list_name, site, changed_at, category``.

    A null ``category`` takes the site off the list. ``valid_to`` is exclusive, and
    null while an entry is in force. Of changes at the same time the greatest
    category counts. Changes without a site or a time are ignored.
    """
    dated = changes.where("site is not null and changed_at is not null").groupBy("list_name", F.lower("site").alias("site"), "changed_at")
    single = dated.agg(F.max("category").alias("category"))
    following = F.lead("changed_at").over(Window.partitionBy("list_name", "site").orderBy("changed_at"))
    return (
        single.select("list_name", "site", "category", F.col("changed_at").alias("valid_from"), following.alias("valid_to"))
        .where("category is not null")
    )


def host(url: Column) -> Column:
    """Lower-case host of a URL, without user and port; null if there is none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", F.regexp_replace(found, r"\.$", ""))


def _domains(name: Column) -> Column:
    """A host and its parent domains, the longest first."""
    parts = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id, host, listed, categories`` for every row of ``captures`` (``page_id, url, fetched_at``).

    ``categories`` has the sorted categories in force at the fetch. Captures
    without a host or a fetch time are on no list. Rows that repeat a ``page_id``
    with the same host and time come out once for each row.
    """
    rows = captures.select("page_id", host(F.col("url")).alias("host"), "fetched_at")
    keys = rows.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    entries = validity_intervals(changes)
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (
        keys.withColumn("site", F.explode(_domains(F.col("host"))))
        .join(entries, "site")
        .where(in_force)
        .groupBy("host", "fetched_at")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"))
    )
    return rows.join(found, ["host", "fetched_at"], "left").select(
        "page_id", "host", F.col("categories").isNotNull().alias("listed"), F.coalesce("categories", F.array().cast("array<string>")).alias("categories")
    )
