"""Helpers of the corpus operators: lineage cuts, inner names and Arrow columns."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.session import new_run_dir, shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder that all executors share."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back; for wide or long tables."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(text: str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as an empty text."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def as_rows(docs: DataFrame) -> DataFrame:
    """Each row packed in one column ``row``, so that added columns can't clash with its own."""
    return docs.select(F.struct("*").alias("row"))


def arrays(batch: pa.RecordBatch, *names: str) -> list:
    """Columns of an Arrow batch as numpy arrays."""
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
