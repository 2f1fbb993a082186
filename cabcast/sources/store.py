"""Stored tables: a path-based warehouse of named tables.

A table that is rebuilt in full gets a new folder each time, and its name stands
for the newest finished one.  Frames read before still find their files; a build
that fails leaves the last one in force.  Old builds stay until the storage's own
retention removes them.  The trip fact is stored partitioned by pickup date, so
incremental runs rewrite only the dates they touch in the newest build.
Tables are published and read by name, the way one domain reads another's marts.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession

from cabcast.session import finished_builds, path_exists, written_in_place


class Warehouse:
    """Named Parquet tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _builds(self, name: str) -> str:
        return f"{self.root}/{name}__builds"

    def path(self, name: str) -> str:
        """Folder of the table: its newest finished build, or one of its own if it is only added to."""
        builds = finished_builds(self.spark, self._builds(name))
        return f"{self._builds(name)}/{builds[-1]}" if builds else f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table in full by a new build and return it read back by name.

        Rows are not moved for partitions: each task writes those it has.
        """
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with written_in_place(df.sparkSession):
            writer.parquet(f"{self._builds(name)}/{time.time_ns():020d}")
        return self.read(name, schema=df.schema)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def read(self, name: str, schema=None) -> DataFrame:
        """Read a published table by name; with ``schema`` no inference is needed."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_partitions(self, name: str, column: str, values: list[str]) -> DataFrame:
        """Read some partitions of a table partitioned by ``column``; the folders of others are not even listed."""
        path = self.path(name)
        if not values:
            return self.read(name).limit(0)
        return self.spark.read.option("basePath", path).parquet(*[f"{path}/{column}={v}" for v in values])

    def replace_partitions(self, df: DataFrame, name: str, column: str) -> None:
        """Replace the partitions of a stored table that ``df`` has rows of; others stay."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(column).parquet(self.path(name))

    def _view(self, name: str) -> str:
        """Catalog name of a published view, apart from those of other warehouses."""
        return f"{name}_{hashlib.sha1(self.root.encode()).hexdigest()[:12]}"

    def publish_view(self, df: DataFrame, name: str) -> DataFrame:
        """Publish a model without storing it: a view over its plan that all of the application's sessions see."""
        df.createOrReplaceGlobalTempView(self._view(name))
        return self.read_published(name)

    def read_published(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Read another domain's view or table by name, keeping only the columns relied on."""
        view = f"global_temp.{self._view(name)}"
        df = self.spark.table(view) if self.spark.catalog.tableExists(view) else self.read(name)
        return df.select(*columns) if columns else df
