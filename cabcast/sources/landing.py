"""Reading the landing area: one Parquet table per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcast.sources import schemas


def read_source(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    """Read ``{base}/{name}.parquet``, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, base: str) -> DataFrame:
    """Landed trip rows with their file's field names and a ``_source_file`` column."""
    return read_source(spark, base, "trip_records")


def weather_lines(spark: SparkSession, base: str) -> DataFrame:
    """Landed weather file lines: ``source_file, line_number, line``."""
    return read_source(spark, base, "weather_lines")


def landed_files(spark: SparkSession, base: str) -> DataFrame:
    """Ledger of landed files: name, target table, landing and load time."""
    return read_source(spark, base, "landed_files").select(
        *[f.name for f in schemas.LANDED_FILES.fields]
    )


def taxi_zones(spark: SparkSession, base: str) -> DataFrame:
    """Zone lookup read with its fixed schema; ``N/A`` stays a value."""
    return read_source(spark, base, "taxi_zones", schema=schemas.TAXI_ZONES)


def zone_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Centre point of each zone, in decimal degrees."""
    return read_source(spark, base, "zone_centroids")


def pages(spark: SparkSession, base: str) -> DataFrame:
    """Web pages with their raw URL text."""
    return read_source(spark, base, "pages")
