"""Loading landed pipe-delimited weather lines into the raw weather table.

Line 1 of every file is a header.  Each other line is split on ``|``; a field
wrapped in double quotes may contain pipes and loses its quotes.  A line with
other than 200 fields is rejected and the load goes on.  The split is one
JVM-side regular expression per line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.sources import schemas

# One field, preceded by its separator: a double-quoted run (quotes doubled
# inside) that ends at a separator or the end of the line, or any text without
# a separator.  The line is prefixed with a separator before matching.
# Possessive repeats keep long quoted text from using up the matcher's stack.
FIELD_PATTERN = r'\|("[^"]*+(?:""[^"]*+)*+"(?=\||$)|[^|]*)'


def split_fields(line: Column) -> Column:
    """Array of the raw fields of a pipe-delimited line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip the surrounding double quotes of a quoted field."""
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def null_tokens(field: Column, tokens=schemas.WEATHER_NULL_TOKENS) -> Column:
    """NULL when the whole field equals one of the missing-value tokens."""
    return F.when(~field.isin(*tokens), field)


@dataclass
class WeatherLoad:
    """Weather lines split into fields; ``rows`` and ``rejected`` partition the data lines."""

    parsed: DataFrame
    files: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        good = self.parsed.where(F.col("field_count") == schemas.WEATHER_FIELD_COUNT)
        # Pick the kept fields first, then clean them, so each generated
        # expression stays small and the split is done once per line.
        picked = good.select(
            "source_file",
            "line_number",
            *[F.try_element_at("fields", F.lit(pos)).alias(name) for pos, name in schemas.WEATHER_FIELDS],
        )
        if self.files is not None:
            ledger = self.files.select(
                F.col("file_name").alias("_ledger_file"), F.col("loaded_at").alias("_load_timestamp")
            )
            picked = picked.join(ledger, F.col("source_file") == F.col("_ledger_file"), "left")
            load_ts = F.col("_load_timestamp")
        else:
            load_ts = F.lit(None).cast("timestamp_ntz")
        return picked.select(
            *[null_tokens(unquote(F.col(name))).alias(name) for _, name in schemas.WEATHER_FIELDS],
            load_ts.alias("_load_timestamp"),
            "source_file",
            "line_number",
        )

    @property
    def rejected(self) -> DataFrame:
        return self.parsed.where(F.col("field_count") != schemas.WEATHER_FIELD_COUNT).select(
            "source_file", "line_number", "field_count", "line"
        )

    def file_counts(self) -> DataFrame:
        """Data lines accepted and rejected per source file."""
        ok = F.col("field_count") == schemas.WEATHER_FIELD_COUNT
        return self.parsed.groupBy("source_file").agg(
            F.count_if(ok).alias("rows_loaded"), F.count_if(~ok).alias("rows_rejected")
        )


def parse_weather_lines(lines: DataFrame, files: DataFrame | None = None) -> WeatherLoad:
    """Split the data lines (all but line 1 of each file) into fields."""
    data = lines.where(F.col("line_number") != 1)
    fields = split_fields(F.col("line"))
    parsed = data.select(
        "source_file",
        F.col("line_number").cast("bigint").alias("line_number"),
        "line",
        fields.alias("fields"),
    ).withColumn("field_count", F.size("fields").cast("bigint"))
    return WeatherLoad(parsed, files)


def weather_file_load(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Accepted weather lines as raw weather rows, 11 of 200 fields kept."""
    return parse_weather_lines(lines, files).rows


def weather_rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not split into 200 fields, with the count found."""
    return parse_weather_lines(lines).rejected
