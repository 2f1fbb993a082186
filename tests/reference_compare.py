"""Compare a Spark DataFrame with the reference SQL run in DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["trip_records", "weather_lines", "landed_files", "taxi_zones", "zone_centroids", "pages"]


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") or type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


class Rows(list):
    """Rows in a stable order; equal when values match, floats to a relative 1e-9."""

    def __eq__(self, other):
        if len(self) != len(other):
            return False
        for a, b in zip(self, other):
            if len(a) != len(b):
                return False
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                        return False
                elif x != y:
                    return False
        return True


def rows_of_spark(df) -> Rows:
    return Rows(sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key))


def rows_of_duck(con, sql: str) -> Rows:
    return Rows(sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key))


def diff(spark_rows, duck_rows, limit: int = 3) -> str:
    a, b = set(spark_rows), set(duck_rows)
    return f"spark={len(spark_rows)} duck={len(duck_rows)} only_spark={list(a - b)[:limit]} only_duck={list(b - a)[:limit]}"


# Spark type names and the DuckDB names of the same types.
TYPE_NAMES = {
    "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP",
    "date": "DATE", "int": "INTEGER", "boolean": "BOOLEAN", "decimal(18,2)": "DECIMAL(18,2)",
}


def spark_types(df) -> list[tuple[str, str]]:
    return [(f.name, TYPE_NAMES.get(f.dataType.simpleString(), f.dataType.simpleString())) for f in df.schema.fields]


def duck_types(con, sql: str) -> list[tuple[str, str]]:
    return [(r[0], r[1]) for r in con.execute(f"DESCRIBE {sql}").fetchall()]
