"""Reference SQL of the jobs, written independently in plain SQL (DuckDB dialect).

``reference_sql(name)`` is the common model chain of ``reference_sql/models.sql``
followed by the query's own ``reference_sql/<name>.sql``.  The SQL reads the
landed tables as views named ``trip_records``, ``weather_lines``,
``landed_files``, ``taxi_zones`` and ``pages``; tests compare it with the jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("reference_sql")


def reference_names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != "models")


def reference_sql(name: str) -> str:
    body = (_DIR / f"{name}.sql").read_text()
    if "FROM pages" in body:
        return body
    return (_DIR / "models.sql").read_text() + body
