"""Column expressions used by the models, checks and utilities.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from cabcast.functions.time import (
    epoch_micros,
    epoch_minutes,
    iso_weekday,
    minute_boundaries,
    parse_iso_local,
    trunc_day,
    trunc_hour,
    trunc_month,
)
from cabcast.functions.keys import surrogate_key
from cabcast.functions.numbers import (
    haversine,
    safe_add,
    safe_divide,
    safe_subtract,
    strict_number,
)
from cabcast.functions.urls import url_host, url_parameter, url_path

__all__ = [
    "epoch_micros",
    "epoch_minutes",
    "iso_weekday",
    "minute_boundaries",
    "parse_iso_local",
    "trunc_day",
    "trunc_hour",
    "trunc_month",
    "surrogate_key",
    "haversine",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "strict_number",
    "url_host",
    "url_parameter",
    "url_path",
]
