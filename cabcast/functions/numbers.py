"""Numeric helpers: guarded parsing, NULL-safe arithmetic and distances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is a number only if it is an optional sign, digits, and an optional
# point followed by digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Earth radius in miles and the mile-to-kilometre factor of the distance macro.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_number(text) -> Column:
    """Parse text as a double only when it matches ``NUMBER_PATTERN``; else NULL.

    ``try_cast`` alone would accept ``NaN``, ``1.5d`` or ``2f``.
    """
    c = _col(text)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def safe_add(*cols) -> Column:
    """Sum with NULL counted as 0; all NULL gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_subtract(*cols) -> Column:
    """First value minus the others, NULL counted as 0."""
    parts = [F.coalesce(_col(c), F.lit(0)) for c in cols]
    return reduce(lambda a, b: a - b, parts)


def safe_divide(num, den) -> Column:
    """Ratio, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num), F.nullif(_col(den), F.lit(0)))


def haversine(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance in miles (radius 3961) or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    a1, o1, a2, o2 = (F.radians(_col(x)) for x in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((a2 - a1) / 2), 2) + F.cos(a1) * F.cos(a2) * F.pow(F.sin((o2 - o1) / 2), 2)
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(h))
    return miles * KM_PER_MILE if unit == "km" else miles
