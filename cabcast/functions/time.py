"""Time arithmetic on zone-less (TIMESTAMP_NTZ) wall-clock values.

Spark's ``date_trunc`` and ``timestampdiff`` go through the session time zone
even for TIMESTAMP_NTZ input, so a session in a zone with daylight saving would
shift some hours.  These helpers use only zone-free operations: calendar parts,
``make_timestamp_ntz`` and day-time interval arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_day(ts) -> Column:
    """Midnight of the value's day, as TIMESTAMP_NTZ."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def trunc_hour(ts) -> Column:
    """The value truncated to the hour, as TIMESTAMP_NTZ."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def trunc_month(ts) -> Column:
    """First midnight of the value's month, as TIMESTAMP_NTZ."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def epoch_minutes(ts) -> Column:
    """Whole minutes from 1970-01-01 00:00 to the value truncated to the minute."""
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 1440 + F.hour(c) * 60 + F.minute(c)


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock value."""
    c = _col(ts)
    seconds_us = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    return epoch_minutes(c) * 60_000_000 + seconds_us


def minute_boundaries(start, end) -> Column:
    """Number of minute boundaries crossed from ``start`` to ``end``.

    Both values are truncated to the minute first, so 10:00:59 to 10:01:01
    counts 1 and 10:00:01 to 10:00:59 counts 0.
    """
    return epoch_minutes(end) - epoch_minutes(start)


def iso_weekday(d) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return F.weekday(_col(d)) + 1


def parse_iso_local(text) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` exactly; anything else, or an invalid
    calendar time, gives NULL."""
    c = _col(text)
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    def part(pos, n):
        return F.substring(c, pos, n).cast("int")

    parsed = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(ok, parsed)


def add_hours(ts, hours) -> Column:
    """Zone-free addition of whole hours to a TIMESTAMP_NTZ value."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return _col(ts) + F.make_dt_interval(F.lit(0), h.cast("int"), F.lit(0), F.lit(0))


def add_days(ts, days) -> Column:
    """Zone-free addition of whole days to a TIMESTAMP_NTZ value."""
    d = days if isinstance(days, Column) else F.lit(days)
    return _col(ts) + F.make_dt_interval(d.cast("int"), F.lit(0), F.lit(0), F.lit(0))
