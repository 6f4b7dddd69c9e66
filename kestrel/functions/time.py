"""Calendar parts of a timestamp in UTC, whatever the session time zone.

``F.hour`` and ``F.to_date`` use the session zone.  These helpers work on
``unix_micros`` instead, so a job gives the same hours and dates on every
cluster; they stay plain Catalyst expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, in UTC; null for a null timestamp."""
    micros_of_day = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC; null for a null timestamp."""
    micros = F.unix_micros(_col(ts))
    # The start of the day is a whole number of days, so rounding loses nothing.
    start = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    days = F.round(start / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
