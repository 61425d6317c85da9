"""Time helpers that give the same answer in any session time zone.

Message times are UTC wall-clock text. Spark parses and formats datetimes in
the session time zone, so these helpers pin the zone explicitly instead of
relying on the session being set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse ``text`` with a datetime ``pattern`` as a UTC wall-clock time.

    Returns null when the text does not match or names no real calendar time
    (30 February, hour 24), never an error.
    """
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def format_utc(ts: Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text with a datetime ``pattern``."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def floor_time(ts: Column, seconds: int) -> Column:
    """Truncate an instant down to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def shift_seconds(ts: Column, seconds: float) -> Column:
    """Add a (possibly fractional or negative) number of seconds to an instant."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * MICROS_PER_SECOND))))


def hour_start(ts: Column) -> Column:
    """The UTC hour an instant falls in (``date_trunc('hour')`` in a UTC session)."""
    return floor_time(ts, 3600)


def utc_day(ts: Column) -> Column:
    """The UTC date an instant falls in."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))
