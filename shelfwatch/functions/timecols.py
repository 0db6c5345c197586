"""Zone-free timestamp arithmetic and rounding as Column expressions.

All timestamps in the model are ``timestamp_ntz`` (local business time). The
helpers here never go through the session time zone, so results do not change
with ``spark.sql.session.timeZone`` and are exact to the microsecond.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def ntz(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; a string cast keeps the wall-clock value as is."""
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def to_micros(delta: timedelta) -> int:
    """Exact length of a Python timedelta in microseconds."""
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds as a bigint (negative when end is earlier)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    seconds = (end - start).cast("decimal(24,6)")
    return (seconds * F.lit(MICROS_PER_SECOND)).cast("bigint")


def plus_micros(ts: Column | str, micros: Column | int) -> Column:
    """``ts`` moved by a number of microseconds, staying ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.lit(micros) if isinstance(micros, int) else micros
    seconds = (micros.cast("decimal(24,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def floor_div(a: Column, b: int) -> Column:
    """Integer floor division by a positive constant, exact for negative ``a``."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def round_half_up(x: Column, scale: int) -> Column:
    """Round a double to ``scale`` decimals, halves away from zero.

    The value is first rounded to 10 decimals in decimal arithmetic, so that a
    binary-float result such as ``1.00499999999`` for a true ``1.005`` is judged
    as the tie it represents. Returns a double.
    """
    return F.round(x.cast("decimal(38,10)"), scale).cast("double")


def floor_to_hour(value: datetime) -> datetime:
    """Wall-clock hour floor of a period bound (bounds are parameters, not data)."""
    return value.replace(minute=0, second=0, microsecond=0)
