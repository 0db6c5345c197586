"""Reporting periods.

A metric is computed either for one half-open period ``[start, end)`` or for a
regular grid of consecutive periods (eight weeks, 56 days, ...). Every plan in
the library works on a :class:`PeriodGrid`; a single period is a grid of one.

Rows are assigned to grid periods arithmetically (``floor((ts - base) / step)``)
and fanned out with ``explode(sequence(lo, hi))`` over a bounded index range,
so no plan joins data against a table of periods.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.timecols import floor_div, floor_to_hour, micros_between, ntz, to_micros

log = logging.getLogger(__name__)

PERIOD_INDEX = "pidx"


def _as_datetime(value: datetime | date | str) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime.combine(value, time())
    return datetime.fromisoformat(value)


@dataclass(frozen=True)
class Period:
    """A half-open reporting period ``[start, end)`` in local business time."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start is None or self.end is None:
            raise ValueError("a period needs both bounds")
        object.__setattr__(self, "start", _as_datetime(self.start))
        object.__setattr__(self, "end", _as_datetime(self.end))
        if not self.start < self.end:
            raise ValueError(f"period start {self.start} is not before its end {self.end}")

    @property
    def length_micros(self) -> int:
        return to_micros(self.end - self.start)

    @classmethod
    def week_before(cls, run_date: date | datetime | str, shift: timedelta = timedelta(hours=3)) -> "Period":
        """The weekly correction period: ``[run_date - 7 days - shift, run_date - shift)``."""
        run = _as_datetime(run_date)
        return cls(run - timedelta(days=7) - shift, run - shift)


@dataclass(frozen=True)
class PeriodGrid:
    """``count`` consecutive periods of length ``step`` starting at ``base``."""

    base: datetime
    step: timedelta
    count: int

    def __post_init__(self) -> None:
        object.__setattr__(self, "base", _as_datetime(self.base))
        if self.count < 1:
            raise ValueError("a grid needs at least one period")
        if self.step <= timedelta(0):
            raise ValueError("a grid step must be positive")
        for p in self.periods():
            if floor_to_hour(p.start) != p.start or floor_to_hour(p.end) != p.end:
                log.warning(
                    "period %s - %s is off the hour: on-sale time of periods straddling its "
                    "bounds is moved to the hour floor, which can drop or shorten them",
                    p.start,
                    p.end,
                )

    @classmethod
    def single(cls, period: Period) -> "PeriodGrid":
        return cls(period.start, period.end - period.start, 1)

    @classmethod
    def of(cls, period_or_grid: "Period | PeriodGrid") -> "PeriodGrid":
        if isinstance(period_or_grid, PeriodGrid):
            return period_or_grid
        return cls.single(period_or_grid)

    def periods(self) -> list[Period]:
        return [Period(self.base + i * self.step, self.base + (i + 1) * self.step) for i in range(self.count)]

    @property
    def step_micros(self) -> int:
        return to_micros(self.step)

    @property
    def last(self) -> int:
        return self.count - 1

    # Column helpers ---------------------------------------------------------
    def _pick(self, values: list[datetime], pidx: Column) -> Column:
        if len(values) == 1:
            return ntz(values[0])
        return F.element_at(F.array(*[ntz(v) for v in values]), pidx.cast("int") + F.lit(1))

    def start_col(self, pidx: Column | None = None) -> Column:
        """Start (``from``) of the period with index ``pidx``."""
        return self._pick([p.start for p in self.periods()], F.col(PERIOD_INDEX) if pidx is None else pidx)

    def end_col(self, pidx: Column | None = None) -> Column:
        """End (``to``) of the period with index ``pidx``."""
        return self._pick([p.end for p in self.periods()], F.col(PERIOD_INDEX) if pidx is None else pidx)

    def start_hour_col(self, pidx: Column | None = None) -> Column:
        return self._pick([floor_to_hour(p.start) for p in self.periods()], F.col(PERIOD_INDEX) if pidx is None else pidx)

    def end_hour_col(self, pidx: Column | None = None) -> Column:
        return self._pick([floor_to_hour(p.end) for p in self.periods()], F.col(PERIOD_INDEX) if pidx is None else pidx)

    def covers(self, ts: Column) -> Column:
        """``ts`` lies within the grid: plain comparisons with literals, so the scan can skip the rest."""
        return (ts >= ntz(self.base)) & (ts < ntz(self.periods()[-1].end))

    def index_of(self, ts: Column) -> Column:
        """Index of the grid period containing ``ts`` (may be < 0 or > last)."""
        return floor_div(micros_between(ntz(self.base), ts), self.step_micros)

    def fan_out(self, lo: Column, hi: Column) -> Column:
        """``explode`` of the period indices ``lo..hi`` clipped to the grid; empty when lo > hi."""
        lo = F.greatest(lo, F.lit(0))
        hi = F.least(hi, F.lit(self.last))
        return F.explode(
            F.when(lo <= hi, F.sequence(lo.cast("int"), hi.cast("int"))).otherwise(F.array().cast("array<int>"))
        )

    def all_indices(self) -> Column:
        """``explode`` of every period index of the grid (a parameter-sized fan-out)."""
        return F.explode(F.sequence(F.lit(0), F.lit(self.last)))
