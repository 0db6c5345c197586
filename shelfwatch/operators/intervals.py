"""Generic interval operators: as-of lookups, overlap joins and interval merging.

Nothing here knows about stores or products: callers pass key columns. All
timestamps are ``timestamp_ntz``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.timecols import MICROS_PER_DAY, floor_div, micros_between, ntz
from shelfwatch.operators.series import ordered_scan
from shelfwatch.periods import PERIOD_INDEX, PeriodGrid

EPOCH = datetime(1970, 1, 1)
#: Each width of the overlap join's time buckets is this many times the one before.
BUCKET_GROWTH = 8


def latest_before(
    entries: DataFrame,
    keys: Sequence[str],
    order: str,
    ts: str,
    at: Column,
    values: Sequence[str],
) -> DataFrame:
    """Per series, the entry with the highest ``order`` among those with ``ts < at``.

    A partial-then-final ``max_by`` aggregate: a hot series is reduced map-side,
    never gathered into one task.
    """
    picked = F.max_by(F.struct(F.col(order), F.col(ts), *[F.col(v) for v in values]), F.col(order))
    return (
        entries.filter(F.col(ts) < at)
        .groupBy(*keys)
        .agg(picked.alias("_last"))
        .select(*keys, "_last.*")
    )


def latest_by_range(
    entries: DataFrame,
    keys: Sequence[str],
    order: str,
    ts: str,
    values: Sequence[str],
    grid: PeriodGrid,
) -> DataFrame:
    """:func:`latest_before` at the end of every grid period, as ranges of periods with the same entry.

    Each entry is assigned to the first period whose end lies after it; a
    ``max_by`` per (series, period) is followed by a running ``max_by`` over the
    at most ``grid.count`` rows of a series. Output: keys, ``first`` and ``until``
    (indices of the first and last period), ``order``, ``ts`` and ``values``. The
    ranges of a series follow each other from its first entry's period to the last one.
    """
    q = grid.index_of(F.col(ts))
    # One max_by for each plain column needs no sorting, one for a struct of them would.
    latest = [F.max(order).alias(order), *(F.max_by(c, order).alias(c) for c in (ts, *values))]
    per_period = (
        entries.withColumn("_q", F.greatest(q, F.lit(0)))
        .filter(q <= F.lit(grid.last))
        .groupBy(*keys, "_q")
        .agg(*latest)
        .select(*keys, "_q", F.struct(order, ts, *values).alias("_last"))
    )
    w = Window.partitionBy(*keys).orderBy("_q")
    running = per_period.select(
        *keys,
        "_q",
        F.max_by(F.col("_last"), F.col(f"_last.{order}")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_best"),
        F.lead("_q").over(w).alias("_next_q"),
    )
    until = F.coalesce(F.col("_next_q") - 1, F.lit(grid.last))
    return running.select(*keys, F.col("_q").alias("first"), until.alias("until"), "_best.*")


def latest_before_each_end(
    entries: DataFrame,
    keys: Sequence[str],
    order: str,
    ts: str,
    values: Sequence[str],
    grid: PeriodGrid,
) -> DataFrame:
    """:func:`latest_by_range` with a row for every period: keys, ``pidx``, ``order``, ``ts`` and ``values``.

    Periods before a series' first entry have no row.
    """
    ranges = latest_by_range(entries, keys, order, ts, values, grid)
    return ranges.select(*keys, grid.fan_out(F.col("first"), F.col("until")).alias(PERIOD_INDEX), order, ts, *values)


def _bucketed(df: DataFrame, start: str, end: str, widths: list[int], origin: datetime) -> DataFrame:
    """Each interval in its own time buckets, at least as wide as itself, and in the wider ones it falls into.

    ``_own`` marks the former. An interval has at most two buckets of each width.
    """
    first, last = micros_between(ntz(origin), F.col(start)), micros_between(ntz(origin), F.col(end)) - 1
    level = sum((F.when(last - first >= width, 1).otherwise(0) for width in widths[:-1]), F.lit(0))
    places = [
        F.when(level <= n, F.transform(F.sequence(floor_div(first, width), floor_div(last, width)), _place(n, level == n)))
        for n, width in enumerate(widths)
    ]
    return df.filter(F.col(start) < F.col(end)).select("*", F.inline(F.flatten(F.array_compact(F.array(*places)))))


def _place(level: int, own: Column):
    return lambda bucket: F.struct(F.lit(level).alias("_level"), bucket.alias("_bucket"), own.alias("_own"))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    start: str = "start_ts",
    end: str = "end_ts",
    bucket_micros: int = MICROS_PER_DAY,
    levels: int = 6,
    origin: datetime = EPOCH,
) -> DataFrame:
    """Pairs of half-open intervals with the same keys whose intersection is non-empty.

    Output: ``keys``, ``start_ts`` (later start), ``end_ts`` (earlier end) and
    ``micros`` (intersection length), one row per overlapping pair, so an
    interval overlapping two partners counts twice. Touching intervals do not
    overlap; empty or reversed intervals overlap nothing.

    The join key is extended with a time bucket. Buckets come in ``levels`` widths, each
    eight times the one before; an interval belongs to the first that is as wide as
    itself, and also visits wider ones, where longer partners belong. However long an
    interval is, it makes at most two rows per width. A pair meets at the longer
    one's width and is kept only in the bucket where its intersection starts.
    """
    keys = list(keys)
    widths = [bucket_micros * BUCKET_GROWTH**n for n in range(levels)]
    place = ["_level", "_bucket"]
    l = _bucketed(left.select(*keys, start, end), start, end, widths, origin).select(
        *keys, *place, F.col("_own").alias("_lo"), F.col(start).alias("_ls"), F.col(end).alias("_le")
    )
    r = _bucketed(right.select(*keys, start, end), start, end, widths, origin).select(
        *keys, *place, F.col("_own").alias("_ro"), F.col(start).alias("_rs"), F.col(end).alias("_re")
    )
    lo = F.greatest(F.col("_ls"), F.col("_rs"))
    hi = F.least(F.col("_le"), F.col("_re"))
    width = F.element_at(F.array(*map(F.lit, widths)), F.col("_level") + 1)
    offset = micros_between(ntz(origin), lo)
    starts_here = (offset >= F.col("_bucket") * width) & (offset < (F.col("_bucket") + 1) * width)
    return (
        l.join(r, [*keys, *place], "inner")
        .filter((F.col("_lo") | F.col("_ro")) & (lo < hi) & starts_here)
        .select(*keys, lo.alias("start_ts"), hi.alias("end_ts"), micros_between(lo, hi).alias("micros"))
    )


def overlap_time(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_keys: Sequence[str] = (),
    *,
    start: str = "start_ts",
    end: str = "end_ts",
    origin: datetime = EPOCH,
) -> DataFrame:
    """``keys``, ``left_keys`` and ``micros``: how long a group's left intervals overlap right ones of equal ``keys``.

    Every overlapping pair counts, as if summed over :func:`overlap_join`, but no pair
    is built. With F(t) the time that right intervals have covered up to t, a left
    interval overlaps them for F(end) - F(start). F(t) is t times the number of right
    intervals open at t, less the starts and plus the ends of those: two running sums
    over the bounds of both sides in order. Groups without overlap have no row; empty
    and reversed intervals overlap nothing. An ``origin`` near the data keeps the sums small.
    """
    keys, left_keys = list(keys), list(left_keys)

    def bounds(df: DataFrame, at_start: int, at_end: int, name: str) -> DataFrame:
        """Two rows per interval, with ``name`` telling them apart."""
        moment = lambda column, sign: F.struct(micros_between(ntz(origin), F.col(column)).alias("_at"), F.lit(sign).alias(name))
        both = F.inline(F.array(moment(start, at_start), moment(end, at_end)))
        return df.filter(F.col(start) < F.col(end)).select(*keys, *(c for c in left_keys if c in df.columns), both)

    events = bounds(left, -1, 1, "_counted").unionByName(
        bounds(right.select(*keys, start, end), 1, -1, "_open"), allowMissingColumns=True
    )
    opened = F.coalesce("_open", F.lit(0)).cast("bigint")
    events = events.withColumn("_open", opened).withColumn("_moment", opened * F.col("_at"))
    scanned = ordered_scan(events, keys, ["_at"], sums_of=["_open", "_moment"])
    covered = F.col("_at") * F.col("sum__open") - F.col("sum__moment")
    return (
        scanned.filter(F.col("_counted").isNotNull())
        .groupBy(*keys, *left_keys)
        .agg(F.sum(F.col("_counted") * covered).cast("bigint").alias("micros"))
        .filter(F.col("micros") > 0)
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    *,
    start: str = "start_ts",
    end: str = "end_ts",
    open_end: bool = False,
) -> DataFrame:
    """Union of intervals per key as disjoint maximal intervals; touching ones merge.

    Output: keys, ``start_ts``, ``end_ts`` (NULL when unbounded, if ``open_end``)
    and ``n_merged``, the number of input rows in each merged interval.

    Gaps-and-islands: ordered by start, a row opens a new island when it starts
    after every earlier end; an island is named by its opening start, found as a
    running maximum. Both running maxima use the skew-safe :func:`ordered_scan`,
    and the final aggregation is partial-then-final.
    """
    keys = list(keys)
    # Ends compare as (unbounded, end), so that no date has to stand for an open end.
    end_col = F.struct((F.col(end).isNull() if open_end else F.lit(False)).alias("open"), F.col(end).alias("at"))
    rows = df.select(*keys, F.col(start).alias("_s"), end_col.alias("_e"))
    scanned = ordered_scan(rows, keys, ["_s", "_e"], prior_max_of="_e", prior_max_as="_prior_end")
    apart = F.col("_prior_end").isNull() | (~F.col("_prior_end.open") & (F.col("_s") > F.col("_prior_end.at")))
    opening = scanned.withColumn("_open", F.when(apart, F.col("_s")))
    # An island is named by the latest opening start at or before the row's start.
    # Rows tied on start see each other (range frame), so their physical order is irrelevant.
    named = ordered_scan(opening, keys, ["_s"], prior_max_of="_open", prior_max_as="_island", include_peers=True)
    merged = named.groupBy(*keys, "_island").agg(F.max("_e").alias("_end"), F.count(F.lit(1)).alias("n_merged"))
    return merged.select(*keys, F.col("_island").alias("start_ts"), F.col("_end.at").alias("end_ts"), "n_merged")
