"""PV: share of store-time a product was on sale, with and without time flagged ``ab``.

On-sale time comes from valid sale periods moved onto the hour-floored period
bounds (:meth:`PvGrid.clip_sale_periods`); flagged time from 15-minute status
samples. Both are computed over a :class:`PeriodGrid` in one pass.

    pv_ab    = round2( sum over eligible stores of 100 * on_sale / T, divided by N )
    ab_total = sum over all stores of round2(100 * 900 s * n_ab / T), divided by N
    pv       = NULL without samples; 0 if pv_ab < ab_total; else round2(pv_ab - ab_total)
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.timecols import micros_between, ntz, round_half_up
from shelfwatch.operators.series import BLOCK, with_blocks
from shelfwatch.periods import PERIOD_INDEX, Period, PeriodGrid
from shelfwatch.plans.catalog import active_store_count, eligible_assortment, valid_sale_periods
from shelfwatch.plans.ledgers import STORE_KEYS
from shelfwatch.sources.tables import Tables

PAIR_KEYS = (PERIOD_INDEX, *STORE_KEYS)
# Length of the time slot one status sample stands for, in seconds.
SAMPLE_SECONDS = 15 * 60


class PvGrid:
    def __init__(self, t: Tables, grid: PeriodGrid | Period):
        self.t = t
        self.grid = PeriodGrid.of(grid)
        self.pairs = eligible_assortment(t)

    def clip_sale_periods(self) -> DataFrame:
        """pidx, period_id, product_id, store_id, start_ts, end_ts, micros.

        With h(x) the hour floor: a period starting before ``from`` that ends
        inside, after, or never is moved to start at h(from); one starting
        before ``to`` that ends after it or never is moved to end at h(to). It
        is kept only if it then lies within ``[from, to]``. Each sale period is
        tried only against grid periods between its two ends (one before, for
        exact boundaries), so the fan-out is bounded by the periods it spans.
        """
        g = self.grid
        s, e = F.col("start_ts"), F.col("end_ts")
        lo = g.index_of(F.least(s, F.coalesce(e, s))) - F.lit(1)
        hi = F.when(e.isNull(), F.lit(g.last)).otherwise(g.index_of(F.greatest(s, e)))
        # Only periods that can be kept in some grid period: not ended before the grid
        # (unless reversed into it) and not starting after it (unless ending inside).
        first, last = ntz(g.base), ntz(g.periods()[-1].end)
        may_qualify = (e.isNull() | (e >= first) | (s >= first)) & ((s < last) | (e.isNotNull() & (e <= last)))
        cand = valid_sale_periods(self.t).filter(may_qualify).select("*", g.fan_out(lo, hi).alias(PERIOD_INDEX))
        frm, to = g.start_col(), g.end_col()
        new_start = F.when(
            (s < frm) & (((frm < e) & (e < to)) | (e > to) | e.isNull()), g.start_hour_col()
        ).otherwise(s)
        new_end = F.when((s < to) & ((e > to) | e.isNull()), g.end_hour_col()).otherwise(e)
        moved = cand.select(
            PERIOD_INDEX, "period_id", *STORE_KEYS, new_start.alias("start_ts"), new_end.alias("end_ts"), frm.alias("_frm"), to.alias("_to")
        )
        kept = moved.filter((F.col("start_ts") >= F.col("_frm")) & (F.col("end_ts") <= F.col("_to")))
        return kept.select(
            PERIOD_INDEX, "period_id", *STORE_KEYS, "start_ts", "end_ts", micros_between("start_ts", "end_ts").alias("micros")
        )

    def on_sale_time(self) -> DataFrame:
        """pidx, product_id, store_id, micros for every eligible pair (0 when never on sale)."""
        g = self.grid
        spine = self.pairs.select(*STORE_KEYS, g.all_indices().alias(PERIOD_INDEX))
        sums = self.clip_sale_periods().groupBy(*PAIR_KEYS).agg(F.sum("micros").alias("_m"))
        return spine.join(sums, list(PAIR_KEYS), "left").select(
            *PAIR_KEYS, F.coalesce(F.col("_m"), F.lit(0)).cast("bigint").alias("micros")
        )

    def store_availability(self) -> DataFrame:
        """pidx, product_id, store_id, pct = 100 * on-sale micros / T (unrounded)."""
        t_us = float(self.grid.step_micros)
        return self.on_sale_time().select(
            *PAIR_KEYS, (F.lit(100.0) * F.col("micros").cast("double") / F.lit(t_us)).alias("pct")
        )

    def product_availability(self) -> DataFrame:
        """pidx, product_id, name, pv_ab: summed store shares over N, to 2 decimals.

        The micros are summed exactly as integers and divided once, so the
        result does not depend on the order rows are added in.
        """
        g = self.grid
        products = self.pairs.select("product_id", "name").distinct()
        spine = products.select("product_id", "name", g.all_indices().alias(PERIOD_INDEX))
        sums = self.on_sale_time().groupBy(PERIOD_INDEX, "product_id").agg(F.sum("micros").alias("_m"))
        share = F.lit(100.0) * F.col("_m").cast("double") / (F.lit(float(g.step_micros)) * F.col("n_stores").cast("double"))
        return (
            spine.join(sums, [PERIOD_INDEX, "product_id"], "left")
            .crossJoin(F.broadcast(active_store_count(self.t)))
            .select(PERIOD_INDEX, "product_id", "name", round_half_up(F.coalesce(share, F.lit(0.0)), 2).alias("pv_ab"))
        )

    def store_sample_share(self) -> DataFrame:
        """pidx, product_id, store_id, ab_pct, instant_pct, total_pct from samples in the period.

        Samples of every known item of a known product count, whatever the
        store's or item's flags; repeated rows each count.
        """
        g = self.grid
        items = self.t.product_items.select("item_id", "product_id", "store_id").join(
            self.t.products.select("product_id"), "product_id", "left_semi"
        )
        q = g.index_of(F.col("ts"))
        samples = (
            self.t.status_samples.filter(g.covers(F.col("ts")))
            .join(items, "item_id", "inner")
            .select(*STORE_KEYS, q.cast("int").alias(PERIOD_INDEX), "ab", "instant")
        )
        counts = samples.groupBy(*PAIR_KEYS).agg(
            F.count_if(F.col("ab").eqNullSafe(F.lit(True))).alias("n_ab"),
            F.count_if(F.col("instant").eqNullSafe(F.lit(True))).alias("n_instant"),
        )
        t_sec = g.step_micros / 1_000_000
        factor = F.lit(100.0 * SAMPLE_SECONDS / t_sec)
        ab = round_half_up(factor * F.col("n_ab").cast("double"), 2)
        inst = round_half_up(factor * F.col("n_instant").cast("double"), 2)
        return counts.select(*PAIR_KEYS, ab.alias("ab_pct"), inst.alias("instant_pct"), (ab + inst).alias("total_pct"))

    def product_ab_share(self) -> DataFrame:
        """pidx, product_id, ab_total = sum of ab_pct over all stores / N (unrounded).

        The two-decimal shares are summed as decimals, exactly.
        """
        sums = self.store_sample_share().groupBy(PERIOD_INDEX, "product_id").agg(
            F.sum(F.col("ab_pct").cast("decimal(20,2)")).alias("_ab")
        )
        return sums.crossJoin(F.broadcast(active_store_count(self.t))).select(
            PERIOD_INDEX, "product_id", (F.col("_ab").cast("double") / F.col("n_stores").cast("double")).alias("ab_total")
        )

    def pv(self, product_ids: Iterable[int] | None = None) -> DataFrame:
        """pidx, product_id, name, pv_ab, pv for every eligible product (optionally only ``product_ids``)."""
        avail = self.product_availability()
        ab = self.product_ab_share()
        diff = F.col("pv_ab") - F.col("ab_total")
        pv = F.when(F.col("ab_total").isNull(), F.lit(None).cast("double")).when(diff < 0, F.lit(0.0)).otherwise(
            round_half_up(diff, 2)
        )
        out = avail.join(ab, [PERIOD_INDEX, "product_id"], "left").select(
            PERIOD_INDEX, "product_id", "name", "pv_ab", pv.alias("pv")
        )
        if product_ids is not None:
            out = out.filter(F.col("product_id").isin([int(p) for p in product_ids]))
        return out


def _single(df: DataFrame) -> DataFrame:
    return df.drop(PERIOD_INDEX)


def clip_sale_periods(t: Tables, period: Period) -> DataFrame:
    return _single(PvGrid(t, period).clip_sale_periods())


def on_sale_time(t: Tables, period: Period) -> DataFrame:
    return _single(PvGrid(t, period).on_sale_time())


def store_availability(t: Tables, period: Period) -> DataFrame:
    return _single(PvGrid(t, period).store_availability())


def product_availability(t: Tables, period: Period) -> DataFrame:
    return _single(PvGrid(t, period).product_availability())


def store_sample_share(t: Tables, period: Period) -> DataFrame:
    return _single(PvGrid(t, period).store_sample_share())


def product_ab_share(t: Tables, period: Period) -> DataFrame:
    return _single(PvGrid(t, period).product_ab_share())


def pv_report(t: Tables, period: Period, product_ids: Iterable[int] | None = None) -> DataFrame:
    """product_id, name, pv_ab, pv of every eligible product for the period."""
    return _single(PvGrid(t, period).pv(product_ids)).orderBy("product_id")


def pv_series(t: Tables, grid: PeriodGrid, *, label: str = "week_start") -> DataFrame:
    """pv_ab and pv of every eligible product for each grid period, labelled by its start."""
    df = PvGrid(t, grid).pv()
    return df.select(grid.start_col().alias(label), "product_id", "pv_ab", "pv")


def samples_on_sale(t: Tables, period: Period) -> DataFrame:
    """Per eligible pair: samples in the period, those taken while a valid sale period was open, and ab ones.

    A sample is on sale when a valid sale period of its pair has started at or
    before it and has not ended. This is an as-of question answered without
    pairing samples with periods: sale periods become +1/-1 events merged with
    the samples in one time-ordered stream per pair, and a running count of
    open periods is read at each sample.
    """
    frm, to = ntz(period.start), ntz(period.end)
    pairs = eligible_assortment(t).select(*STORE_KEYS)
    items = t.product_items.select("item_id", "product_id", "store_id")
    samples = (
        t.status_samples.filter((F.col("ts") >= frm) & (F.col("ts") < to))
        .join(items, "item_id", "inner")
        .join(pairs, list(STORE_KEYS), "left_semi")
    )
    sample_counts = samples.groupBy(*STORE_KEYS, "ts").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("ab").eqNullSafe(F.lit(True))).alias("_n_ab")
    )
    s, e = F.col("start_ts"), F.col("end_ts")
    # Only periods that can cover a sample of [from, to); reversed ones never do.
    periods = (
        valid_sale_periods(t)
        .join(pairs, list(STORE_KEYS), "left_semi")
        .filter((s < to) & (e.isNull() | ((e > frm) & (e >= s))))
    )
    # Events: +1 at start, -1 at end (ends are exclusive, starts inclusive: at equal ts, -1 and +1 apply before the sample).
    opens = periods.select(*STORE_KEYS, F.col("start_ts").alias("ts"), F.lit(1).alias("_delta"))
    closes = periods.filter(F.col("end_ts").isNotNull() & (F.col("end_ts") < to)).select(
        *STORE_KEYS, F.col("end_ts").alias("ts"), F.lit(-1).alias("_delta")
    )
    events = opens.unionByName(closes).groupBy(*STORE_KEYS, "ts").agg(F.sum("_delta").alias("_delta"))
    stream = events.select(*STORE_KEYS, "ts", F.lit(0).alias("_kind"), "_delta", F.lit(0).alias("_n"), F.lit(0).alias("_n_ab")).unionByName(
        sample_counts.select(*STORE_KEYS, "ts", F.lit(1).alias("_kind"), F.lit(0).alias("_delta"), "_n", "_n_ab")
    )
    open_count = _running_sum(stream, STORE_KEYS, ["ts", "_kind"], "_delta")
    on_sale = F.col("_open") > 0
    return (
        open_count.filter(F.col("_kind") == 1)
        .groupBy(*STORE_KEYS)
        .agg(
            F.sum("_n").cast("bigint").alias("n_samples"),
            F.sum(F.when(on_sale, F.col("_n")).otherwise(0)).cast("bigint").alias("n_on_sale"),
            F.sum(F.when(on_sale, F.col("_n_ab")).otherwise(0)).cast("bigint").alias("n_ab_on_sale"),
        )
    )


def _running_sum(df: DataFrame, keys, order, value: str) -> DataFrame:
    """Inclusive running sum of ``value`` per series, skew-safe via blocks."""
    blocked = with_blocks(df, keys, order)
    w = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    blocked = blocked.withColumn("_in", F.sum(value).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = blocked.groupBy(*keys, BLOCK).agg(
        F.min(F.struct(*[F.col(c) for c in order])).alias("_first"), F.sum(value).alias("_blk_sum")
    )
    ws = Window.partitionBy(*keys).orderBy("_first")
    summary = summary.withColumn("_before", F.sum("_blk_sum").over(ws.rowsBetween(Window.unboundedPreceding, -1)))
    joined = blocked.join(summary.select(*keys, BLOCK, "_before"), [*keys, BLOCK], "left")
    return joined.withColumn("_open", F.col("_in") + F.coalesce(F.col("_before"), F.lit(0))).drop(BLOCK, "_in", "_before")


# Reference SQL (DuckDB) --------------------------------------------------------------
# ``{start}``/``{end}`` are the period bounds, ``{start_hour}``/``{end_hour}`` their hour
# floors and ``{length_us}`` the period length. Rounding: to 10 decimals, then 2, as decimals.

PV_CHAIN_SQL = """
WITH
active AS (SELECT store_id FROM stores WHERE is_active IS TRUE),
n AS (SELECT count(*) AS n_stores FROM active),
pairs AS (
  SELECT DISTINCT p.product_id, p.name, i.store_id
  FROM products p JOIN product_items i ON i.product_id = p.product_id
  WHERE p.deleted IS NOT TRUE AND p.internal_type_id IS NULL
    AND i.is_active IS TRUE AND i.is_sellout IS NOT TRUE
    AND i.store_id IN (SELECT store_id FROM active)
    AND EXISTS (SELECT 1 FROM provider_products o WHERE o.product_id = p.product_id AND o.is_active IS TRUE)),
valid AS (
  SELECT sp.period_id, i.product_id, i.store_id, sp.start_ts AS s, sp.end_ts AS e
  FROM sale_periods sp
  JOIN product_items i ON i.item_id = sp.item_id
  JOIN stores st ON st.store_id = i.store_id
  JOIN providers v ON v.provider_id = i.provider_id
  JOIN products p ON p.product_id = i.product_id
  WHERE i.is_active IS TRUE AND i.is_sellout IS NOT TRUE AND st.is_active IS TRUE AND v.is_active IS TRUE
    AND p.deleted IS NOT TRUE AND p.internal_type_id IS NULL),
moved AS (
  SELECT period_id, product_id, store_id,
    CASE WHEN s < TIMESTAMP '{start}' AND ((TIMESTAMP '{start}' < e AND e < TIMESTAMP '{end}')
                                           OR e > TIMESTAMP '{end}' OR e IS NULL)
         THEN TIMESTAMP '{start_hour}' ELSE s END AS start_ts,
    CASE WHEN s < TIMESTAMP '{end}' AND (e > TIMESTAMP '{end}' OR e IS NULL)
         THEN TIMESTAMP '{end_hour}' ELSE e END AS end_ts
  FROM valid),
clipped AS (
  SELECT *, epoch_us(end_ts) - epoch_us(start_ts) AS micros FROM moved
  WHERE start_ts >= TIMESTAMP '{start}' AND end_ts <= TIMESTAMP '{end}'),
onsale AS (
  SELECT p.product_id, p.store_id, coalesce(sum(c.micros), 0) AS micros
  FROM pairs p LEFT JOIN clipped c ON c.product_id = p.product_id AND c.store_id = p.store_id
  GROUP BY p.product_id, p.store_id),
avail AS (
  SELECT p.product_id, p.name,
         CAST(round(CAST(100.0 * coalesce(o.m, 0) / ({length_us} * n.n_stores) AS DECIMAL(38,10)), 2) AS DOUBLE) AS pv_ab
  FROM (SELECT DISTINCT product_id, name FROM pairs) p
  LEFT JOIN (SELECT product_id, sum(micros) AS m FROM onsale GROUP BY product_id) o ON o.product_id = p.product_id
  CROSS JOIN n),
samples AS (
  SELECT i.product_id, i.store_id,
         count(*) FILTER (WHERE ss.ab IS TRUE) AS n_ab, count(*) FILTER (WHERE ss.instant IS TRUE) AS n_instant
  FROM status_samples ss JOIN product_items i ON i.item_id = ss.item_id
  WHERE ss.ts >= TIMESTAMP '{start}' AND ss.ts < TIMESTAMP '{end}'
    AND i.product_id IN (SELECT product_id FROM products)
  GROUP BY i.product_id, i.store_id),
share AS (
  SELECT product_id, store_id,
         CAST(round(CAST(100.0 * 900 * n_ab / ({length_us} / 1000000.0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS ab_pct,
         CAST(round(CAST(100.0 * 900 * n_instant / ({length_us} / 1000000.0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS instant_pct
  FROM samples),
abshare AS (
  SELECT s.product_id, CAST(sum(CAST(s.ab_pct AS DECIMAL(20,2))) AS DOUBLE) / n.n_stores AS ab_total
  FROM share s CROSS JOIN n GROUP BY s.product_id, n.n_stores)
"""

CLIP_SALE_PERIODS_SQL = PV_CHAIN_SQL + "SELECT period_id, product_id, store_id, start_ts, end_ts, micros FROM clipped"
ON_SALE_TIME_SQL = PV_CHAIN_SQL + "SELECT * FROM onsale"
STORE_AVAILABILITY_SQL = PV_CHAIN_SQL + "SELECT product_id, store_id, 100.0 * micros / {length_us} AS pct FROM onsale"
PRODUCT_AVAILABILITY_SQL = PV_CHAIN_SQL + "SELECT * FROM avail"
STORE_SAMPLE_SHARE_SQL = PV_CHAIN_SQL + """
SELECT product_id, store_id, ab_pct, instant_pct, ab_pct + instant_pct AS total_pct FROM share"""
PRODUCT_AB_SHARE_SQL = PV_CHAIN_SQL + "SELECT * FROM abshare"
PV_REPORT_SQL = PV_CHAIN_SQL + """
SELECT a.product_id, a.name, a.pv_ab,
       CASE WHEN b.ab_total IS NULL THEN NULL
            WHEN a.pv_ab - b.ab_total < 0 THEN 0.0
            ELSE CAST(round(CAST(a.pv_ab - b.ab_total AS DECIMAL(38,10)), 2) AS DOUBLE) END AS pv
FROM avail a LEFT JOIN abshare b ON b.product_id = a.product_id ORDER BY a.product_id"""
SAMPLES_ON_SALE_SQL = PV_CHAIN_SQL + """
SELECT x.product_id, x.store_id, count(*) AS n_samples,
       count(*) FILTER (WHERE x.on_sale) AS n_on_sale,
       count(*) FILTER (WHERE x.on_sale AND x.ab IS TRUE) AS n_ab_on_sale
FROM (
  SELECT i.product_id, i.store_id, ss.ab,
         EXISTS (SELECT 1 FROM valid v WHERE v.product_id = i.product_id AND v.store_id = i.store_id
                 AND v.s <= ss.ts AND (v.e IS NULL OR ss.ts < v.e)) AS on_sale
  FROM status_samples ss JOIN product_items i ON i.item_id = ss.item_id
  WHERE ss.ts >= TIMESTAMP '{start}' AND ss.ts < TIMESTAMP '{end}'
    AND (i.product_id, i.store_id) IN (SELECT product_id, store_id FROM pairs)) x
GROUP BY x.product_id, x.store_id"""
SALE_PERIOD_COALESCING_SQL = PV_CHAIN_SQL + """,
v AS (SELECT v.product_id, v.store_id, v.s, coalesce(v.e, TIMESTAMP '9999-12-31 23:59:59') AS e
      FROM valid v
      WHERE v.e IS NULL OR v.e >= v.s),
g AS (SELECT *, max(e) OVER (PARTITION BY product_id, store_id ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM v),
h AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
                  OVER (PARTITION BY product_id, store_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM g)
SELECT product_id, store_id, min(s) AS start_ts,
       CASE WHEN max(e) = TIMESTAMP '9999-12-31 23:59:59' THEN NULL ELSE max(e) END AS end_ts, count(*) AS n_periods
FROM h GROUP BY product_id, store_id, grp"""
