"""PSB: share of store-time a product was in stock in the store or at the hub.

For every eligible (product, store) pair and period, the time is lost only
while *both* the store and the hub were below their one-unit threshold:

    lost(product, store) = sum over store x hub stock-out span pairs of their overlap
    psb(product)         = 100 * (1 - sum_stores lost / (N * T))

with N the number of active stores and T the period length. A side with no
stock-out span in the period, whose last ledger entry before the period end
is at or before the period start and below threshold, is out for the whole
period. The hub side is decided per pair: it only sees the hub's closing level
when the pair itself has a store ledger entry before the period end.

The hub's spans are the same for all stores. They become one function of time per
product, the hub stock-out time up to then, and a store's span loses what the function
grows by from its start to its end. No hub span is copied to a store.

Everything is computed over a :class:`PeriodGrid` in one pass, so a weekly or
daily series costs one scan of each ledger, not one per period.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.timecols import MICROS_PER_DAY, micros_between
from shelfwatch.operators.intervals import BUCKET_GROWTH, latest_by_range, merge_intervals, overlap_join, overlap_time
from shelfwatch.operators.materialize import at_once, materialize
from shelfwatch.operators.series import ordered_scan, with_blocks
from shelfwatch.periods import PERIOD_INDEX, Period, PeriodGrid
from shelfwatch.plans.catalog import active_store_count, eligible_assortment, hub_unit_threshold, store_unit_threshold
from shelfwatch.plans.ledgers import (
    HUB_KEYS,
    STORE_KEYS,
    booked_by_period,
    hub_closing_over_grid,
    hub_entries,
    hub_entries_blocked,
    hub_entries_with_next,
    stockouts_over_grid,
    store_closing_over_grid,
    store_entries,
    store_entries_blocked,
    store_entries_with_next,
)
from shelfwatch.sources.tables import Tables

PAIR_KEYS = (PERIOD_INDEX, *STORE_KEYS)
SIDE_STORE = "store"
SIDE_HUB = "hub"


class PsbGrid:
    """The PSB plan over a grid of periods; each method returns a lazy DataFrame with ``pidx``."""

    def __init__(self, t: Tables, grid: PeriodGrid | Period):
        self.t = t
        self.grid = PeriodGrid.of(grid)
        self._pairs: DataFrame | None = None
        self._store_stockouts: DataFrame | None = None
        self._hub_stockouts: DataFrame | None = None
        self._clipped: DataFrame | None = None
        self._store_spans: DataFrame | None = None
        self._store_blocked: DataFrame | None = None
        self._hub_blocked: DataFrame | None = None

    @property
    def pairs(self) -> DataFrame:
        """product_id, name, store_id of the eligible pairs; written once, as every step asks for them."""
        if self._pairs is None:
            self._pairs = materialize(eligible_assortment(self.t))
        return self._pairs

    # The part of each ledger that the periods depend on is written once, in blocks,
    # and feeds both the ordered scan (spans) and the as-of aggregate (closing levels).
    # Series of other pairs are left out of the store's before anything is sorted.
    def store_blocked(self) -> DataFrame:
        if self._store_blocked is None:
            self._store_blocked = store_entries_blocked(self.t, self.grid.start_col(F.lit(0)), self.pairs)
        return self._store_blocked

    def hub_blocked(self) -> DataFrame:
        if self._hub_blocked is None:
            self._hub_blocked = hub_entries_blocked(self.t, self.grid.start_col(F.lit(0)))
        return self._hub_blocked

    def store_closing(self) -> DataFrame:
        """pidx, product_id, store_id, entry_id, ts, qty: each eligible pair's last entry before the period end."""
        return store_closing_over_grid(self.t, self.grid, self.store_blocked())

    def store_closing_ranges(self) -> DataFrame:
        """:meth:`store_closing` with one row for all periods in a row that end with the same entry, ``first`` to ``until``."""
        return latest_by_range(self.store_blocked(), STORE_KEYS, "entry_id", "ts", ["qty"], self.grid)

    def hub_closing(self) -> DataFrame:
        return hub_closing_over_grid(self.t, self.grid, self.hub_blocked())

    # Stock-outs ---------------------------------------------------------------
    # The stock-out spans are few and read by several branches (spans, fills, checks):
    # they are written once.
    def store_stockouts(self) -> DataFrame:
        """pidx, entry_id, product_id, store_id, start_ts, end_ts of every eligible pair."""
        if self._store_stockouts is None:
            scanned = store_entries_with_next(self.t, self.store_blocked())
            self._store_stockouts = materialize(stockouts_over_grid(scanned, STORE_KEYS, self.grid))
        return self._store_stockouts

    def hub_stockouts(self) -> DataFrame:
        """pidx, product_id, start_ts, end_ts; spans equal in all four appear once."""
        if self._hub_stockouts is None:
            spans = stockouts_over_grid(hub_entries_with_next(self.t, self.hub_blocked()), HUB_KEYS, self.grid)
            self._hub_stockouts = materialize(spans.select(PERIOD_INDEX, *HUB_KEYS, "start_ts", "end_ts").distinct())
        return self._hub_stockouts

    # Closing stock --------------------------------------------------------------
    def closing_stock(self) -> DataFrame:
        """Per eligible pair and period: store and hub as-of levels at the period end, with defaults.

        Missing times become the period start and missing or NULL levels 0; the
        hub values count only when the pair has a store entry before the end.
        """
        g = self.grid
        spine = self.pairs.select(*STORE_KEYS, g.all_indices().alias(PERIOD_INDEX))
        store = self.store_closing().select(
            *STORE_KEYS, PERIOD_INDEX, F.col("ts").alias("_s_ts"), F.col("qty").alias("_s_qty"), F.lit(True).alias("_s_has")
        )
        hub = self.hub_closing().select(
            *HUB_KEYS, PERIOD_INDEX, F.col("ts").alias("_h_ts"), F.col("qty").alias("_h_qty")
        )
        has_store = F.col("_s_has").isNotNull()
        start = g.start_col()
        return (
            spine.join(store, list(PAIR_KEYS), "left")
            .join(hub, [PERIOD_INDEX, *HUB_KEYS], "left")
            .select(
                *PAIR_KEYS,
                F.coalesce(F.col("_s_ts"), start).alias("store_ts"),
                F.coalesce(F.col("_s_qty"), F.lit(0.0)).alias("store_qty"),
                F.coalesce(F.when(has_store, F.col("_h_ts")), start).alias("hub_ts"),
                F.coalesce(F.when(has_store, F.col("_h_qty")), F.lit(0.0)).alias("hub_qty"),
            )
        )

    # The store side on its own -----------------------------------------------------
    def store_spans(self) -> DataFrame:
        """pidx, product_id, store_id, start_ts, end_ts, has_entry: each eligible pair's stock-outs, filled and clipped.

        These are the store's rows of :meth:`clipped_stockouts`, made without the hub's
        ledger. ``has_entry`` tells whether the pair has a ledger entry before the period end.
        Only periods that a pair may have been out of stock for as a whole get a row to check.
        """
        if self._store_spans is None:
            g = self.grid
            pairs = self.pairs.select(*STORE_KEYS)
            spans = self.store_stockouts()
            limits = pairs.join(store_unit_threshold(self.t), list(STORE_KEYS), "left").withColumn(
                "threshold", F.coalesce("threshold", F.lit(1.0))
            )
            closing = self.store_closing_ranges()
            # A known level below threshold that lasted all period is a span already; an unknown one, taken as 0, is none.
            unknown = closing.filter(F.col("qty").isNull()).join(limits.filter(F.col("threshold") > 0), list(STORE_KEYS))
            with_entry = (
                unknown.select(*STORE_KEYS, "ts", g.fan_out(F.col("first"), F.col("until")).alias(PERIOD_INDEX))
                .filter(F.col("ts") <= g.start_col())
                .select(*PAIR_KEYS, F.lit(True).alias("has_entry"))
                .join(spans.select(*PAIR_KEYS).distinct(), list(PAIR_KEYS), "left_anti")
            )
            opening = closing.groupBy(*STORE_KEYS).agg(F.min("first").alias("first"))
            before_any = F.coalesce(F.col("first") - 1, F.lit(g.last))
            without = limits.filter(F.col("threshold") > 0).join(opening, list(STORE_KEYS), "left").select(
                *STORE_KEYS, g.fan_out(F.lit(0), before_any).alias(PERIOD_INDEX), F.lit(False).alias("has_entry")
            )
            fills = with_entry.unionByName(without).select(
                *PAIR_KEYS, g.start_col().alias("start_ts"), g.end_col().alias("end_ts"), "has_entry"
            )
            clipped = _clip(spans, g).select(*PAIR_KEYS, "start_ts", "end_ts", F.lit(True).alias("has_entry"))
            self._store_spans = materialize(clipped.unionByName(fills))
        return self._store_spans

    def store_episodes(self) -> DataFrame:
        """pidx, product_id, store_id, start_ts, end_ts, micros: maximal stretches with the store's stock below threshold."""
        spans = self.store_spans().filter(F.col("start_ts") < F.col("end_ts"))
        merged = merge_intervals(spans, PAIR_KEYS)
        return merged.select(*PAIR_KEYS, "start_ts", "end_ts", micros_between("start_ts", "end_ts").alias("micros"))

    def joint_time(self, store: DataFrame, hub: DataFrame) -> DataFrame:
        """pidx, product_id, store_id, lost_micros: how long ``store`` spans overlap the hub's, where they do.

        ``store`` has the columns of :meth:`store_spans`, ``hub`` those of
        :meth:`hub_stockouts`, clipped. Where the hub has no spans but was out for the
        whole period as seen from a pair, all of the pair's spans count.
        """
        g = self.grid
        product = [PERIOD_INDEX, *HUB_KEYS]
        overlapping = overlap_time(
            store.join(self.hub_stockouts().select(*product).distinct(), product, "left_semi"),
            hub, product, ["store_id"], origin=g.base,
        )
        closing = self.hub_closing().select(*product, "ts", "qty")
        # A pair without store entries does not see the hub's closing level and takes it as 0.
        seen = F.when(F.col("has_entry"), F.col("qty"))
        since = F.when(F.col("has_entry"), F.col("ts"))
        out = (since.isNull() | (since <= g.start_col())) & (F.coalesce(seen, F.lit(0.0)) < F.coalesce("threshold", F.lit(1.0)))
        whole = (
            store.join(self.hub_stockouts().select(*product).distinct(), product, "left_anti")
            .join(closing, product, "left")
            .join(hub_unit_threshold(self.t), list(HUB_KEYS), "left")
            .filter(out & (F.col("start_ts") < F.col("end_ts")))
            .groupBy(*PAIR_KEYS)
            .agg(F.sum(micros_between("start_ts", "end_ts")).alias("micros"))
        )
        return overlapping.unionByName(whole).withColumnRenamed("micros", "lost_micros")

    def stockout_attribution(self) -> DataFrame:
        """pidx, product_id, store_id, hub_in_stock_micros, hub_out_micros of pairs whose store was out at some time.

        Time covered by several spans of one side counts once.
        """
        entries = self.store_spans().groupBy(*PAIR_KEYS).agg(F.bool_or("has_entry").alias("has_entry"))
        episodes = materialize(self.store_episodes().join(entries, list(PAIR_KEYS)))
        hub = _clip(self.hub_stockouts(), self.grid).filter(F.col("start_ts") < F.col("end_ts"))
        both = self.joint_time(episodes, merge_intervals(hub, [PERIOD_INDEX, *HUB_KEYS]))
        total = episodes.groupBy(*PAIR_KEYS).agg(F.sum("micros").alias("_total"))
        hub_out = F.coalesce("lost_micros", F.lit(0)).cast("bigint")
        return total.join(both, list(PAIR_KEYS), "left").select(
            *PAIR_KEYS, (F.col("_total") - hub_out).cast("bigint").alias("hub_in_stock_micros"), hub_out.alias("hub_out_micros")
        )

    # Filled and clipped spans of both sides -------------------------------------------
    def filled_stockouts(self) -> DataFrame:
        """pidx, product_id, store_id, side, start_ts, end_ts: stock-outs per eligible pair and side.

        The hub's spans are repeated for every eligible store of the product. A
        side without spans gets ``[from, to)`` when its closing entry is at or
        before ``from`` and below threshold. Spans are not clipped.
        """
        g = self.grid
        pair_keys = self.pairs.select(*STORE_KEYS)
        store = self.store_stockouts().select(*PAIR_KEYS, F.lit(SIDE_STORE).alias("side"), "start_ts", "end_ts")
        hub_spans = self.hub_stockouts()
        hub = hub_spans.join(pair_keys, list(HUB_KEYS), "inner").select(
            *PAIR_KEYS, F.lit(SIDE_HUB).alias("side"), "start_ts", "end_ts"
        )
        closing = (
            self.closing_stock()
            .join(store_unit_threshold(self.t).withColumnRenamed("threshold", "_s_thr"), list(STORE_KEYS), "left")
            .join(hub_unit_threshold(self.t).withColumnRenamed("threshold", "_h_thr"), list(HUB_KEYS), "left")
        )
        start, end = g.start_col(), g.end_col()
        store_has = store.select(*PAIR_KEYS).distinct().withColumn("_s_spans", F.lit(True))
        hub_has = hub_spans.select(PERIOD_INDEX, *HUB_KEYS).distinct().withColumn("_h_spans", F.lit(True))
        # One pass over the closing levels decides both sides' fill.
        store_fill = (
            F.col("_s_spans").isNull()
            & (F.col("store_ts") <= start)
            & (F.col("store_qty") < F.coalesce("_s_thr", F.lit(1.0)))
        )
        hub_fill = (
            F.col("_h_spans").isNull() & (F.col("hub_ts") <= start) & (F.col("hub_qty") < F.coalesce("_h_thr", F.lit(1.0)))
        )
        fills = (
            closing.join(store_has, list(PAIR_KEYS), "left")
            .join(hub_has, [PERIOD_INDEX, *HUB_KEYS], "left")
            .select(
                *PAIR_KEYS,
                F.explode(
                    F.array_compact(
                        F.array(F.when(store_fill, F.lit(SIDE_STORE)), F.when(hub_fill, F.lit(SIDE_HUB)))
                    )
                ).alias("side"),
            )
            .select(*PAIR_KEYS, "side", start.alias("start_ts"), end.alias("end_ts"))
        )
        return store.unionByName(hub).unionByName(fills)

    def clipped_stockouts(self) -> DataFrame:
        """filled_stockouts clamped to the period bounds, one row per input row (materialised once)."""
        if self._clipped is None:
            self._clipped = materialize(_clip(self.filled_stockouts(), self.grid))
        return self._clipped

    def reversed_spans(self) -> DataFrame:
        """Clipped stock-out spans of eligible pairs that end before they start."""
        return self.clipped_stockouts().filter(F.col("end_ts") < F.col("start_ts"))

    def failing_product(self) -> DataFrame:
        """One row: the smallest product with a reversed clipped span, NULL when there is none.

        Store spans count for eligible pairs; hub spans count for any product.
        """
        g = self.grid
        store_bad = self.store_spans().filter(F.col("end_ts") < F.col("start_ts")).select("product_id")
        hub_bad = _clip(self.hub_stockouts(), g).filter(F.col("end_ts") < F.col("start_ts")).select("product_id")
        return store_bad.unionByName(hub_bad).agg(F.min("product_id").alias("_bad_product"))

    # Overlap and roll-up ----------------------------------------------------------
    def joint_stockout_spans(self) -> DataFrame:
        """pidx, product_id, store_id, start_ts, end_ts, micros: store x hub span overlaps."""
        clipped = self.clipped_stockouts()
        store = clipped.filter(F.col("side") == SIDE_STORE)
        hub = clipped.filter(F.col("side") == SIDE_HUB)
        levels = 1 + math.ceil(math.log(max(1, self.grid.step_micros / MICROS_PER_DAY), BUCKET_GROWTH))  # spans are no longer than a period
        return overlap_join(store, hub, list(PAIR_KEYS), levels=levels)

    def joint_stockout_time(self) -> DataFrame:
        """pidx, product_id, store_id, lost_micros for pairs with any joint stock-out."""
        at_once(self.pairs.sparkSession, [self.store_spans, self.hub_stockouts])
        return self.joint_time(self.store_spans(), _clip(self.hub_stockouts(), self.grid))

    def n_stores(self) -> DataFrame:
        return F.broadcast(active_store_count(self.t))

    def store_psb(self) -> DataFrame:
        """pidx, product_id, store_id, lost_micros, psb_store for every eligible pair."""
        g = self.grid
        spine = self.pairs.select(*STORE_KEYS, g.all_indices().alias(PERIOD_INDEX))
        lost = F.coalesce(F.col("lost_micros"), F.lit(0)).cast("bigint")
        return spine.join(self.joint_stockout_time(), list(PAIR_KEYS), "left").select(
            *PAIR_KEYS,
            lost.alias("lost_micros"),
            (F.lit(100.0) * (F.lit(1.0) - lost.cast("double") / F.lit(float(g.step_micros)))).alias("psb_store"),
        )

    def store_psb_share(self) -> DataFrame:
        """pidx, product_id, store_id, share, n_affected for every pair that lost time."""
        g = self.grid
        lost = self.joint_stockout_time()
        affected = lost.groupBy(PERIOD_INDEX, "product_id").agg(F.count(F.lit(1)).alias("n_affected"))
        share = (F.lit(1.0) - F.col("lost_micros").cast("double") / F.lit(float(g.step_micros))) / F.col(
            "n_stores"
        ).cast("double")
        return (
            lost.join(affected, [PERIOD_INDEX, "product_id"], "inner")
            .crossJoin(self.n_stores())
            .select(*PAIR_KEYS, share.alias("share"), "n_affected")
        )

    def psb(self) -> DataFrame:
        """pidx, product_id, name, psb for every eligible product.

        Fails with an error naming the product when a clipped stock-out span
        ends before it starts.
        """
        g = self.grid
        products = self.pairs.select("product_id", "name").distinct()
        spine = products.select("product_id", "name", g.all_indices().alias(PERIOD_INDEX))
        lost = self.joint_stockout_time().groupBy(PERIOD_INDEX, "product_id").agg(F.sum("lost_micros").alias("_lost"))
        total = F.col("n_stores").cast("double") * F.lit(float(g.step_micros))
        value = F.lit(100.0) * (F.lit(1.0) - F.coalesce(F.col("_lost"), F.lit(0)).cast("double") / total)
        guarded = F.when(
            F.col("_bad_product").isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("stock-out span ends before it starts for product "), F.col("_bad_product").cast("string")
                )
            ),
        ).otherwise(value)
        return (
            spine.join(lost, [PERIOD_INDEX, "product_id"], "left")
            .crossJoin(self.n_stores())
            .crossJoin(F.broadcast(self.failing_product()))
            .select(PERIOD_INDEX, "product_id", "name", guarded.cast("double").alias("psb"))
        )


class PublishedPsbGrid(PsbGrid):
    """The PSB plan with each period computed from what the ledgers held when it closed.

    Ledger series are kept apart by period, so that one pass serves all periods.
    """

    def store_blocked(self) -> DataFrame:
        if self._store_blocked is None:
            booked = booked_by_period(store_entries(self.t, self.pairs).drop("item_id"), self.t.store_stock, STORE_KEYS, self.grid)
            self._store_blocked = with_blocks(booked.withColumnRenamed(PERIOD_INDEX, "booked"), ["booked", *STORE_KEYS], ["entry_id"])
        return self._store_blocked

    def hub_blocked(self) -> DataFrame:
        if self._hub_blocked is None:
            booked = booked_by_period(hub_entries(self.t).drop("provider_product_id"), self.t.hub_stock, HUB_KEYS, self.grid)
            self._hub_blocked = with_blocks(booked.withColumnRenamed(PERIOD_INDEX, "booked"), ["booked", *HUB_KEYS], ["entry_id"])
        return self._hub_blocked

    def store_closing(self) -> DataFrame:
        return self._closing(self.store_blocked(), STORE_KEYS)

    def store_closing_ranges(self) -> DataFrame:
        own = self.store_closing()
        return own.withColumn("first", F.col(PERIOD_INDEX)).withColumnRenamed(PERIOD_INDEX, "until")

    def hub_closing(self) -> DataFrame:
        return self._closing(self.hub_blocked(), HUB_KEYS)

    def store_stockouts(self) -> DataFrame:
        if self._store_stockouts is None:
            self._store_stockouts = materialize(self._stockouts(self.store_blocked(), STORE_KEYS))
        return self._store_stockouts

    def hub_stockouts(self) -> DataFrame:
        if self._hub_stockouts is None:
            spans = self._stockouts(self.hub_blocked(), HUB_KEYS)
            self._hub_stockouts = materialize(spans.select(PERIOD_INDEX, *HUB_KEYS, "start_ts", "end_ts").distinct())
        return self._hub_stockouts

    def _closing(self, blocked: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        ranges = latest_by_range(blocked, ["booked", *keys], "entry_id", "ts", ["qty"], self.grid)
        own = ranges.filter(F.col("booked").between(F.col("first"), F.col("until")))
        return own.select(F.col("booked").alias(PERIOD_INDEX), *keys, "entry_id", "ts", "qty")

    def _stockouts(self, blocked: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        series = ("booked", *keys)
        scanned = ordered_scan(blocked, series, ["entry_id"], next_of="ts", next_as="next_ts", dedupe_on=["entry_id"], blocked=blocked)
        spans = stockouts_over_grid(scanned, series, self.grid)
        return spans.filter(F.col("booked") == F.col(PERIOD_INDEX)).drop("booked")


def _clip(spans: DataFrame, grid: PeriodGrid) -> DataFrame:
    start, end = grid.start_col(), grid.end_col()
    return spans.withColumn("start_ts", F.greatest(F.col("start_ts"), start)).withColumn(
        "end_ts", F.least(F.col("end_ts"), end)
    )


def _single(df: DataFrame) -> DataFrame:
    return df.drop(PERIOD_INDEX)


def _with_period_start(df: DataFrame, grid: PeriodGrid, name: str, as_date: bool = False) -> DataFrame:
    start: Column = grid.start_col()
    if as_date:
        start = F.to_date(start)
    rest = [c for c in df.columns if c != PERIOD_INDEX]
    return df.select(start.alias(name), *rest)


# Single-period operators ----------------------------------------------------------


def store_stockouts(t: Tables, period: Period) -> DataFrame:
    """Store spans below threshold touching the period; ends capped at its end (starts are not moved)."""
    grid = PeriodGrid.of(period)
    scanned = store_entries_with_next(t, store_entries_blocked(t, grid.start_col(F.lit(0))))
    return _single(stockouts_over_grid(scanned, STORE_KEYS, grid))


def hub_stockouts(t: Tables, period: Period) -> DataFrame:
    """Hub spans below threshold touching the period, capped at its end, duplicates removed."""
    return _single(PsbGrid(t, period).hub_stockouts())


def closing_stock(t: Tables, period: Period) -> DataFrame:
    return _single(PsbGrid(t, period).closing_stock())


def filled_stockouts(t: Tables, period: Period) -> DataFrame:
    return _single(PsbGrid(t, period).filled_stockouts())


def clipped_stockouts(t: Tables, period: Period) -> DataFrame:
    return _single(PsbGrid(t, period).clipped_stockouts())


def reversed_stockout_spans(t: Tables, period: Period) -> DataFrame:
    return _single(PsbGrid(t, period).reversed_spans()).distinct()


def joint_stockout_spans(t: Tables, period: Period) -> DataFrame:
    return _single(PsbGrid(t, period).joint_stockout_spans())


def joint_stockout_time(t: Tables, period: Period) -> DataFrame:
    return _single(PsbGrid(t, period).joint_stockout_time())


def store_psb_share(t: Tables, period: Period) -> DataFrame:
    return _single(PsbGrid(t, period).store_psb_share())


def store_psb(t: Tables, period: Period) -> DataFrame:
    return _single(PsbGrid(t, period).store_psb())


def psb_report(t: Tables, period: Period) -> DataFrame:
    """product_id, name, psb of every eligible product for the period, sorted by product."""
    return _single(PsbGrid(t, period).psb()).orderBy("product_id")


def psb_series(t: Tables, grid: PeriodGrid, *, label: str = "week_start", as_date: bool = False) -> DataFrame:
    """PSB of every eligible product for each grid period, labelled by the period start."""
    series = PsbGrid(t, grid).psb().select(PERIOD_INDEX, "product_id", "psb")
    return _with_period_start(series, grid, label, as_date)


def stockout_attribution(t: Tables, period: Period) -> DataFrame:
    """Each eligible pair's store stock-out time, split by whether the hub had stock meanwhile."""
    return _single(PsbGrid(t, period).stockout_attribution())


def psb_restatements(t: Tables, weeks: PeriodGrid, tolerance: float = 1e-9) -> DataFrame:
    """week_start, product_id, psb_first, psb_now, restated: PSB as first published beside today's.

    A published figure rests on what the ledgers held when its week closed; entries for
    the week that were booked later restate it.
    """
    key = [PERIOD_INDEX, "product_id"]
    first, now = at_once(t.stores.sparkSession, [PublishedPsbGrid(t, weeks).psb, PsbGrid(t, weeks).psb])
    first, now = first.select(*key, F.col("psb").alias("psb_first")), now.select(*key, F.col("psb").alias("psb_now"))
    both = first.join(now, key).withColumn("restated", F.abs(F.col("psb_first") - F.col("psb_now")) > tolerance)
    return _with_period_start(both, weeks, "week_start")


def hub_stockout_time(t: Tables, period: Period) -> DataFrame:
    """Per product with hub stock-outs: n_spans and micros within the period (spans added, no fill)."""
    grid = PeriodGrid.of(period)
    spans = PsbGrid(t, grid).hub_stockouts()
    start, end = grid.start_col(), grid.end_col()
    inside = micros_between(F.greatest(F.col("start_ts"), start), F.least(F.col("end_ts"), end))
    return (
        spans.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_spans"),
            F.sum(F.greatest(inside, F.lit(0))).cast("bigint").alias("micros"),
        )
    )


# Reference SQL (DuckDB) --------------------------------------------------------------
# A brute-force statement of the PSB chain: whole-series windows and every
# store x hub span pair per (product, store). ``{start}``/``{end}`` are the
# period bounds as 'YYYY-MM-DD HH:MM:SS'; ``{length_us}`` the period length.

PSB_CHAIN_SQL = """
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
sthr AS (
  SELECT product_id, store_id,
         min(coalesce(CASE WHEN dimension_type IN (2, 3) THEN 1.0
                           WHEN dimension_type = 1 AND unit_id = 2 THEN weight / 1000.0
                           WHEN dimension_type = 1 AND unit_id = 1 THEN weight END, 1.0)) AS threshold
  FROM product_items
  WHERE unit_id IS NOT NULL AND dimension_type IS NOT NULL AND store_id IN (SELECT store_id FROM active)
  GROUP BY product_id, store_id),
hthr AS (
  SELECT product_id,
         min(coalesce(CASE WHEN dimension_type IN (2, 3) THEN 1.0
                           WHEN dimension_type = 1 AND unit_id = 2 THEN weight / 1000.0
                           WHEN dimension_type = 1 AND unit_id = 1 THEN weight END, 1.0)) AS threshold
  FROM hub_products WHERE is_actual IS TRUE GROUP BY product_id),
se AS (
  SELECT DISTINCT s.entry_id, i.product_id, i.store_id, s.ts, s.qty
  FROM store_stock s JOIN product_items i ON i.item_id = s.item_id
  WHERE i.product_id IN (SELECT product_id FROM products)),
he AS (
  SELECT DISTINCT h.entry_id, o.product_id, h.ts, h.qty
  FROM hub_stock h JOIN provider_products o ON o.provider_product_id = h.provider_product_id
  WHERE o.product_id IN (SELECT product_id FROM products)),
sspan AS (
  SELECT se.entry_id, se.product_id, se.store_id, se.ts AS start_ts,
         coalesce(lead(se.ts) OVER (PARTITION BY se.product_id, se.store_id ORDER BY se.entry_id),
                  TIMESTAMP '{end}') AS end_ts,
         se.qty, coalesce(t.threshold, 1.0) AS threshold
  FROM se LEFT JOIN sthr t ON t.product_id = se.product_id AND t.store_id = se.store_id),
hspan AS (
  SELECT he.entry_id, he.product_id, he.ts AS start_ts,
         coalesce(lead(he.ts) OVER (PARTITION BY he.product_id ORDER BY he.entry_id), TIMESTAMP '{end}') AS end_ts,
         he.qty, coalesce(t.threshold, 1.0) AS threshold
  FROM he LEFT JOIN hthr t ON t.product_id = he.product_id),
sout AS (
  SELECT entry_id, product_id, store_id, start_ts, least(end_ts, TIMESTAMP '{end}') AS end_ts
  FROM sspan WHERE qty < threshold AND end_ts >= TIMESTAMP '{start}' AND start_ts < TIMESTAMP '{end}'),
hout AS (
  SELECT DISTINCT product_id, start_ts, least(end_ts, TIMESTAMP '{end}') AS end_ts
  FROM hspan WHERE qty < threshold AND end_ts >= TIMESTAMP '{start}' AND start_ts < TIMESTAMP '{end}'),
slast AS (
  SELECT product_id, store_id, entry_id, ts, qty FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, store_id ORDER BY entry_id DESC) AS rn
    FROM se WHERE ts < TIMESTAMP '{end}') WHERE rn = 1),
hlast AS (
  SELECT product_id, entry_id, ts, qty FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY entry_id DESC) AS rn
    FROM he WHERE ts < TIMESTAMP '{end}') WHERE rn = 1),
closing AS (
  SELECT p.product_id, p.store_id,
         coalesce(sl.ts, TIMESTAMP '{start}') AS store_ts, coalesce(sl.qty, 0.0) AS store_qty,
         coalesce(CASE WHEN sl.entry_id IS NOT NULL THEN hl.ts END, TIMESTAMP '{start}') AS hub_ts,
         coalesce(CASE WHEN sl.entry_id IS NOT NULL THEN hl.qty END, 0.0) AS hub_qty
  FROM pairs p
  LEFT JOIN slast sl ON sl.product_id = p.product_id AND sl.store_id = p.store_id
  LEFT JOIN hlast hl ON hl.product_id = p.product_id),
filled AS (
  SELECT p.product_id, p.store_id, 'store' AS side, o.start_ts, o.end_ts
  FROM pairs p JOIN sout o ON o.product_id = p.product_id AND o.store_id = p.store_id
  UNION ALL
  SELECT p.product_id, p.store_id, 'hub' AS side, h.start_ts, h.end_ts
  FROM pairs p JOIN hout h ON h.product_id = p.product_id
  UNION ALL
  SELECT c.product_id, c.store_id, 'store', TIMESTAMP '{start}', TIMESTAMP '{end}'
  FROM closing c LEFT JOIN sthr t ON t.product_id = c.product_id AND t.store_id = c.store_id
  WHERE NOT EXISTS (SELECT 1 FROM sout o WHERE o.product_id = c.product_id AND o.store_id = c.store_id)
    AND c.store_ts <= TIMESTAMP '{start}' AND c.store_qty < coalesce(t.threshold, 1.0)
  UNION ALL
  SELECT c.product_id, c.store_id, 'hub', TIMESTAMP '{start}', TIMESTAMP '{end}'
  FROM closing c LEFT JOIN hthr t ON t.product_id = c.product_id
  WHERE NOT EXISTS (SELECT 1 FROM hout h WHERE h.product_id = c.product_id)
    AND c.hub_ts <= TIMESTAMP '{start}' AND c.hub_qty < coalesce(t.threshold, 1.0)),
clipped AS (
  SELECT product_id, store_id, side, greatest(start_ts, TIMESTAMP '{start}') AS start_ts,
         least(end_ts, TIMESTAMP '{end}') AS end_ts
  FROM filled),
joint AS (
  SELECT a.product_id, a.store_id, greatest(a.start_ts, b.start_ts) AS start_ts, least(a.end_ts, b.end_ts) AS end_ts,
         epoch_us(least(a.end_ts, b.end_ts)) - epoch_us(greatest(a.start_ts, b.start_ts)) AS micros
  FROM clipped a JOIN clipped b
    ON a.product_id = b.product_id AND a.store_id = b.store_id AND a.side = 'store' AND b.side = 'hub'
  WHERE greatest(a.start_ts, b.start_ts) < least(a.end_ts, b.end_ts)),
jtime AS (SELECT product_id, store_id, sum(micros) AS lost_micros FROM joint GROUP BY product_id, store_id)
"""

STORE_STOCK_SPANS_SQL = PSB_CHAIN_SQL + "SELECT entry_id, product_id, store_id, start_ts, end_ts, qty, threshold FROM sspan"
HUB_STOCK_SPANS_SQL = PSB_CHAIN_SQL + "SELECT entry_id, product_id, start_ts, end_ts, qty, threshold FROM hspan"
STORE_STOCKOUTS_SQL = PSB_CHAIN_SQL + "SELECT * FROM sout"
HUB_STOCKOUTS_SQL = PSB_CHAIN_SQL + "SELECT * FROM hout"
STORE_STOCK_AS_OF_SQL = PSB_CHAIN_SQL + """
SELECT product_id, store_id, entry_id AS last_entry_id, ts AS last_ts, qty AS last_qty FROM slast"""
HUB_STOCK_AS_OF_SQL = PSB_CHAIN_SQL + """
SELECT product_id, entry_id AS last_entry_id, ts AS last_ts, qty AS last_qty FROM hlast"""
CLOSING_STOCK_SQL = PSB_CHAIN_SQL + "SELECT * FROM closing"
FILLED_STOCKOUTS_SQL = PSB_CHAIN_SQL + "SELECT * FROM filled"
CLIPPED_STOCKOUTS_SQL = PSB_CHAIN_SQL + "SELECT * FROM clipped"
REVERSED_STOCKOUT_SPANS_SQL = PSB_CHAIN_SQL + "SELECT DISTINCT * FROM clipped WHERE end_ts < start_ts"
JOINT_STOCKOUT_SPANS_SQL = PSB_CHAIN_SQL + "SELECT * FROM joint"
JOINT_STOCKOUT_TIME_SQL = PSB_CHAIN_SQL + "SELECT * FROM jtime"
STORE_PSB_SHARE_SQL = PSB_CHAIN_SQL + """
SELECT j.product_id, j.store_id, (1 - j.lost_micros / {length_us}) / n.n_stores AS share,
       count(*) OVER (PARTITION BY j.product_id) AS n_affected
FROM jtime j CROSS JOIN n"""
STORE_PSB_SQL = PSB_CHAIN_SQL + """
SELECT p.product_id, p.store_id, coalesce(j.lost_micros, 0) AS lost_micros,
       100.0 * (1 - coalesce(j.lost_micros, 0) / {length_us}) AS psb_store
FROM pairs p LEFT JOIN jtime j ON j.product_id = p.product_id AND j.store_id = p.store_id"""
PSB_REPORT_SQL = PSB_CHAIN_SQL + """
SELECT p.product_id, p.name, 100.0 * (1 - coalesce(l.lost, 0) / (n.n_stores * {length_us})) AS psb
FROM (SELECT DISTINCT product_id, name FROM pairs) p
LEFT JOIN (SELECT product_id, sum(lost_micros) AS lost FROM jtime GROUP BY product_id) l ON l.product_id = p.product_id
CROSS JOIN n ORDER BY p.product_id"""
# ``{now}`` and ``{first}``: psb_report of a week from the whole ledgers and from what they held when it closed.
PSB_RESTATEMENTS_SQL = """
SELECT n.product_id, f.psb AS psb_first, n.psb AS psb_now, abs(f.psb - n.psb) > 1e-9 AS restated
FROM ({now}) n JOIN ({first}) f ON f.product_id = n.product_id"""
HUB_STOCKOUT_TIME_SQL = PSB_CHAIN_SQL + """
SELECT product_id, count(*) AS n_spans,
       sum(greatest(epoch_us(least(end_ts, TIMESTAMP '{end}')) - epoch_us(greatest(start_ts, TIMESTAMP '{start}')), 0)) AS micros
FROM hout GROUP BY product_id"""
STORE_LOST_TIME_SQL = PSB_CHAIN_SQL + """
SELECT a.store_id, count(p.product_id) AS n_products, coalesce(sum(j.lost_micros), 0) AS lost_micros,
       count(*) FILTER (WHERE j.lost_micros > 0) AS n_affected
FROM active a LEFT JOIN pairs p ON p.store_id = a.store_id
LEFT JOIN jtime j ON j.product_id = p.product_id AND j.store_id = p.store_id
GROUP BY a.store_id"""
TOP_STOCKOUT_PRODUCTS_SQL = PSB_CHAIN_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, product_id) AS INTEGER) AS rank, product_id, name,
       total AS total_lost_micros, n_stores
FROM (SELECT j.product_id, pr.name, sum(j.lost_micros) AS total, count(*) AS n_stores
      FROM jtime j JOIN products pr ON pr.product_id = j.product_id GROUP BY j.product_id, pr.name)
WHERE total > 0 ORDER BY total DESC, product_id LIMIT 20"""
# ``{days_start}``/``{days_end}``: first day and the day after the last one.
DAILY_CLOSING_LEVELS_SQL = PSB_CHAIN_SQL + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '{days_start}', TIMESTAMP '{days_end}', INTERVAL 1 DAY) t(d))
SELECT p.product_id, p.store_id, d.day, l.entry_id, l.ts, l.qty, l.qty < coalesce(t.threshold, 1.0) AS below
FROM pairs p CROSS JOIN days d
JOIN LATERAL (
  SELECT se.entry_id, se.ts, se.qty FROM se
  WHERE se.product_id = p.product_id AND se.store_id = p.store_id AND se.ts < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY
  ORDER BY se.entry_id DESC LIMIT 1) l ON true
LEFT JOIN sthr t ON t.product_id = p.product_id AND t.store_id = p.store_id"""
# Elementary stretches between all bounds of a pair's spans, each in or out of either side.
STOCKOUT_ATTRIBUTION_SQL = PSB_CHAIN_SQL + """,
spans AS (SELECT * FROM clipped WHERE start_ts < end_ts),
bounds AS (SELECT product_id, store_id, start_ts AS since FROM spans UNION SELECT product_id, store_id, end_ts FROM spans),
parts AS (SELECT *, lead(since) OVER (PARTITION BY product_id, store_id ORDER BY since) AS until FROM bounds),
sided AS (
  SELECT p.product_id, p.store_id, since, epoch_us(until) - epoch_us(since) AS micros, bool_or(s.side = 'store') AS store_out,
         bool_or(s.side = 'hub') AS hub_out
  FROM parts p JOIN spans s ON s.product_id = p.product_id AND s.store_id = p.store_id AND s.start_ts <= since AND until <= s.end_ts
  GROUP BY ALL)
SELECT product_id, store_id, coalesce(sum(micros) FILTER (WHERE NOT hub_out), 0) AS hub_in_stock_micros,
       coalesce(sum(micros) FILTER (WHERE hub_out), 0) AS hub_out_micros
FROM sided WHERE store_out GROUP BY product_id, store_id"""
STOCKOUT_EPISODES_SQL = PSB_CHAIN_SQL + """,
st AS (SELECT product_id, store_id, start_ts, end_ts FROM clipped WHERE side = 'store' AND start_ts < end_ts),
g AS (SELECT *, max(end_ts) OVER (PARTITION BY product_id, store_id ORDER BY start_ts, end_ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM st),
h AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_ts > prev_end THEN 1 ELSE 0 END)
                  OVER (PARTITION BY product_id, store_id ORDER BY start_ts, end_ts ROWS UNBOUNDED PRECEDING) AS grp FROM g)
SELECT product_id, store_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
       epoch_us(max(end_ts)) - epoch_us(min(start_ts)) AS micros
FROM h GROUP BY product_id, store_id, grp"""
