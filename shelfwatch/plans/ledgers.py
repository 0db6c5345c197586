"""Stock ledgers as ordered series.

The store ledger holds one absolute stock level per change; an entry's level
holds until the next entry of its series in entry-id order. The store series
of a (product, store) pair interleaves all items listing that product in that
store; the hub series of a product interleaves all its provider offers.

The ledger is the largest input, so it is joined exactly once, on its own key
(``item_id`` / ``provider_product_id``), against a listing table already
carrying the series keys and the one-unit threshold. Ordered work then goes
through the skew-safe :func:`ordered_scan`, and as-of lookups through partial
``max_by`` aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.intervals import latest_before, latest_before_each_end
from shelfwatch.operators.series import BLOCK, ordered_scan, with_blocks
from shelfwatch.periods import PERIOD_INDEX, Period, PeriodGrid
from shelfwatch.plans.catalog import eligible_assortment, hub_unit_threshold, store_unit_threshold
from shelfwatch.sources.tables import Tables

STORE_KEYS = ("product_id", "store_id")
HUB_KEYS = ("product_id",)


def _store_listings(t: Tables, *, require_product: bool = True) -> DataFrame:
    """item_id -> product_id, store_id, threshold (1 where the pair has none)."""
    items = t.product_items.select("item_id", "product_id", "store_id")
    if require_product:
        items = items.join(t.products.select("product_id"), "product_id", "left_semi")
    return items.join(store_unit_threshold(t), list(STORE_KEYS), "left").select(
        "item_id", "product_id", "store_id", F.coalesce("threshold", F.lit(1.0)).alias("threshold")
    )


def _hub_offers(t: Tables) -> DataFrame:
    """provider_product_id -> product_id, threshold (1 where the product has none)."""
    offers = t.provider_products.select("provider_product_id", "product_id").join(
        t.products.select("product_id"), "product_id", "left_semi"
    )
    return offers.join(hub_unit_threshold(t), "product_id", "left").select(
        "provider_product_id", "product_id", F.coalesce("threshold", F.lit(1.0)).alias("threshold")
    )


def store_entries(t: Tables, pairs: DataFrame | None = None) -> DataFrame:
    """Store ledger rows of known items of known products, with series keys and threshold.

    Columns: entry_id, item_id, product_id, store_id, ts, qty, threshold. Copies
    (rows equal in entry_id) are not yet removed. With ``pairs``, only their series are kept.
    """
    listings = _store_listings(t)
    if pairs is not None:
        listings = listings.join(pairs, list(STORE_KEYS), "left_semi")
    return t.store_stock.select("entry_id", "item_id", "ts", "qty").join(listings, "item_id", "inner")


def hub_entries(t: Tables) -> DataFrame:
    """Hub ledger rows of known offers of known products: entry_id, provider_product_id, product_id, ts, qty, threshold."""
    return t.hub_stock.select("entry_id", "provider_product_id", "ts", "qty").join(
        _hub_offers(t), "provider_product_id", "inner"
    )


def entries_since(entries: DataFrame, ledger: DataFrame, keys: tuple[str, ...], since: Column) -> DataFrame:
    """The entries that stock levels from ``since`` on can depend on.

    Let m be the lowest entry id with a time of ``since`` or later. Every entry
    from m on is kept, and each series' last entry before m. What is dropped ended
    before ``since``, also with late rows: it and its next entry have ids below m, so
    their times lie before ``since``.
    """
    first = ledger.filter(F.col("ts") >= since).agg(F.min("entry_id")).first()[0]
    recent = entries.filter(F.col("entry_id") >= first) if first is not None else entries.limit(0)
    earlier = entries.filter(F.col("entry_id") < first) if first is not None else entries
    return recent.unionByName(_last_entries(earlier, keys))


def _last_entries(entries: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The entry with the highest id for each of ``keys``, found column by column, which needs no sorting."""
    rest = [c for c in entries.columns if c not in (*keys, "entry_id")]
    # A series has one threshold.
    last = (F.max(c) if c == "threshold" else F.max_by(c, "entry_id") for c in rest)
    return entries.groupBy(*keys).agg(F.max("entry_id").alias("entry_id"), *(value.alias(c) for value, c in zip(last, rest)))


def booked_by_period(entries: DataFrame, ledger: DataFrame, keys: tuple[str, ...], grid: PeriodGrid) -> DataFrame:
    """The entries that each period depends on as it was when it closed, with ``pidx``.

    A period closes with the first entry, by id, dated at or after its end; what has a
    lower id was booked before. Every entry is thus booked in one period at most, and
    besides those a period only needs each series' last entry from before.
    """
    bounds = [grid.start_col(F.lit(0)), *(grid.end_col(F.lit(i)) for i in range(grid.count))]
    first = ledger.agg(*(F.min(F.when(F.col("ts") >= bound, F.col("entry_id"))) for bound in bounds)).first()
    reached = [F.when(F.col("entry_id") >= n, 1).otherwise(0) for n in first if n is not None]
    booked = entries.withColumn(PERIOD_INDEX, sum(reached, F.lit(-1)))
    rest = [c for c in entries.columns if c not in keys]
    last = _last_entries(booked, (*keys, PERIOD_INDEX))
    following = F.lead(PERIOD_INDEX).over(Window.partitionBy(*keys).orderBy(PERIOD_INDEX))
    carried = last.withColumn("_until", F.coalesce(following, F.lit(grid.last))).select(
        *keys, *rest, grid.fan_out(F.col(PERIOD_INDEX) + 1, F.col("_until")).alias(PERIOD_INDEX)
    )
    return booked.filter(F.col(PERIOD_INDEX).between(0, grid.last)).unionByName(carried)


def store_entries_blocked(t: Tables, since: Column, pairs: DataFrame | None = None) -> DataFrame:
    """Store entries (of ``pairs``) that matter from ``since`` on, in ordered blocks per series (materialised; see ``with_blocks``)."""
    entries = store_entries(t, pairs).drop("item_id")
    return with_blocks(entries_since(entries, t.store_stock, STORE_KEYS, since), STORE_KEYS, ["entry_id"])


def hub_entries_blocked(t: Tables, since: Column) -> DataFrame:
    """Hub entries that matter from ``since`` on, in ordered blocks per product series (materialised)."""
    return with_blocks(entries_since(hub_entries(t).drop("provider_product_id"), t.hub_stock, HUB_KEYS, since), HUB_KEYS, ["entry_id"])


def store_entries_with_next(t: Tables, blocked: DataFrame | None = None) -> DataFrame:
    """Distinct store entries with ``next_ts``: the ts of the series' next entry by id (NULL for the last)."""
    entries = store_entries(t) if blocked is None else blocked.drop(BLOCK)
    return ordered_scan(
        entries, STORE_KEYS, ["entry_id"], next_of="ts", next_as="next_ts", dedupe_on=["entry_id"], blocked=blocked
    )


def hub_entries_with_next(t: Tables, blocked: DataFrame | None = None) -> DataFrame:
    """Distinct hub entries with ``next_ts`` over each product's interleaved offers."""
    entries = hub_entries(t) if blocked is None else blocked.drop(BLOCK)
    return ordered_scan(
        entries, HUB_KEYS, ["entry_id"], next_of="ts", next_as="next_ts", dedupe_on=["entry_id"], blocked=blocked
    )


def _spans(entries: DataFrame, keys: tuple[str, ...], to: Column) -> DataFrame:
    return entries.select(
        "entry_id",
        *keys,
        F.col("ts").alias("start_ts"),
        F.coalesce(F.col("next_ts"), to).alias("end_ts"),
        "qty",
        "threshold",
    )


def store_stock_spans(t: Tables, to: Period | PeriodGrid | Column) -> DataFrame:
    """Each distinct store entry as a validity span ending at the next entry, or at ``to`` for the last."""
    return _spans(store_entries_with_next(t), STORE_KEYS, _end_literal(to))


def hub_stock_spans(t: Tables, to: Period | PeriodGrid | Column) -> DataFrame:
    """Each distinct hub entry as a validity span, one series per product across its offers."""
    return _spans(hub_entries_with_next(t), HUB_KEYS, _end_literal(to))


def _end_literal(to: Period | PeriodGrid | Column) -> Column:
    if isinstance(to, Column):
        return to
    grid = PeriodGrid.of(to)
    return grid.end_col(F.lit(grid.last))


def stockouts_over_grid(entries_with_next: DataFrame, keys: tuple[str, ...], grid: PeriodGrid) -> DataFrame:
    """Spans below threshold that touch each grid period, ends capped at the period end.

    A span ``[ts, next_ts)`` (open when last) qualifies for period P when its end
    is at or after P's start and it starts before P's end. It is fanned out over
    exactly those periods by index arithmetic. Output: pidx, entry_id, keys,
    start_ts, end_ts.
    """
    below = entries_with_next.filter(F.col("qty") < F.col("threshold"))
    lo = grid.index_of(F.col("ts"))
    hi = F.when(F.col("next_ts").isNull(), F.lit(grid.last)).otherwise(grid.index_of(F.col("next_ts")))
    fanned = below.select("entry_id", *keys, "ts", "next_ts", grid.fan_out(lo, hi).alias(PERIOD_INDEX))
    to = grid.end_col()
    return fanned.select(
        PERIOD_INDEX,
        "entry_id",
        *keys,
        F.col("ts").alias("start_ts"),
        F.least(F.coalesce(F.col("next_ts"), to), to).alias("end_ts"),
    )


def store_stock_as_of(t: Tables, at: Column) -> DataFrame:
    """Per (product, store) series: the entry with the highest id among those with ts < ``at``."""
    last = latest_before(store_entries(t), STORE_KEYS, "entry_id", "ts", at, ["qty"])
    return last.select(
        *STORE_KEYS,
        F.col("entry_id").alias("last_entry_id"),
        F.col("ts").alias("last_ts"),
        F.col("qty").alias("last_qty"),
    )


def hub_stock_as_of(t: Tables, at: Column) -> DataFrame:
    """Per product hub series: the entry with the highest id among those with ts < ``at``."""
    last = latest_before(hub_entries(t), HUB_KEYS, "entry_id", "ts", at, ["qty"])
    return last.select(
        *HUB_KEYS,
        F.col("entry_id").alias("last_entry_id"),
        F.col("ts").alias("last_ts"),
        F.col("qty").alias("last_qty"),
    )


def store_closing_over_grid(t: Tables, grid: PeriodGrid, entries: DataFrame | None = None) -> DataFrame:
    """Store as-of entry at every grid period end: product_id, store_id, pidx, entry_id, ts, qty."""
    entries = store_entries(t) if entries is None else entries
    return latest_before_each_end(entries, STORE_KEYS, "entry_id", "ts", ["qty"], grid)


def hub_closing_over_grid(t: Tables, grid: PeriodGrid, entries: DataFrame | None = None) -> DataFrame:
    """Hub as-of entry at every grid period end: product_id, pidx, entry_id, ts, qty."""
    entries = hub_entries(t) if entries is None else entries
    return latest_before_each_end(entries, HUB_KEYS, "entry_id", "ts", ["qty"], grid)


def daily_closing_levels(t: Tables, days: PeriodGrid) -> DataFrame:
    """End-of-day store level of every eligible pair for each day of ``days``.

    For each pair and day, the entry with the highest id among those before the
    following midnight; days before a pair's first entry have no row. ``below``
    compares the level with the pair's one-unit threshold (NULL for a NULL level).
    """
    closing = store_closing_over_grid(t, days)
    pairs = eligible_assortment(t).select(*STORE_KEYS)
    thresholds = store_unit_threshold(t)
    return (
        closing.join(pairs, list(STORE_KEYS), "left_semi")
        .join(thresholds, list(STORE_KEYS), "left")
        .select(
            *STORE_KEYS,
            F.to_date(days.start_col()).alias("day"),
            "entry_id",
            "ts",
            "qty",
            (F.col("qty") < F.coalesce("threshold", F.lit(1.0))).alias("below"),
        )
    )


def _late_marked(entries: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    scanned = ordered_scan(entries, keys, ["entry_id"], prior_max_of="ts", prior_max_as="_prior_ts", dedupe_on=["entry_id"])
    return scanned.withColumn("is_late", F.coalesce(F.col("_prior_ts") > F.col("ts"), F.lit(False)))


def store_ledger_clean(t: Tables) -> DataFrame:
    """Distinct store entries of known items with product and store attached and late entries marked.

    ``is_late`` is true when an entry of the same series with a lower id has a
    later timestamp. Levels are kept as read, NULL and negative included.
    """
    known = t.store_stock.select("entry_id", "item_id", "ts", "qty").join(
        t.product_items.select("item_id", "product_id", "store_id"), "item_id", "inner"
    )
    return _late_marked(known, STORE_KEYS).select(
        "entry_id", "item_id", "product_id", "store_id", "ts", "qty", "is_late"
    )


def store_ledger_quarantine(t: Tables) -> DataFrame:
    """Store ledger rows, as read, whose item is unknown."""
    return t.store_stock.join(t.product_items.select("item_id"), "item_id", "left_anti").select(*t.store_stock.columns)


def hub_ledger_clean(t: Tables) -> DataFrame:
    """Distinct hub entries of known offers with the product attached and late entries marked."""
    known = t.hub_stock.select("entry_id", "provider_product_id", "ts", "qty").join(
        t.provider_products.select("provider_product_id", "product_id"), "provider_product_id", "inner"
    )
    return _late_marked(known, HUB_KEYS).select("entry_id", "provider_product_id", "product_id", "ts", "qty", "is_late")


def hub_ledger_quarantine(t: Tables) -> DataFrame:
    """Hub ledger rows, as read, whose offer is unknown."""
    return t.hub_stock.join(t.provider_products.select("provider_product_id"), "provider_product_id", "left_anti").select(
        *t.hub_stock.columns
    )


def sample_stock_levels(t: Tables) -> DataFrame:
    """As-of join: the store level in force at every distinct status-sample slot.

    For each distinct (item, ts) of a known item, the entry with the highest id
    among its series' entries with ts at or before the sample. Samples and
    entries are merged into one stream per series ordered by time (entries
    first on ties), and a skew-safe running maximum of the entry carries the
    level forward; no sample is paired with more than its own lookup.
    """
    listings = t.product_items.select("item_id", "product_id", "store_id")
    samples = (
        t.status_samples.select("item_id", "ts")
        .distinct()
        .join(listings, "item_id", "inner")
        .select(*STORE_KEYS, "item_id", "ts", F.lit(1).alias("_kind"), F.lit(None).cast("struct<entry_id:bigint,ts:timestamp_ntz,qty:double>").alias("_entry"))
    )
    entries = store_entries(t).select(
        *STORE_KEYS,
        F.lit(None).cast("bigint").alias("item_id"),
        "ts",
        F.lit(0).alias("_kind"),
        F.struct("entry_id", "ts", "qty").alias("_entry"),
    )
    scanned = ordered_scan(
        entries.unionByName(samples), STORE_KEYS, ["ts", "_kind"], prior_max_of="_entry", prior_max_as="_level", include_peers=True
    )
    return scanned.filter(F.col("_kind") == 1).select(
        "item_id",
        "ts",
        F.col("_level.entry_id").alias("level_entry_id"),
        F.col("_level.ts").alias("level_ts"),
        F.col("_level.qty").alias("level_qty"),
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

STORE_LEDGER_CLEAN_SQL = """
WITH e AS (
  SELECT DISTINCT s.entry_id, s.item_id, i.product_id, i.store_id, s.ts, s.qty
  FROM store_stock s JOIN product_items i ON i.item_id = s.item_id)
SELECT entry_id, item_id, product_id, store_id, ts, qty,
       coalesce(max(ts) OVER (PARTITION BY product_id, store_id ORDER BY entry_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > ts, false) AS is_late
FROM e
"""

HUB_LEDGER_CLEAN_SQL = """
WITH e AS (
  SELECT DISTINCT h.entry_id, h.provider_product_id, o.product_id, h.ts, h.qty
  FROM hub_stock h JOIN provider_products o ON o.provider_product_id = h.provider_product_id)
SELECT entry_id, provider_product_id, product_id, ts, qty,
       coalesce(max(ts) OVER (PARTITION BY product_id ORDER BY entry_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > ts, false) AS is_late
FROM e
"""

SAMPLE_STOCK_LEVELS_SQL = """
WITH e AS (
  SELECT DISTINCT s.entry_id, i.product_id, i.store_id, s.ts, s.qty
  FROM store_stock s JOIN product_items i ON i.item_id = s.item_id
  WHERE i.product_id IN (SELECT product_id FROM products)),
smp AS (
  SELECT DISTINCT ss.item_id, ss.ts, i.product_id, i.store_id
  FROM status_samples ss JOIN product_items i ON i.item_id = ss.item_id)
SELECT smp.item_id, smp.ts, l.entry_id AS level_entry_id, l.ts AS level_ts, l.qty AS level_qty
FROM smp LEFT JOIN LATERAL (
  SELECT e.entry_id, e.ts, e.qty FROM e
  WHERE e.product_id = smp.product_id AND e.store_id = smp.store_id AND e.ts <= smp.ts
  ORDER BY e.entry_id DESC LIMIT 1) l ON true
"""
