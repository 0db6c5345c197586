"""Reports built on the metric plans: rankings, episodes, data quality and sketches."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.timecols import floor_div, micros_between, ntz
from shelfwatch.operators.intervals import EPOCH, merge_intervals
from shelfwatch.periods import PERIOD_INDEX, Period, PeriodGrid
from shelfwatch.plans.catalog import active_stores, eligible_assortment, valid_sale_periods
from shelfwatch.plans.correction import purchase_correction, purchase_correction_grid, weekly_period
from shelfwatch.plans.ledgers import STORE_KEYS
from shelfwatch.plans.psb import PsbGrid, psb_report
from shelfwatch.plans.pv import pv_report
from shelfwatch.sources.tables import Tables

# Relative standard deviation asked of the distinct-count sketch (5% is promised; 1% is used).
DISTINCT_RSD = 0.01
# Accuracy of percentile sketches: rank error at most 1/10000 of the count.
PERCENTILE_ACCURACY = 10_000


def store_lost_time(t: Tables, period: Period) -> DataFrame:
    """Per active store: eligible pairs, total joint stock-out time and pairs that lost any."""
    pairs = eligible_assortment(t).select(*STORE_KEYS)
    lost = PsbGrid(t, period).joint_stockout_time().drop(PERIOD_INDEX)
    per_pair = pairs.join(lost, list(STORE_KEYS), "left")
    per_store = per_pair.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum(F.coalesce("lost_micros", F.lit(0))).alias("lost_micros"),
        F.count_if(F.col("lost_micros") > 0).alias("n_affected"),
    )
    return active_stores(t).join(per_store, "store_id", "left").select(
        "store_id",
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
        F.coalesce("lost_micros", F.lit(0)).cast("bigint").alias("lost_micros"),
        F.coalesce("n_affected", F.lit(0)).cast("bigint").alias("n_affected"),
    )


def top_stockout_products(t: Tables, period: Period, k: int = 20) -> DataFrame:
    """The ``k`` products that lost the most store-time to joint stock-outs, ranked.

    Ties go to the smaller product id. The top-k is taken per partition and
    merged (``TakeOrderedAndProject``), so only ``k`` rows are ranked at the end.
    """
    lost = PsbGrid(t, period).joint_stockout_time()
    totals = (
        lost.groupBy("product_id")
        .agg(F.sum("lost_micros").cast("bigint").alias("total_lost_micros"), F.count(F.lit(1)).alias("n_stores"))
        .filter(F.col("total_lost_micros") > 0)
    )
    names = t.products.select("product_id", "name")
    top = totals.orderBy(F.col("total_lost_micros").desc(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_lost_micros").desc(), F.col("product_id").asc()))
    )
    return ranked.join(names, "product_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "product_id", "name", "total_lost_micros", F.col("n_stores").cast("bigint")
    )


def stockout_episodes(t: Tables, period: Period) -> DataFrame:
    """Maximal stretches of store stock below threshold per eligible pair, within the period."""
    return PsbGrid(t, period).store_episodes().drop(PERIOD_INDEX)


def approx_stockout_duration_quantiles(t: Tables, period: Period) -> DataFrame:
    """Per store: number of stock-out episodes and approximate median and 90th percentile length."""
    episodes = stockout_episodes(t, period)
    q = F.percentile_approx("micros", [0.5, 0.9], PERCENTILE_ACCURACY)
    return episodes.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_episodes"), q.alias("_q")).select(
        "store_id",
        "n_episodes",
        F.col("_q")[0].cast("bigint").alias("p50_micros"),
        F.col("_q")[1].cast("bigint").alias("p90_micros"),
    )


def approx_psb_quantiles(t: Tables, period: Period) -> DataFrame:
    """One row: number of eligible products and approximate 10th, 50th and 90th percentile of PSB."""
    values = psb_report(t, period)
    q = F.percentile_approx("psb", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return values.agg(F.count(F.lit(1)).alias("n_products"), q.alias("_q")).select(
        "n_products", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90")
    )


def approx_daily_flagged_items(t: Tables) -> DataFrame:
    """Per calendar day with ab-flagged samples: exact row count and approximate distinct items."""
    flagged = t.status_samples.filter(F.col("ab").eqNullSafe(F.lit(True)))
    return flagged.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("item_id", DISTINCT_RSD).cast("double").alias("n_items"),
    )


def duplicate_samples(t: Tables) -> DataFrame:
    """Status-sample slots recorded more than once, and whether the copies disagree on their flags."""

    def code(c: str):
        return F.coalesce(F.col(c).cast("int"), F.lit(2))

    flags = code("ab") * F.lit(3) + code("instant")
    return (
        t.status_samples.groupBy("item_id", "ts")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(flags).alias("_lo"), F.max(flags).alias("_hi"))
        .filter(F.col("n_rows") >= 2)
        .select("item_id", "ts", "n_rows", (F.col("_lo") != F.col("_hi")).alias("conflicting"))
    )


def sale_period_coalescing(t: Tables) -> DataFrame:
    """Each pair's valid sale periods merged into disjoint maximal on-sale intervals.

    A pair needs no active hub offer for its history to count.
    """
    periods = valid_sale_periods(t).filter(F.col("end_ts").isNull() | (F.col("end_ts") >= F.col("start_ts")))
    merged = merge_intervals(periods, STORE_KEYS, open_end=True)
    return merged.select(*STORE_KEYS, "start_ts", "end_ts", F.col("n_merged").alias("n_periods"))


def sale_period_overlaps(t: Tables, bucket: timedelta = timedelta(days=7)) -> DataFrame:
    """Pairs of sale periods of one item whose intersection is non-empty (open ends unbounded).

    A bucketed self-join: each period is spread over the time buckets it covers
    (up to the bucket of the latest start of any period, beyond which no overlap
    can begin), and a pair is kept only in the bucket where its
    intersection starts. Reversed and empty periods overlap nothing.
    """
    width = int(bucket.total_seconds()) * 1_000_000

    def bucket_of(c):
        return floor_div(micros_between(ntz(EPOCH), c), width)

    periods = t.sale_periods.filter(F.col("end_ts").isNull() | (F.col("end_ts") > F.col("start_ts")))
    latest = F.broadcast(periods.agg(F.max("start_ts").alias("_latest")))
    # A half-open period covers the bucket of its last instant, one microsecond before its end.
    own_last = floor_div(micros_between(ntz(EPOCH), F.col("end_ts")) - F.lit(1), width)
    last_bucket = F.least(own_last, bucket_of(F.col("_latest")))  # least() passes over the NULL of an open end
    spread = periods.crossJoin(latest).select(
        "item_id", "period_id", "start_ts", "end_ts", F.explode(F.sequence(bucket_of(F.col("start_ts")), last_bucket)).alias("_b")
    )
    a = spread.select("item_id", "_b", F.col("period_id").alias("period_a"), F.col("start_ts").alias("_as"), F.col("end_ts").alias("_ae"))
    b = spread.select("item_id", "_b", F.col("period_id").alias("period_b"), F.col("start_ts").alias("_bs"), F.col("end_ts").alias("_be"))
    lo = F.greatest("_as", "_bs")
    hi = F.least("_ae", "_be")  # NULL only when both are open
    pairs = a.join(b, ["item_id", "_b"], "inner").filter(
        (F.col("period_a") < F.col("period_b")) & (hi.isNull() | (lo < hi)) & (F.col("_b") == bucket_of(lo))
    )
    return pairs.select("item_id", "period_a", "period_b", micros_between(lo, hi).alias("overlap_micros"))


def weekly_feed_gaps(t: Tables, weeks: PeriodGrid) -> DataFrame:
    """(eligible product, week_start) with no weekly feed row for that week."""
    products = eligible_assortment(t).select("product_id").distinct()
    expected = products.select("product_id", weeks.all_indices().alias(PERIOD_INDEX)).select(
        "product_id", weeks.start_col().alias("week_start")
    )
    feed = t.weekly_stats.select("product_id", "week_start")
    return expected.join(feed, ["product_id", "week_start"], "left_anti")


def availability_scorecard(t: Tables, period: Period, run_date: date | datetime | str) -> DataFrame:
    """Per eligible product: PSB, on-sale shares, the latest correction factor and psb - pv_ab.

    When the correction week is the report period, one PSB plan serves both.
    """
    psb_grid = PsbGrid(t, period).psb()
    psb = psb_grid.drop(PERIOD_INDEX)
    pv = pv_report(t, period).select("product_id", "pv_ab", "pv")
    week = weekly_period(run_date)
    if week == period:
        corrections = purchase_correction_grid(t, PeriodGrid.of(week), psb_grid)
    else:
        corrections = purchase_correction(t, run_date)
    k = corrections.filter(F.col("k").isNotNull()).groupBy("product_id").agg(F.min("k").alias("k"))
    return (
        psb.join(pv, "product_id", "left")
        .join(k, "product_id", "left")
        .select("product_id", "name", "psb", "pv_ab", "pv", "k", (F.col("psb") - F.col("pv_ab")).alias("gap"))
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

DUPLICATE_SAMPLES_SQL = """
SELECT item_id, ts, count(*) AS n_rows,
       count(DISTINCT coalesce(CAST(ab AS INTEGER), 2) * 3 + coalesce(CAST(instant AS INTEGER), 2)) > 1 AS conflicting
FROM status_samples GROUP BY item_id, ts HAVING count(*) >= 2
"""

SALE_PERIOD_OVERLAPS_SQL = """
WITH p AS (SELECT * FROM sale_periods WHERE end_ts IS NULL OR end_ts >= start_ts)
SELECT a.item_id, a.period_id AS period_a, b.period_id AS period_b,
       CASE WHEN a.end_ts IS NULL AND b.end_ts IS NULL THEN NULL
            ELSE epoch_us(CASE WHEN a.end_ts IS NULL THEN b.end_ts WHEN b.end_ts IS NULL THEN a.end_ts
                               WHEN a.end_ts < b.end_ts THEN a.end_ts ELSE b.end_ts END)
                 - epoch_us(CASE WHEN a.start_ts > b.start_ts THEN a.start_ts ELSE b.start_ts END) END AS overlap_micros
FROM p a JOIN p b ON a.item_id = b.item_id AND a.period_id < b.period_id
WHERE (CASE WHEN a.start_ts > b.start_ts THEN a.start_ts ELSE b.start_ts END)
      < coalesce(CASE WHEN a.end_ts IS NULL THEN b.end_ts WHEN b.end_ts IS NULL THEN a.end_ts
                      WHEN a.end_ts < b.end_ts THEN a.end_ts ELSE b.end_ts END, TIMESTAMP '9999-12-31')
"""

# ``{week_starts}``: the list of week starts as TIMESTAMP literals.
WEEKLY_FEED_GAPS_SQL = """
WITH products_ok AS (
  SELECT DISTINCT p.product_id FROM products p JOIN product_items i ON i.product_id = p.product_id
  WHERE p.deleted IS NOT TRUE AND p.internal_type_id IS NULL AND i.is_active IS TRUE AND i.is_sellout IS NOT TRUE
    AND i.store_id IN (SELECT store_id FROM stores WHERE is_active IS TRUE)
    AND EXISTS (SELECT 1 FROM provider_products o WHERE o.product_id = p.product_id AND o.is_active IS TRUE)),
weeks AS (SELECT unnest([{week_starts}]) AS week_start)
SELECT p.product_id, w.week_start FROM products_ok p CROSS JOIN weeks w
WHERE NOT EXISTS (SELECT 1 FROM weekly_stats s WHERE s.product_id = p.product_id AND s.week_start = w.week_start)
"""

AVAILABILITY_SCORECARD_SQL = """
SELECT a.product_id, a.name, a.psb, b.pv_ab, b.pv, c.k, a.psb - b.pv_ab AS gap
FROM ({psb_sql}) a
LEFT JOIN ({pv_sql}) b ON b.product_id = a.product_id
LEFT JOIN (SELECT product_id, min(k) AS k FROM ({correction_sql}) WHERE k IS NOT NULL GROUP BY product_id) c
  ON c.product_id = a.product_id
"""
