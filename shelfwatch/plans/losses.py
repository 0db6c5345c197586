"""What stock-outs cost, and whether the ledgers can be trusted about them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.timecols import micros_between, ntz, plus_micros, to_micros
from shelfwatch.operators.intervals import EPOCH
from shelfwatch.operators.series import ordered_scan
from shelfwatch.periods import PERIOD_INDEX, Period, PeriodGrid
from shelfwatch.plans.catalog import eligible_assortment
from shelfwatch.plans.ledgers import STORE_KEYS, entries_since
from shelfwatch.plans.psb import PsbGrid
from shelfwatch.sources.tables import Tables

#: ``store_stock.type_id`` of a sale.
SALE = 1
#: Time that one status sample stands for.
SAMPLE_LENGTH = timedelta(minutes=15)


def units_sold(t: Tables, grid: PeriodGrid) -> DataFrame:
    """product_id, store_id, sold: units by which sales within the grid lowered the levels of a pair's items.

    A sale's units are the drop from the item's previous entry, however old. Rises and
    unknown levels count as 0.
    """
    ledger = t.store_stock.select("item_id", "entry_id", "ts", "qty", "type_id")
    entries = entries_since(ledger, t.store_stock, ("item_id",), grid.start_col(F.lit(0)))
    entries = entries.withColumn("entry", F.struct("ts", "qty", "type_id"))
    scanned = ordered_scan(entries, ["item_id"], ["entry_id"], next_of="entry", next_as="following", dedupe_on=["entry_id"])
    sales = scanned.filter((F.col("following.type_id") == SALE) & grid.covers(F.col("following.ts")))
    drop = F.greatest(F.col("qty") - F.col("following.qty"), F.lit(0.0))  # greatest() passes over NULL
    per_item = sales.groupBy("item_id").agg(F.sum(drop).alias("sold"))
    return per_item.join(t.product_items, "item_id").groupBy(*STORE_KEYS).agg(F.sum("sold").alias("sold"))


def lost_sales(t: Tables, weeks: PeriodGrid) -> DataFrame:
    """week_start, product_id, out_micros, lost_units, n_unrated for every eligible product and week.

    A pair sells at its own rate while in stock, taken over all weeks; what it would have
    sold while out is lost. ``n_unrated`` counts a product's pairs that were never in stock
    and so have no rate; ``lost_units`` is NULL if none has one.
    """
    total = weeks.count * weeks.step_micros
    pairs = eligible_assortment(t).select(*STORE_KEYS)
    out = PsbGrid(t, weeks).store_episodes().groupBy(PERIOD_INDEX, *STORE_KEYS).agg(F.sum("micros").alias("out"))
    by_pair = out.groupBy(*STORE_KEYS).agg(
        F.sum("out").alias("out_all"), F.map_from_entries(F.collect_list(F.struct(PERIOD_INDEX, "out"))).alias("out_in")
    )  # one entry for each week
    in_stock = F.lit(total) - F.coalesce("out_all", F.lit(0))
    rate = F.when(in_stock > 0, F.coalesce("sold", F.lit(0.0)) / in_stock)
    rated = pairs.join(units_sold(t, weeks), list(STORE_KEYS), "left").join(by_pair, list(STORE_KEYS), "left")
    per_week = rated.select("product_id", rate.alias("rate"), "out_in", weeks.all_indices().alias(PERIOD_INDEX))
    lost = F.coalesce(F.try_element_at("out_in", F.col(PERIOD_INDEX)), F.lit(0))
    return (
        per_week.withColumn("out", lost)
        .groupBy(PERIOD_INDEX, "product_id")
        .agg(
            F.sum("out").cast("bigint").alias("out_micros"),
            F.sum(F.col("rate") * F.col("out")).alias("lost_units"),
            F.count_if(F.col("rate").isNull()).alias("n_unrated"),
        )
        .select(weeks.start_col().alias("week_start"), "product_id", "out_micros", "lost_units", "n_unrated")
    )


def phantom_stock(t: Tables, period: Period) -> DataFrame:
    """product_id, store_id, phantom_micros, confirmed_micros, unobserved_micros of pairs with status samples.

    Phantom stock exists only in the books: the product was observed out of stock while
    the ledger recorded no stock-out. Samples and stock-outs are swept in order of time,
    keeping count of both, so no sample is compared with any stock-out.
    """
    grid = PeriodGrid.of(period)
    pairs = eligible_assortment(t).select(*STORE_KEYS)
    listings = t.product_items.select("item_id", *STORE_KEYS).join(pairs, list(STORE_KEYS), "left_semi")
    samples = t.status_samples.filter(grid.covers(F.col("ts"))).join(listings, "item_id").select(*STORE_KEYS, "ts").distinct()
    until = F.least(plus_micros("ts", to_micros(SAMPLE_LENGTH)), ntz(period.end))
    observed = samples.select(*STORE_KEYS, F.col("ts").alias("start_ts"), until.alias("end_ts"), F.lit(1).alias("seen"), F.lit(0).alias("booked"))
    episodes = PsbGrid(t, period).store_episodes().join(samples.select(*STORE_KEYS).distinct(), list(STORE_KEYS), "left_semi")
    recorded = episodes.select(*STORE_KEYS, "start_ts", "end_ts", F.lit(0).alias("seen"), F.lit(1).alias("booked"))

    def moment(column: str, sign: int):
        return F.struct(
            micros_between(ntz(EPOCH), column).alias("at"), (F.col("seen") * sign).alias("seen"), (F.col("booked") * sign).alias("booked")
        )

    bounds = observed.unionByName(recorded).select(*STORE_KEYS, F.inline(F.array(moment("start_ts", 1), moment("end_ts", -1))))
    swept = ordered_scan(bounds, STORE_KEYS, ["at"], next_of="at", next_as="until", sums_of=["seen", "booked"])
    seen, booked, length = F.col("sum_seen") > 0, F.col("sum_booked") > 0, F.col("until") - F.col("at")
    time = lambda condition: F.coalesce(F.sum(F.when(condition, length)), F.lit(0)).cast("bigint")
    return swept.groupBy(*STORE_KEYS).agg(
        time(seen & ~booked).alias("phantom_micros"),
        time(seen & booked).alias("confirmed_micros"),
        time(~seen & booked).alias("unobserved_micros"),
    )


# Reference SQL (DuckDB) --------------------------------------------------------------

# ``{episodes}``: stockout_episodes of every week, with week_start.
LOST_SALES_SQL = """
WITH active AS (SELECT store_id FROM stores WHERE is_active IS TRUE),
pairs AS (
  SELECT DISTINCT p.product_id, i.store_id FROM products p JOIN product_items i ON i.product_id = p.product_id
  WHERE p.deleted IS NOT TRUE AND p.internal_type_id IS NULL AND i.is_active IS TRUE AND i.is_sellout IS NOT TRUE
    AND i.store_id IN (SELECT store_id FROM active)
    AND EXISTS (SELECT 1 FROM provider_products o WHERE o.product_id = p.product_id AND o.is_active IS TRUE)),
weeks AS (SELECT unnest([{week_starts}]) AS week_start),
o AS (SELECT week_start, product_id, store_id, sum(micros) AS micros FROM ({episodes}) GROUP BY ALL),
e AS (SELECT DISTINCT entry_id, item_id, ts, qty, type_id FROM store_stock),
d AS (SELECT *, lag(qty) OVER (PARTITION BY item_id ORDER BY entry_id) AS before FROM e),
sold AS (
  SELECT i.product_id, i.store_id, sum(greatest(coalesce(before - qty, 0), 0)) AS sold FROM d JOIN product_items i USING (item_id)
  WHERE type_id = 1 AND ts >= (SELECT min(week_start) FROM weeks) AND ts < (SELECT max(week_start) + INTERVAL 7 DAY FROM weeks)
  GROUP BY ALL),
stocked AS (
  SELECT p.product_id, p.store_id, (SELECT count(*) * 604800000000 FROM weeks) - coalesce(sum(o.micros), 0) AS micros
  FROM pairs p LEFT JOIN o USING (product_id, store_id) GROUP BY ALL),
r AS (
  SELECT product_id, store_id, CASE WHEN s.micros > 0 THEN coalesce(sold, 0) / s.micros END AS rate
  FROM stocked s LEFT JOIN sold USING (product_id, store_id))
SELECT w.week_start, r.product_id, coalesce(sum(o.micros), 0) AS out_micros, sum(rate * coalesce(o.micros, 0)) AS lost_units,
       count(*) FILTER (WHERE rate IS NULL) AS n_unrated
FROM r CROSS JOIN weeks w LEFT JOIN o ON o.week_start = w.week_start AND o.product_id = r.product_id AND o.store_id = r.store_id
GROUP BY ALL"""

# ``{episodes}``: stockout_episodes of the period.
PHANTOM_STOCK_SQL = """
WITH episodes AS ({episodes}),
active AS (SELECT store_id FROM stores WHERE is_active IS TRUE),
samples AS (
  SELECT DISTINCT i.product_id, i.store_id, s.ts AS start_ts, least(s.ts + INTERVAL 15 MINUTE, TIMESTAMP '{end}') AS end_ts
  FROM status_samples s JOIN product_items i USING (item_id)
  WHERE s.ts >= TIMESTAMP '{start}' AND s.ts < TIMESTAMP '{end}'
    AND (i.product_id, i.store_id) IN (
      SELECT (p.product_id, i.store_id) FROM products p JOIN product_items i ON i.product_id = p.product_id
      WHERE p.deleted IS NOT TRUE AND p.internal_type_id IS NULL AND i.is_active IS TRUE AND i.is_sellout IS NOT TRUE
        AND i.store_id IN (SELECT store_id FROM active)
        AND EXISTS (SELECT 1 FROM provider_products o WHERE o.product_id = p.product_id AND o.is_active IS TRUE))),
bounds AS (
  SELECT product_id, store_id, unnest([start_ts, end_ts]) AS since FROM samples
  UNION SELECT product_id, store_id, unnest([start_ts, end_ts]) FROM episodes WHERE (product_id, store_id) IN (SELECT (product_id, store_id) FROM samples)),
parts AS (SELECT *, lead(since) OVER (PARTITION BY product_id, store_id ORDER BY since) AS until FROM bounds),
sided AS (
  SELECT p.product_id, p.store_id, epoch_us(until) - epoch_us(since) AS micros,
         EXISTS (SELECT 1 FROM samples s WHERE s.product_id = p.product_id AND s.store_id = p.store_id AND s.start_ts <= since AND until <= s.end_ts) AS seen,
         EXISTS (SELECT 1 FROM episodes s WHERE s.product_id = p.product_id AND s.store_id = p.store_id AND s.start_ts <= since AND until <= s.end_ts) AS booked
  FROM parts p WHERE until IS NOT NULL)
SELECT product_id, store_id, coalesce(sum(micros) FILTER (WHERE seen AND NOT booked), 0) AS phantom_micros,
       coalesce(sum(micros) FILTER (WHERE seen AND booked), 0) AS confirmed_micros,
       coalesce(sum(micros) FILTER (WHERE booked AND NOT seen), 0) AS unobserved_micros
FROM sided GROUP BY product_id, store_id"""
