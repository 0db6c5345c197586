"""Purchase-quantity correction factor ``k``.

Weekly, per product and storage rule, from the week's PSB, the hub's delivery
rate and the product's shelf life:

    estimate = 100 if supply = 0 or psb = 0, else 100 * psb / supply
    k_raw    = 100 / estimate if pwo <= 10 or (pwo <= 15 and rpr >= 200), else 1
    cap      = 2 if 0.8 * days < 3; 2.5 if < 15; 3 if < 30; else 3.5
    k        = min(k_raw, cap)

The week of a run date is ``[run_date - 7 days - 3 hours, run_date - 3 hours)``.
Every step is computed over a :class:`PeriodGrid` of weeks, so a backfill of
several weeks shares one pass over the ledgers.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.materialize import materialize
from shelfwatch.periods import PERIOD_INDEX, Period, PeriodGrid
from shelfwatch.plans.catalog import shelf_life_days
from shelfwatch.plans.psb import PsbGrid
from shelfwatch.sources.tables import Tables

# Sales gate: pwo at most 10, or at most 15 with rpr at least 200.
GATE_PWO = 10.0
GATE_PWO_HIGH_SALES = 15.0
GATE_RPR = 200.0
# Shelf-life caps: (upper bound on 0.8 x days, cap); beyond the last bound the cap is 3.5.
SHELF_LIFE_FACTOR = 0.8
CAP_TIERS = ((3.0, 2.0), (15.0, 2.5), (30.0, 3.0))
TOP_CAP = 3.5
# Supply rate assumed for a product without delivery lines.
DEFAULT_SUPPLY = 100.0
# Distance of the weekly period's end before the run date.
RUN_DATE_SHIFT = timedelta(hours=3)


def weekly_period(run_date: date | datetime | str) -> Period:
    """The week a run on ``run_date`` corrects: ``[run_date - 7 d - 3 h, run_date - 3 h)``."""
    return Period.week_before(run_date, RUN_DATE_SHIFT)


def weekly_grid(first_run_date: date | datetime | str, n_weeks: int) -> PeriodGrid:
    """The consecutive weeks of ``n_weeks`` weekly runs starting at ``first_run_date``."""
    first = weekly_period(first_run_date)
    return PeriodGrid(first.start, timedelta(days=7), n_weeks)


def _in_grid(grid: PeriodGrid, ts: str) -> tuple:
    return grid.index_of(F.col(ts)), grid.covers(F.col(ts))


def supply_rate_grid(t: Tables, grid: PeriodGrid) -> DataFrame:
    """pidx, product_id, delivered, ordered_total, supply from delivery lines in each period.

    Ordered per line is nominal x packages, or the original count when either
    is NULL. supply = 100 * delivered / ordered_total, NULL when ordered_total
    is 0 or NULL or nothing was delivered.
    """
    q, inside = _in_grid(grid, "delivered_at")
    ordered = F.when(
        F.col("purchase_nominal").isNull() | F.col("package_count").isNull(), F.col("count_original")
    ).otherwise(F.col("purchase_nominal") * F.col("package_count"))
    sums = (
        t.supply_lines.filter(inside)
        .select(q.cast("int").alias(PERIOD_INDEX), "product_id", "fact", ordered.alias("_ordered"))
        .groupBy(PERIOD_INDEX, "product_id")
        .agg(F.sum("fact").alias("delivered"), F.sum("_ordered").alias("ordered_total"))
    )
    supply = F.when(F.col("ordered_total") != 0, F.lit(100.0) * F.col("delivered") / F.col("ordered_total"))
    return sums.select(PERIOD_INDEX, "product_id", "delivered", "ordered_total", supply.alias("supply"))


def correction_inputs_grid(t: Tables, grid: PeriodGrid, psb: DataFrame | None = None) -> DataFrame:
    """pidx, product_id, supply, rpr, pwo, psb, days: one row per weekly feed row and storage rule.

    The feed rows are those whose week_start is a period start. A product with
    no storage rule keeps one row with NULL days; missing supply is 100; a
    product without PSB for the week gets NULL psb.
    """
    q, inside = _in_grid(grid, "week_start")
    weekly = (
        t.weekly_stats.filter(inside)
        .withColumn(PERIOD_INDEX, q.cast("int"))
        .filter(F.col("week_start") == grid.start_col())
        .select(PERIOD_INDEX, "product_id", "rpr", "pwo")
    )
    supply = supply_rate_grid(t, grid).select(PERIOD_INDEX, "product_id", "supply")
    psb = (psb if psb is not None else PsbGrid(t, grid).psb()).select(PERIOD_INDEX, "product_id", "psb")
    life = shelf_life_days(t).select("product_id", "days")
    return (
        weekly.join(supply, [PERIOD_INDEX, "product_id"], "left")
        .join(psb, [PERIOD_INDEX, "product_id"], "left")
        .join(life, "product_id", "left")
        .select(
            PERIOD_INDEX,
            "product_id",
            F.coalesce(F.col("supply"), F.lit(DEFAULT_SUPPLY)).alias("supply"),
            "rpr",
            "pwo",
            "psb",
            "days",
        )
    )


def with_estimate(df: DataFrame) -> DataFrame:
    """Add ``estimate``: PSB adjusted for under-delivery (100 when supply or psb is 0)."""
    est = F.when((F.col("supply") == 0) | (F.col("psb") == 0), F.lit(100.0)).otherwise(
        F.lit(100.0) * F.col("psb") / F.col("supply")
    )
    return df.withColumn("estimate", est)


def with_raw_correction(df: DataFrame) -> DataFrame:
    """Add ``k_raw``: 100 / estimate for products passing the sales gate, else 1 (no floor)."""
    gate = (F.col("pwo") <= GATE_PWO) | ((F.col("pwo") <= GATE_PWO_HIGH_SALES) & (F.col("rpr") >= GATE_RPR))
    return df.withColumn("k_raw", F.when(gate, F.lit(100.0) / F.col("estimate")).otherwise(F.lit(1.0)))


def shelf_life_cap(days: str = "days"):
    scaled = F.lit(SHELF_LIFE_FACTOR) * F.col(days)
    cap = F.lit(TOP_CAP)
    for bound, value in reversed(CAP_TIERS):
        cap = F.when(scaled < bound, F.lit(value)).otherwise(cap)
    return cap


def with_capped_correction(df: DataFrame) -> DataFrame:
    """Add ``k``: k_raw capped by the shelf-life tier (top cap for unknown shelf life)."""
    cap = shelf_life_cap()
    return df.withColumn("k", F.when(F.col("k_raw") > cap, cap).otherwise(F.col("k_raw")))


def purchase_correction_grid(t: Tables, grid: PeriodGrid, psb: DataFrame | None = None) -> DataFrame:
    """pidx, product_id, shelf_life_days, k for every week of ``grid`` (``psb``: its PSB, if already computed)."""
    steps = with_capped_correction(with_raw_correction(with_estimate(correction_inputs_grid(t, grid, psb))))
    return steps.select(PERIOD_INDEX, "product_id", F.col("days").alias("shelf_life_days"), "k")


def _single(df: DataFrame) -> DataFrame:
    return df.drop(PERIOD_INDEX)


def supply_rate(t: Tables, period: Period) -> DataFrame:
    return _single(supply_rate_grid(t, PeriodGrid.of(period)))


def correction_inputs(t: Tables, period: Period) -> DataFrame:
    return _single(correction_inputs_grid(t, PeriodGrid.of(period)))


def estimated_availability(t: Tables, period: Period) -> DataFrame:
    return with_estimate(correction_inputs(t, period)).select(
        "product_id", "supply", "psb", "pwo", "rpr", "days", "estimate"
    )


def raw_correction(t: Tables, period: Period) -> DataFrame:
    return with_raw_correction(with_estimate(correction_inputs(t, period))).select(
        "product_id", "days", "estimate", "k_raw"
    )


def purchase_correction(t: Tables, run_date: date | datetime | str) -> DataFrame:
    """product_id, shelf_life_days, k for the week before ``run_date``; one row per storage rule."""
    return _single(purchase_correction_grid(t, PeriodGrid.of(weekly_period(run_date))))


def correction_statements(df: DataFrame, table: str = "hub_products", column: str = "correction_coef") -> DataFrame:
    """product_id, k, request: one UPDATE statement per row, NULL when k is NULL.

    k is written in plain notation with six decimals, halves away from zero.
    """
    k_text = F.col("k").cast("decimal(38,6)").cast("string")
    request = F.when(
        F.col("k").isNotNull(),
        F.concat(
            F.lit(f"update {table} set {column} = "),
            k_text,
            F.lit(" where product_id = "),
            F.col("product_id").cast("string"),
            F.lit(";"),
        ),
    )
    return df.select("product_id", "k", request.alias("request"))


def correction_factors(corrections: DataFrame) -> DataFrame:
    """product_id, k_new: the smallest non-NULL k of each product (several storage rules may disagree)."""
    return corrections.filter(F.col("k").isNotNull()).groupBy("product_id").agg(F.min("k").alias("k_new"))


def apply_corrections(hub_products: DataFrame, corrections: DataFrame) -> DataFrame:
    """hub_products with correction_coef set to k_new on every record of a corrected product.

    Records of products without a factor keep their coefficient. No row is
    added or lost; applying the same factors again gives the same table.
    """
    factors = correction_factors(corrections)
    cols = [c for c in hub_products.columns]
    updated = hub_products.join(factors, "product_id", "left").withColumn(
        "correction_coef", F.coalesce(F.col("k_new"), F.col("correction_coef"))
    )
    return updated.select(*cols)


def correction_effect(t: Tables, weeks: PeriodGrid, tolerance: float = 1e-9) -> DataFrame:
    """How PSB moved in the week after purchases were raised, lowered or kept.

    One row per week but the last and direction: week_start, direction, n_products,
    mean_k, mean_psb, mean_psb_next and n_improved. A product's k is the smallest of its
    storage rules, so that it counts once; products without k or PSB are left out.
    """
    key = [PERIOD_INDEX, "product_id"]
    psb = materialize(PsbGrid(t, weeks).psb().select(*key, "psb"))
    factors = purchase_correction_grid(t, weeks, psb).groupBy(*key).agg(F.min("k").alias("k"))
    following = psb.select((F.col(PERIOD_INDEX) - 1).alias(PERIOD_INDEX), "product_id", F.col("psb").alias("psb_next"))
    direction = F.when(F.abs(F.col("k") - 1) <= tolerance, "kept").when(F.col("k") > 1, "raised").otherwise("lowered")
    return (
        factors.filter("k is not null").join(psb.filter("psb is not null"), key).join(following, key)
        .groupBy(weeks.start_col().alias("week_start"), direction.alias("direction"))
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.avg("k").alias("mean_k"),
            F.avg("psb").alias("mean_psb"),
            F.avg("psb_next").alias("mean_psb_next"),
            F.count_if(F.col("psb_next") - F.col("psb") > tolerance).alias("n_improved"),
        )
    )


def correction_changes(hub_products: DataFrame, corrections: DataFrame) -> DataFrame:
    """hub_record_id, product_id, old_coef, new_coef of records whose coefficient the update changes."""
    factors = correction_factors(corrections)
    old, new = F.col("correction_coef"), F.col("k_new")
    changed = new.isNotNull() & (old.isNull() | (F.abs(old - new) > F.lit(1e-9) * F.abs(new)))
    return (
        hub_products.join(factors, "product_id", "inner")
        .filter(changed)
        .select("hub_record_id", "product_id", old.alias("old_coef"), new.alias("new_coef"))
    )


SUPPLY_RATE_SQL = """
SELECT product_id, sum(fact) AS delivered, sum(ordered) AS ordered_total,
       CASE WHEN sum(ordered) <> 0 THEN 100.0 * sum(fact) / sum(ordered) END AS supply
FROM (SELECT product_id, fact,
             CASE WHEN purchase_nominal IS NULL OR package_count IS NULL THEN count_original
                  ELSE purchase_nominal * package_count END AS ordered
      FROM supply_lines
      WHERE delivered_at >= TIMESTAMP '{start}' AND delivered_at < TIMESTAMP '{end}')
GROUP BY product_id
"""

# The chain from the weekly feed to k, for the week [{start}, {end}); ``{psb_sql}`` is
# the PSB report SQL for the same week, without its ORDER BY.
CORRECTION_CHAIN_SQL = """
WITH
psb AS ({psb_sql}),
supply AS (""" + SUPPLY_RATE_SQL + """),
life AS (
  SELECT product_id,
         CASE WHEN r.unit_id = 8 THEN 365 * r.shelf_life
              WHEN r.unit_id = 9 THEN (365.0 / 12.0) * r.shelf_life
              WHEN r.unit_id IN (10, 12) THEN r.shelf_life
              WHEN r.unit_id = 11 THEN r.shelf_life / 24.0
              ELSE 9999 END AS days
  FROM (SELECT product_id, unnest(storage_rules) AS r FROM products)),
inputs AS (
  SELECT w.product_id, coalesce(s.supply, 100.0) AS supply, w.rpr, w.pwo, p.psb, l.days
  FROM weekly_stats w
  LEFT JOIN supply s ON s.product_id = w.product_id
  LEFT JOIN psb p ON p.product_id = w.product_id
  LEFT JOIN life l ON l.product_id = w.product_id
  WHERE w.week_start = TIMESTAMP '{start}'),
est AS (
  SELECT *, CASE WHEN supply = 0 OR psb = 0 THEN 100.0 ELSE 100.0 * psb / supply END AS estimate FROM inputs),
raw AS (
  SELECT *, CASE WHEN pwo <= 10 OR (pwo <= 15 AND rpr >= 200) THEN 100.0 / estimate ELSE 1.0 END AS k_raw FROM est),
capped AS (
  SELECT *, CASE WHEN k_raw > cap THEN cap ELSE k_raw END AS k
  FROM (SELECT *, CASE WHEN 0.8 * days < 3 THEN 2.0 WHEN 0.8 * days < 15 THEN 2.5
                       WHEN 0.8 * days < 30 THEN 3.0 ELSE 3.5 END AS cap FROM raw))
"""
CORRECTION_INPUTS_SQL = CORRECTION_CHAIN_SQL + "SELECT * FROM inputs"
ESTIMATED_AVAILABILITY_SQL = CORRECTION_CHAIN_SQL + "SELECT product_id, supply, psb, pwo, rpr, days, estimate FROM est"
RAW_CORRECTION_SQL = CORRECTION_CHAIN_SQL + "SELECT product_id, days, estimate, k_raw FROM raw"
PURCHASE_CORRECTION_SQL = CORRECTION_CHAIN_SQL + "SELECT product_id, days AS shelf_life_days, k FROM capped"
PURCHASE_CORRECTION_RUN_SQL = CORRECTION_CHAIN_SQL + """
SELECT product_id, k,
       CASE WHEN k IS NOT NULL THEN 'update hub_products set correction_coef = ' || CAST(CAST(k AS DECIMAL(38,6)) AS VARCHAR)
            || ' where product_id = ' || CAST(product_id AS VARCHAR) || ';' END AS request
FROM capped"""
HUB_COEFFICIENT_UPDATE_SQL = CORRECTION_CHAIN_SQL + """
SELECT h.hub_record_id, h.product_id, h.dimension_type, h.unit_id, h.weight, h.is_actual,
       coalesce(f.k_new, h.correction_coef) AS correction_coef
FROM hub_products h
LEFT JOIN (SELECT product_id, min(k) AS k_new FROM capped WHERE k IS NOT NULL GROUP BY product_id) f
  ON f.product_id = h.product_id"""
CORRECTION_CHANGES_SQL = CORRECTION_CHAIN_SQL + """
SELECT h.hub_record_id, h.product_id, h.correction_coef AS old_coef, f.k_new AS new_coef
FROM hub_products h
JOIN (SELECT product_id, min(k) AS k_new FROM capped WHERE k IS NOT NULL GROUP BY product_id) f
  ON f.product_id = h.product_id
WHERE h.correction_coef IS NULL OR abs(h.correction_coef - f.k_new) > 1e-9 * abs(f.k_new)"""

# ``{correction}`` and ``{psb}``: purchase_correction and psb_report of every week, with week_start.
CORRECTION_EFFECT_SQL = """
WITH f AS (SELECT week_start, product_id, min(k) AS k FROM ({correction}) WHERE k IS NOT NULL GROUP BY ALL),
p AS (SELECT * FROM ({psb})),
m AS (SELECT f.week_start, f.k, p.psb, n.psb AS psb_next,
             CASE WHEN abs(f.k - 1) <= 1e-9 THEN 'kept' WHEN f.k > 1 THEN 'raised' ELSE 'lowered' END AS direction
      FROM f JOIN p USING (week_start, product_id)
      JOIN p n ON n.product_id = f.product_id AND n.week_start = f.week_start + INTERVAL 7 DAY)
SELECT week_start, direction, count(*) AS n_products, avg(k) AS mean_k, avg(psb) AS mean_psb, avg(psb_next) AS mean_psb_next,
       count(*) FILTER (WHERE psb_next - psb > 1e-9) AS n_improved
FROM m GROUP BY ALL"""
