"""Dimension-level plans: eligibility, store count, unit thresholds, shelf life.

These read the small, slowly changing tables (products, stores, items, offers,
hub records). Joins are left to the planner: with adaptive execution on, the
runtime size of each side decides between a broadcast and a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.sources.tables import Tables

# Dimension types: 1 sold by weight, 2 and 3 by the piece.
BY_WEIGHT = 1
BY_PIECE = (2, 3)
# Weight units: 1 kilogram, 2 gram.
KILOGRAM = 1
GRAM = 2

# Shelf-life unit codes and their length in days: 8 year, 9 month, 10 and 12 day, 11 hour.
SHELF_LIFE_UNIT_DAYS = {8: 365.0, 9: 365.0 / 12.0, 10: 1.0, 11: 1.0 / 24.0, 12: 1.0}
# Days assigned to a rule whose unit code is unknown.
UNKNOWN_SHELF_LIFE_DAYS = 9999.0


def is_true(c: Column) -> Column:
    """SQL ``IS TRUE``: NULL counts as not true."""
    return c.eqNullSafe(F.lit(True))


def is_not_true(c: Column) -> Column:
    """SQL ``IS NOT TRUE``: NULL qualifies."""
    return ~c.eqNullSafe(F.lit(True))


def unit_threshold(dimension_type: Column, unit_id: Column, weight: Column) -> Column:
    """Stock needed to sell one unit: weight in kg when sold by weight, else 1.

    Grams are divided by 1000 (true division); any other or missing code, and a
    missing weight, give 1.
    """
    raw = (
        F.when(dimension_type.isin(*BY_PIECE), F.lit(1.0))
        .when((dimension_type == BY_WEIGHT) & (unit_id == GRAM), weight.cast("double") / F.lit(1000.0))
        .when((dimension_type == BY_WEIGHT) & (unit_id == KILOGRAM), weight.cast("double"))
    )
    return F.coalesce(raw, F.lit(1.0))


def live_products(t: Tables) -> DataFrame:
    """Products neither deleted nor internal (NULL ``deleted`` qualifies)."""
    return t.products.filter(is_not_true(F.col("deleted")) & F.col("internal_type_id").isNull())


def active_stores(t: Tables) -> DataFrame:
    return t.stores.filter(is_true(F.col("is_active"))).select("store_id")


def eligible_assortment(t: Tables) -> DataFrame:
    """(product, store) pairs the availability metrics are computed for.

    Live products with an active, not sold-off listing in an active store and
    at least one active provider offer to the hub. The listing's own provider is
    not checked. Output: product_id, name, store_id; one row per pair.
    """
    listings = t.product_items.filter(is_true(F.col("is_active")) & is_not_true(F.col("is_sellout"))).select(
        "product_id", "store_id"
    )
    offered = t.provider_products.filter(is_true(F.col("is_active"))).select("product_id")
    pairs = (
        listings.join(active_stores(t), "store_id", "left_semi")
        .join(offered, "product_id", "left_semi")
        .distinct()
    )
    return pairs.join(live_products(t).select("product_id", "name"), "product_id", "inner").select(
        "product_id", "name", "store_id"
    )


def active_store_count(t: Tables) -> DataFrame:
    """One row, ``n_stores``: stores with ``is_active`` true (the denominator N)."""
    return t.stores.agg(F.count_if(is_true(F.col("is_active"))).cast("bigint").alias("n_stores"))


def store_unit_threshold(t: Tables) -> DataFrame:
    """Per (product, store) of an active store: the minimum one-unit threshold over its items.

    Items with a NULL unit or dimension code are skipped. Pairs without a row use 1.
    """
    items = t.product_items.filter(F.col("unit_id").isNotNull() & F.col("dimension_type").isNotNull())
    return (
        items.join(active_stores(t), "store_id", "left_semi")
        .groupBy("product_id", "store_id")
        .agg(F.min(unit_threshold(F.col("dimension_type"), F.col("unit_id"), F.col("weight"))).alias("threshold"))
    )


def hub_unit_threshold(t: Tables) -> DataFrame:
    """Per product: the minimum one-unit threshold over its current hub records."""
    return (
        t.hub_products.filter(is_true(F.col("is_actual")))
        .groupBy("product_id")
        .agg(F.min(unit_threshold(F.col("dimension_type"), F.col("unit_id"), F.col("weight"))).alias("threshold"))
    )


def shelf_life_days(t: Tables) -> DataFrame:
    """One row per storage rule of a product, its shelf life converted to days."""
    rules = t.products.select("product_id", F.posexplode("storage_rules").alias("rule_index", "rule"))
    unit = F.col("rule.unit_id")
    life = F.col("rule.shelf_life")
    days = F.lit(UNKNOWN_SHELF_LIFE_DAYS)
    for code, factor in reversed(list(SHELF_LIFE_UNIT_DAYS.items())):
        days = F.when(unit == code, F.lit(factor) * life).otherwise(days)
    return rules.select(
        "product_id",
        F.col("rule_index").cast("int").alias("rule_index"),
        unit.alias("unit_id"),
        life.alias("shelf_life"),
        days.cast("double").alias("days"),
    )


def valid_sale_periods(t: Tables) -> DataFrame:
    """Sale periods that count toward on-sale time.

    The item must be active and not sold off, in an active store, bought from an
    active provider, and list a live product. Offers to the hub are not checked.
    Copies, overlaps and reversed periods are all kept; a NULL end stays open.
    """
    items = (
        t.product_items.filter(is_true(F.col("is_active")) & is_not_true(F.col("is_sellout")))
        .join(active_stores(t), "store_id", "left_semi")
        .join(t.providers.filter(is_true(F.col("is_active"))).select("provider_id"), "provider_id", "left_semi")
        .join(live_products(t).select("product_id"), "product_id", "left_semi")
        .select("item_id", "product_id", "store_id")
    )
    return t.sale_periods.join(items, "item_id", "inner").select(
        "period_id", "product_id", "store_id", "start_ts", "end_ts"
    )


def duplicate_listings(t: Tables) -> DataFrame:
    """(product, store) pairs listed by several items, and whether their sale units disagree."""
    per_item = F.when(
        F.col("unit_id").isNotNull() & F.col("dimension_type").isNotNull(),
        unit_threshold(F.col("dimension_type"), F.col("unit_id"), F.col("weight")),
    )
    return (
        t.product_items.groupBy("product_id", "store_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.min(per_item).alias("min_threshold"),
            F.max(per_item).alias("max_threshold"),
        )
        .filter(F.col("n_items") >= 2)
        .select(
            "product_id",
            "store_id",
            "n_items",
            F.coalesce(F.col("min_threshold") != F.col("max_threshold"), F.lit(False)).alias("thresholds_differ"),
            "min_threshold",
            "max_threshold",
        )
    )


def hub_record_conflicts(t: Tables) -> DataFrame:
    """Products whose hub records do not give exactly one current record."""
    counts = t.hub_products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(is_true(F.col("is_actual"))).alias("n_actual")
    )
    return (
        t.products.select("product_id")
        .join(counts, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
            F.coalesce("n_actual", F.lit(0)).cast("bigint").alias("n_actual"),
        )
        .filter(F.col("n_actual") != 1)
    )


ELIGIBLE_ASSORTMENT_SQL = """
SELECT DISTINCT p.product_id, p.name, i.store_id
FROM products p
JOIN product_items i ON i.product_id = p.product_id
JOIN stores s ON s.store_id = i.store_id
WHERE p.deleted IS NOT TRUE AND p.internal_type_id IS NULL
  AND i.is_active IS TRUE AND i.is_sellout IS NOT TRUE AND s.is_active IS TRUE
  AND EXISTS (SELECT 1 FROM provider_products o WHERE o.product_id = p.product_id AND o.is_active IS TRUE)
"""

ACTIVE_STORE_COUNT_SQL = "SELECT count(*) FILTER (WHERE is_active IS TRUE) AS n_stores FROM stores"

UNIT_THRESHOLD_SQL_EXPR = """coalesce(CASE WHEN dimension_type IN (2, 3) THEN 1.0
     WHEN dimension_type = 1 AND unit_id = 2 THEN weight / 1000.0
     WHEN dimension_type = 1 AND unit_id = 1 THEN weight END, 1.0)"""

STORE_UNIT_THRESHOLD_SQL = f"""
SELECT product_id, store_id, min({UNIT_THRESHOLD_SQL_EXPR}) AS threshold
FROM product_items
WHERE unit_id IS NOT NULL AND dimension_type IS NOT NULL
  AND store_id IN (SELECT store_id FROM stores WHERE is_active IS TRUE)
GROUP BY product_id, store_id
"""

HUB_UNIT_THRESHOLD_SQL = f"""
SELECT product_id, min({UNIT_THRESHOLD_SQL_EXPR}) AS threshold
FROM hub_products WHERE is_actual IS TRUE GROUP BY product_id
"""

SHELF_LIFE_DAYS_SQL = """
SELECT product_id, CAST(rule_index AS INTEGER) AS rule_index, r.unit_id, r.shelf_life,
       CASE WHEN r.unit_id = 8 THEN 365 * r.shelf_life
            WHEN r.unit_id = 9 THEN (365.0 / 12.0) * r.shelf_life
            WHEN r.unit_id IN (10, 12) THEN r.shelf_life
            WHEN r.unit_id = 11 THEN r.shelf_life / 24.0
            ELSE 9999 END AS days
FROM (SELECT product_id, generate_subscripts(storage_rules, 1) - 1 AS rule_index,
             unnest(storage_rules) AS r FROM products)
"""

VALID_SALE_PERIODS_SQL = """
SELECT sp.period_id, i.product_id, i.store_id, sp.start_ts, sp.end_ts
FROM sale_periods sp
JOIN product_items i ON i.item_id = sp.item_id
JOIN stores s ON s.store_id = i.store_id
JOIN providers v ON v.provider_id = i.provider_id
JOIN products p ON p.product_id = i.product_id
WHERE i.is_active IS TRUE AND i.is_sellout IS NOT TRUE AND s.is_active IS TRUE AND v.is_active IS TRUE
  AND p.deleted IS NOT TRUE AND p.internal_type_id IS NULL
"""

DUPLICATE_LISTINGS_SQL = f"""
SELECT product_id, store_id, count(*) AS n_items,
       coalesce(min(t) <> max(t), false) AS thresholds_differ,
       min(t) AS min_threshold, max(t) AS max_threshold
FROM (SELECT product_id, store_id,
             CASE WHEN unit_id IS NOT NULL AND dimension_type IS NOT NULL THEN {UNIT_THRESHOLD_SQL_EXPR} END AS t
      FROM product_items)
GROUP BY product_id, store_id HAVING count(*) >= 2
"""

HUB_RECORD_CONFLICTS_SQL = """
SELECT p.product_id, count(h.product_id) AS n_records,
       count(*) FILTER (WHERE h.is_actual IS TRUE) AS n_actual
FROM products p LEFT JOIN hub_products h ON h.product_id = p.product_id
GROUP BY p.product_id
HAVING count(*) FILTER (WHERE h.is_actual IS TRUE) <> 1
"""
