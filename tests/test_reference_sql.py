"""Each query against its reference SQL run by DuckDB over the same Parquet tables.

Runs on ``$TEST_DATA_DIR/sf0.01``. Results are compared as multisets; doubles
to a relative 1e-9.
"""

import math
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfwatch import runs
from shelfwatch.plans import catalog, correction, ledgers, psb, pv, reports
from shelfwatch.sources.schemas import TABLE_NAMES
from shelfwatch.sources.tables import LOAD_TABLES_SQL

W = runs.period_sql
WEEKS, DAYS = runs.HISTORY_WEEKS, runs.HISTORY_DAYS
BACKFILL = correction.weekly_grid(runs.FIRST_RUN_DATE, 8)

CASES = [
    (runs.load_tables_counts, LOAD_TABLES_SQL),
    (runs.eligible_assortment, catalog.ELIGIBLE_ASSORTMENT_SQL),
    (runs.active_store_count, catalog.ACTIVE_STORE_COUNT_SQL),
    (runs.store_unit_threshold, catalog.STORE_UNIT_THRESHOLD_SQL),
    (runs.hub_unit_threshold, catalog.HUB_UNIT_THRESHOLD_SQL),
    (runs.shelf_life_days, catalog.SHELF_LIFE_DAYS_SQL),
    (runs.valid_sale_periods, catalog.VALID_SALE_PERIODS_SQL),
    (runs.duplicate_listings, catalog.DUPLICATE_LISTINGS_SQL),
    (runs.hub_record_conflicts, catalog.HUB_RECORD_CONFLICTS_SQL),
    (runs.store_stock_spans, W(psb.STORE_STOCK_SPANS_SQL)),
    (runs.hub_stock_spans, W(psb.HUB_STOCK_SPANS_SQL)),
    (runs.store_stockouts, W(psb.STORE_STOCKOUTS_SQL)),
    (runs.hub_stockouts, W(psb.HUB_STOCKOUTS_SQL)),
    (runs.store_stock_as_of, W(psb.STORE_STOCK_AS_OF_SQL)),
    (runs.hub_stock_as_of, W(psb.HUB_STOCK_AS_OF_SQL)),
    (runs.closing_stock, W(psb.CLOSING_STOCK_SQL)),
    (runs.filled_stockouts, W(psb.FILLED_STOCKOUTS_SQL)),
    (runs.clipped_stockouts, W(psb.CLIPPED_STOCKOUTS_SQL)),
    (runs.reversed_stockout_spans, W(psb.REVERSED_STOCKOUT_SPANS_SQL)),
    (runs.joint_stockout_spans, W(psb.JOINT_STOCKOUT_SPANS_SQL)),
    (runs.joint_stockout_time, W(psb.JOINT_STOCKOUT_TIME_SQL)),
    (runs.store_psb_share, W(psb.STORE_PSB_SHARE_SQL)),
    (runs.store_psb, W(psb.STORE_PSB_SQL)),
    (runs.psb_report, W(psb.PSB_REPORT_SQL)),
    (runs.hub_stockout_time, W(psb.HUB_STOCKOUT_TIME_SQL)),
    (runs.store_lost_time, W(psb.STORE_LOST_TIME_SQL)),
    (runs.top_stockout_products, W(psb.TOP_STOCKOUT_PRODUCTS_SQL)),
    (runs.daily_closing_levels, W(psb.DAILY_CLOSING_LEVELS_SQL)),
    (runs.stockout_episodes, W(psb.STOCKOUT_EPISODES_SQL)),
    (runs.stockout_attribution, W(psb.STOCKOUT_ATTRIBUTION_SQL)),
    *((getattr(runs, name), sql) for name, sql in runs.followup_sql().items()),
    (runs.clip_sale_periods, W(pv.CLIP_SALE_PERIODS_SQL)),
    (runs.on_sale_time, W(pv.ON_SALE_TIME_SQL)),
    (runs.store_availability, W(pv.STORE_AVAILABILITY_SQL)),
    (runs.product_availability, W(pv.PRODUCT_AVAILABILITY_SQL)),
    (runs.store_sample_share, W(pv.STORE_SAMPLE_SHARE_SQL)),
    (runs.product_ab_share, W(pv.PRODUCT_AB_SHARE_SQL)),
    (runs.pv_report, W(pv.PV_REPORT_SQL)),
    (runs.samples_on_sale, W(pv.SAMPLES_ON_SALE_SQL)),
    (runs.sale_period_coalescing, W(pv.SALE_PERIOD_COALESCING_SQL)),
    (runs.supply_rate, W(correction.SUPPLY_RATE_SQL)),
    (runs.correction_inputs, W(correction.CORRECTION_INPUTS_SQL)),
    (runs.estimated_availability, W(correction.ESTIMATED_AVAILABILITY_SQL)),
    (runs.raw_correction, W(correction.RAW_CORRECTION_SQL)),
    (runs.purchase_correction, W(correction.PURCHASE_CORRECTION_SQL)),
    (runs.purchase_correction_run, W(correction.PURCHASE_CORRECTION_RUN_SQL)),
    (runs.hub_coefficient_update, W(correction.HUB_COEFFICIENT_UPDATE_SQL)),
    (runs.correction_changes, W(correction.CORRECTION_CHANGES_SQL)),
    (runs.store_ledger_clean, ledgers.STORE_LEDGER_CLEAN_SQL),
    (runs.hub_ledger_clean, ledgers.HUB_LEDGER_CLEAN_SQL),
    (runs.sample_stock_levels, ledgers.SAMPLE_STOCK_LEVELS_SQL),
    (runs.duplicate_samples, reports.DUPLICATE_SAMPLES_SQL),
    (runs.sale_period_overlaps, reports.SALE_PERIOD_OVERLAPS_SQL),
    (runs.weekly_feed_gaps, W(reports.WEEKLY_FEED_GAPS_SQL)),
    (runs.availability_scorecard, W(reports.AVAILABILITY_SCORECARD_SQL)),
    (runs.psb_weekly_series, runs.series_sql(psb.PSB_REPORT_SQL, WEEKS, "week_start", "product_id, psb")),
    (runs.pv_weekly_series, runs.series_sql(pv.PV_REPORT_SQL, WEEKS, "week_start", "product_id, pv_ab, pv")),
    (
        runs.weekly_supply_rate,
        runs.series_sql(correction.SUPPLY_RATE_SQL, WEEKS, "week_start", "product_id, delivered, ordered_total, supply"),
    ),
    (
        runs.weekly_correction_backfill,
        runs.series_sql(correction.PURCHASE_CORRECTION_SQL, BACKFILL, "week_start", "product_id, shelf_life_days, k"),
    ),
]


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(sf_dir):
    c = duckdb.connect()
    for name in TABLE_NAMES:
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return c


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, con, sql):
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_sort_key)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=_sort_key)
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, bad[:3]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, con, run, sql):
    assert_same(run(spark, sf_dir), con, sql)


def test_psb_daily_series_on_sample(spark, data_dir):
    c = duckdb.connect()
    small = f"{data_dir}/sf0.001"
    for name in TABLE_NAMES:
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small}/{name}.parquet')")
    sql = runs.series_sql(psb.PSB_REPORT_SQL, DAYS, "day", "product_id, psb", as_date=True)
    assert_same(runs.psb_daily_series(spark, small), c, sql)


def test_sketches_are_within_promised_error(spark, sf_dir):
    exact = {
        r["day"]: r["n"]
        for r in runs._t(spark, sf_dir)
        .status_samples.filter(F.col("ab").eqNullSafe(True))
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.countDistinct("item_id").alias("n"))
        .collect()
    }
    approx = {r["day"]: r["n_items"] for r in runs.approx_daily_flagged_items(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    values = sorted(r["psb"] for r in runs.psb_report(spark, sf_dir).collect())
    (q,) = runs.approx_psb_quantiles(spark, sf_dir).collect()
    n = len(values)
    assert q["n_products"] == n
    for name, frac in (("q10", 0.1), ("q50", 0.5), ("q90", 0.9)):
        ranks = [i + 1 for i, v in enumerate(values) if v == q[name]]
        assert ranks and min(abs(r - frac * n) for r in ranks) <= max(1, 0.01 * n)
