"""Ledger cuts, job leftovers, output tags and streams over folders of part files."""

import os
import random
from datetime import timedelta

from pyspark.sql import functions as F

from builders import at, base_rows, tables
from shelfwatch import jobs
from shelfwatch.operators.materialize import shared_folder
from shelfwatch.periods import Period, PeriodGrid
from shelfwatch.plans import ledgers, psb, reports
from shelfwatch.plans.ledgers import STORE_KEYS
from shelfwatch.plans.psb import PsbGrid


def late_ledger(n=400, seed=3):
    """Entries of one item whose times mostly follow their ids, with late rows and NULL levels; made up for the test."""
    draw = random.Random(seed)
    hours = [i / 4 - (draw.random() < 0.2) * draw.random() * 30 for i in range(n)]
    return [dict(entry_id=i, item_id=11, ts=at(h), qty=draw.choice([0.0, 0.5, 3.0, None])) for i, h in enumerate(hours)]


def test_cut_ledger_gives_the_same_spans_and_closing_levels(spark):
    t = tables(spark, **base_rows(), store_stock=late_ledger())
    for start, end in ((60, 80), (-50, -40), (99, 200), (300, 310)):
        grid = PeriodGrid.of(Period(at(start), at(end)))
        since = grid.start_col(F.lit(0))
        cut = ledgers.store_entries_blocked(t, since)
        assert cut.count() < 400 or start < 0
        rows = lambda df: sorted(map(tuple, df.collect()), key=str)
        spans = [
            ledgers.stockouts_over_grid(ledgers.store_entries_with_next(t, blocked), STORE_KEYS, grid)
            for blocked in (cut, None)
        ]
        assert rows(spans[0]) == rows(spans[1])
        closing = [ledgers.store_closing_over_grid(t, grid, blocked) for blocked in (cut, ledgers.store_entries(t))]
        assert rows(closing[0].select(*STORE_KEYS, "ts", "qty")) == rows(closing[1].select(*STORE_KEYS, "ts", "qty"))
        assert PsbGrid(t, grid).store_stockouts().count() == len(rows(spans[1]))


def test_coalescing_needs_no_hub_offer(spark):
    rows = base_rows() | {"provider_products": []}
    periods = [dict(period_id=i, item_id=11, start_ts=at(i), end_ts=at(i + 1)) for i in range(3)]
    found = reports.sale_period_coalescing(tables(spark, **rows, sale_periods=periods)).collect()
    assert [(r.start_ts, r.end_ts, r.n_periods) for r in found] == [(at(0), at(3), 3)]


def test_finished_job_leaves_only_its_outputs(spark, scratch_dir):
    folder = f"{shared_folder(spark)}/shelfwatch-intermediate"
    before = jobs.list_subdirs(spark, folder)
    t = tables(spark, **base_rows(), store_stock=late_ledger(50))
    jobs.psb_report_job(t, Period(at(0), at(5)), scratch_dir)
    assert jobs.list_subdirs(spark, folder) == before


def test_output_tag_follows_the_files(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/a")
    tags = [jobs.input_tag(spark, scratch_dir, content=content) for content in (True, False)]
    assert jobs.input_tag(spark, scratch_dir) == tags[0]
    spark.range(9).write.mode("append").parquet(f"{scratch_dir}/a")
    assert jobs.input_tag(spark, scratch_dir) != tags[0]
    assert jobs.input_tag(spark, scratch_dir, content=False) == tags[1]


def test_a_level_that_lasts_is_one_row_for_all_periods(spark):
    t = tables(spark, **base_rows(), store_stock=[dict(entry_id=1, item_id=11, ts=at(1), qty=0.0)])
    days = PeriodGrid(at(0), timedelta(days=1), 56)
    ranges = PsbGrid(t, days).store_closing_ranges().collect()
    assert [(r["first"], r["until"], r["qty"]) for r in ranges] == [(0, 55, 0.0)]


def test_psb_orders_the_ledgers_of_eligible_pairs_only(spark):
    listing = dict(product_id=1, provider_id=100, is_sellout=False)
    items = [dict(item_id=11, store_id=1, is_active=True, **listing), dict(item_id=12, store_id=2, is_active=False, **listing)]
    entries = [dict(entry_id=i, item_id=i, ts=at(1), qty=0.0) for i in (11, 12)]
    t, day = tables(spark, **base_rows(store_items=items), store_stock=entries), Period(at(0), at(24))
    assert [r.store_id for r in PsbGrid(t, day).store_blocked().collect()] == [1]
    assert sorted(r.store_id for r in psb.store_stockouts(t, day).collect()) == [1, 2]
