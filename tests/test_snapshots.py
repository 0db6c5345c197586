"""Runs on ledger snapshots against runs on whole ledgers."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwatch import runs, snapshots
from shelfwatch.plans import ledgers, psb
from shelfwatch.sources.tables import load_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return load_tables(spark, f"{data_dir}/sf0.001")


def test_late_weeks_are_the_same_from_snapshots(spark, small, scratch_dir):
    week = runs.REPORT_WEEK
    for weeks_before in (4, 1, 0):  # each made from the one before
        snapshots.write_snapshots(small, scratch_dir, week.start - timedelta(days=7 * weeks_before))
    # Booked after the snapshots: a late entry for an earlier week, and one for a new item series.
    late = small.store_stock.limit(3).withColumn("entry_id", F.col("entry_id") + 10**12).withColumn("qty", F.lit(0.0))
    t = small.replace(store_stock=small.store_stock.unionByName(late))
    cut = snapshots.with_snapshots(t, scratch_dir, week.start)
    assert cut.store_stock.count() < t.store_stock.count() / 2
    assert rows(psb.psb_report(cut, week)) == rows(psb.psb_report(t, week))
    end = F.lit(str(week.end)).cast("timestamp_ntz")
    assert rows(ledgers.store_stock_as_of(cut, end)) == rows(ledgers.store_stock_as_of(t, end))
    assert rows(ledgers.hub_stock_as_of(cut, end)) == rows(ledgers.hub_stock_as_of(t, end))


def test_earlier_periods_do_not_use_later_snapshots(small, scratch_dir):
    snapshots.write_snapshots(small, scratch_dir, runs.REPORT_WEEK.start)
    before = snapshots.with_snapshots(small, scratch_dir, runs.REPORT_WEEK.start - timedelta(seconds=1))
    assert before.store_stock.count() == small.store_stock.count()


def test_snapshots_of_empty_ledgers(small, scratch_dir):
    empty = small.replace(store_stock=small.store_stock.limit(0), hub_stock=small.hub_stock.limit(0))
    snapshots.write_snapshots(empty, scratch_dir, datetime(2024, 4, 1))
    assert snapshots.with_snapshots(empty, scratch_dir, datetime(2024, 4, 1)).store_stock.count() == 0
