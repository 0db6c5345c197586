"""Persisting jobs: strict schemas, written outputs, versions and a resumable backfill."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwatch import jobs, runs
from shelfwatch.plans import correction
from shelfwatch.sources.tables import SchemaMismatch, load_tables, read_table


def test_load_tables_rejects_schema_drift(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001"
    counts = {r["table_name"]: r["row_count"] for r in runs.load_tables_counts(spark, src).collect()}
    assert len(counts) == 12 and all(v >= 0 for v in counts.values())
    stores = spark.read.parquet(f"{src}/stores.parquet")
    stores.withColumn("extra", F.lit(1)).write.parquet(f"{scratch_dir}/extra")
    stores.withColumn("store_id", F.col("store_id").cast("int")).write.parquet(f"{scratch_dir}/typed")
    stores.drop("name").write.parquet(f"{scratch_dir}/missing")
    for case in ("extra", "typed", "missing"):
        with pytest.raises(SchemaMismatch):
            read_table(spark, f"{scratch_dir}/{case}", "stores")


def test_ledger_clean_writes_clean_and_quarantine(spark, data_dir, scratch_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    clean = jobs.store_ledger_clean_job(t, scratch_dir)
    quarantine = spark.read.parquet(f"{scratch_dir}/store_ledger_quarantine")
    distinct_known = t.store_stock.join(t.product_items.select("item_id"), "item_id", "left_semi").select("entry_id").distinct()
    assert clean.count() == distinct_known.count()
    assert clean.select("entry_id").distinct().count() == clean.count()
    assert quarantine.join(t.product_items.select("item_id"), "item_id", "left_semi").count() == 0


def test_statements_text_file(spark, data_dir, scratch_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    table = jobs.purchase_correction_job(t, runs.RUN_DATE, scratch_dir)
    folder = [d for d in jobs.list_subdirs(spark, f"{scratch_dir}/purchase_correction")][0]
    lines = spark.read.text(f"{scratch_dir}/purchase_correction/{folder}/statements").collect()
    assert len(lines) == table.filter(F.col("request").isNotNull()).count()
    assert all(r["value"].startswith("update hub_products set correction_coef = ") for r in lines)


def test_hub_update_writes_versions(spark, data_dir, scratch_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    first = jobs.hub_coefficient_update_job(t, runs.RUN_DATE, scratch_dir)
    second = jobs.hub_coefficient_update_job(t, runs.RUN_DATE, scratch_dir)
    assert jobs.list_subdirs(spark, f"{scratch_dir}/hub_products") == ["version=1", "version=2"]
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert first.count() == t.hub_products.count()


def test_backfill_resumes_after_a_stop(spark, data_dir, scratch_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    whole = jobs.weekly_correction_backfill_job(t, runs.FIRST_RUN_DATE, 8, f"{scratch_dir}/whole")
    expected = sorted(map(tuple, whole.collect()), key=str)

    out = f"{scratch_dir}/resumed"
    jobs.weekly_correction_backfill_job(t, runs.FIRST_RUN_DATE, 3, out)  # stopped after three weeks
    weeks = correction.weekly_grid(runs.FIRST_RUN_DATE, 8).periods()
    partial = f"{out}/week_start={weeks[1].start:%Y%m%dT%H%M%S}"
    os.remove(f"{partial}/_SUCCESS")  # the second week was cut short while writing
    done_before = os.path.getmtime(f"{out}/week_start={weeks[0].start:%Y%m%dT%H%M%S}/_SUCCESS")

    resumed = jobs.weekly_correction_backfill_job(t, runs.FIRST_RUN_DATE, 8, out)
    assert sorted(map(tuple, resumed.collect()), key=str) == expected
    assert os.path.getmtime(f"{out}/week_start={weeks[0].start:%Y%m%dT%H%M%S}/_SUCCESS") == done_before
    assert os.path.exists(f"{partial}/_SUCCESS")
    assert not jobs.list_subdirs(spark, f"{out}/_staging")


def test_larger_tables_get_more_shuffle_partitions(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/rows.parquet"
    spark.range(5000).write.parquet(path)
    before = spark.conf.get(jobs.INITIAL_PARTITIONS, None)
    try:
        spark.conf.unset(jobs.INITIAL_PARTITIONS)
        jobs.spread_shuffles(spark, [path])
        assert spark.conf.get(jobs.INITIAL_PARTITIONS, None) is None
        monkeypatch.setattr(jobs, "PARTITION_BYTES", 1000)
        jobs.spread_shuffles(spark, [path])
        raised = int(spark.conf.get(jobs.INITIAL_PARTITIONS))
        assert raised > 4
        monkeypatch.setattr(jobs, "PARTITION_BYTES", 2000)
        jobs.spread_shuffles(spark, [path])
        assert int(spark.conf.get(jobs.INITIAL_PARTITIONS)) == raised
    finally:
        spark.conf.unset(jobs.INITIAL_PARTITIONS)
        if before is not None:
            spark.conf.set(jobs.INITIAL_PARTITIONS, before)


def test_tasks_get_small_shares(spark, scratch_dir):
    """Shares and file splits shrink to a task's measure, smaller ones stay, and files count as large as their rows."""
    path = f"{scratch_dir}/rows.parquet"
    spark.range(10).write.parquet(path)
    share, skewed, split = jobs.TASK_BYTES
    growth = "spark.sql.sources.fileCompressionFactor"
    before = {name: spark.conf.get(name, None) for name in (share, skewed, split, growth)}
    try:
        spark.conf.set(share, "64MB")
        spark.conf.unset(skewed)
        spark.conf.set(split, "1m")
        spark.conf.unset(growth)
        jobs.spread_shuffles(spark, [path])
        assert [int(spark.conf.get(name)) for name in (share, skewed)] == [jobs.TASK_BYTES[name] for name in (share, skewed)]
        assert spark.conf.get(split) == "1m"
        assert float(spark.conf.get(growth)) == jobs.FILE_GROWTH
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
