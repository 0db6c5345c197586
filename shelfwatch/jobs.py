"""Batch jobs: run a plan and persist its result.

Outputs go under a folder the caller passes. :func:`output_root` gives the
default location, the same in every session with the same
``spark.checkpoint.dir``. Paths go through Hadoop's FileSystem API, so they may
live on HDFS, object stores or a local disk alike. A finished job leaves only
its outputs.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.materialize import intermediates, shared_folder
from shelfwatch.periods import PERIOD_INDEX, Period, PeriodGrid
from shelfwatch.plans import correction, ledgers, psb, pv
from shelfwatch.sources.tables import Tables

SUCCESS_MARKER = "_SUCCESS"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Input that one shuffle partition is for.
PARTITION_BYTES = 16 * 2**20
#: Most that a task should read. An ordered scan takes some 25 times its share of a shuffle as memory.
TASK_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 * 2**20,
    "spark.sql.files.maxPartitionBytes": 32 * 2**20,
}
#: A table's size in memory by that of its Parquet files, in which ids and flags take a few bits.
FILE_GROWTH = 8.0


# Paths -------------------------------------------------------------------------------


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs within the session's shared folder."""
    return f"{shared_folder(spark)}/shelfwatch"


def input_tag(spark: SparkSession, source: str, content: bool = True) -> str:
    """A short tag naming outputs derived from one input folder.

    With ``content`` it also covers the names, sizes and times of all files, so
    that tables changed in place get new outputs. A stream, whose input grows,
    goes by the folder alone.
    """
    seen = [source.rstrip("/")]
    if content:
        fs, path = _fs_path(spark, source)
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join([seen[0], *sorted(seen[1:])]).encode()).hexdigest()[:12]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def spread_shuffles(spark: SparkSession, tables: list[str]) -> None:
    """Let the session's shuffles start with enough partitions for these tables.

    With a fixed number, a task's share and its memory grow with the tables. The number
    is only ever raised, and Spark joins partitions that turn out small and splits large ones
    of a join, such as a very busy item's, as ``TASK_BYTES`` says. Tables are sent whole to
    every executor only if they are small in memory too, not just in their files.
    """
    as_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, most in TASK_BYTES.items():
        if as_bytes(spark.conf.get(name)) > most:
            spark.conf.set(name, str(most))
    growth = "spark.sql.sources.fileCompressionFactor"
    spark.conf.set(growth, str(max(FILE_GROWTH, float(spark.conf.get(growth)))))
    size = sum(fs.getContentSummary(path).getLength() for fs, path in (_fs_path(spark, table) for table in tables))
    current = int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if size > current * PARTITION_BYTES:
        spark.conf.set(INITIAL_PARTITIONS, str(-(-size // PARTITION_BYTES)))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _period_label(period: Period) -> str:
    return f"from={period.start:%Y%m%dT%H%M%S}_to={period.end:%Y%m%dT%H%M%S}"


# Metric jobs ---------------------------------------------------------------------------


@intermediates()
def psb_report_job(t: Tables, period: Period, out_dir: str) -> DataFrame:
    """Compute PSB for the period and write it as a table under ``out_dir``; returns it sorted."""
    written = write_parquet(psb.psb_report(t, period), f"{out_dir}/psb_report/{_period_label(period)}")
    return written.orderBy("product_id")


@intermediates()
def pv_report_job(t: Tables, period: Period, out_dir: str, product_ids=None) -> DataFrame:
    """Compute PV for the period and write it as a table under ``out_dir``; returns it sorted."""
    written = write_parquet(pv.pv_report(t, period, product_ids), f"{out_dir}/pv_report/{_period_label(period)}")
    return written.orderBy("product_id")


@intermediates()
def store_ledger_clean_job(t: Tables, out_dir: str) -> DataFrame:
    """Write the cleaned store ledger and, separately, the rows of unknown items; return the clean table."""
    write_parquet(ledgers.store_ledger_quarantine(t), f"{out_dir}/store_ledger_quarantine")
    return write_parquet(ledgers.store_ledger_clean(t), f"{out_dir}/store_ledger_clean")


@intermediates()
def hub_ledger_clean_job(t: Tables, out_dir: str) -> DataFrame:
    """Write the cleaned hub ledger and, separately, the rows of unknown offers; return the clean table."""
    write_parquet(ledgers.hub_ledger_quarantine(t), f"{out_dir}/hub_ledger_quarantine")
    return write_parquet(ledgers.hub_ledger_clean(t), f"{out_dir}/hub_ledger_clean")


@intermediates()
def purchase_correction_job(t: Tables, run_date: date | datetime | str, out_dir: str) -> DataFrame:
    """Weekly run: k per product and storage rule with its UPDATE statement.

    The statements are written as a text file, one per line, NULL ones left
    out; the full result (with NULL requests) is written as a table and returned.
    """
    period = correction.weekly_period(run_date)
    statements = correction.correction_statements(correction.purchase_correction(t, run_date))
    written = write_parquet(statements, f"{out_dir}/purchase_correction/{_period_label(period)}/table")
    written.filter(F.col("request").isNotNull()).select("request").write.mode("overwrite").text(
        f"{out_dir}/purchase_correction/{_period_label(period)}/statements"
    )
    return written


@intermediates()
def hub_coefficient_update_job(t: Tables, run_date: date | datetime | str, out_dir: str) -> DataFrame:
    """Merge the week's factors into the hub records by product and write the result as a new version.

    Versions live in ``<out_dir>/hub_products/version=<n>``; the input table is
    never modified. Rows without a factor are left untouched.
    """
    corrections = correction.purchase_correction(t, run_date)
    updated = correction.apply_corrections(t.hub_products, corrections)
    base = f"{out_dir}/hub_products"
    versions = [int(d.split("=", 1)[1]) for d in list_subdirs(t.stores.sparkSession, base) if d.startswith("version=")]
    target = f"{base}/version={max(versions, default=0) + 1}"
    return write_parquet(updated, target)


@intermediates()
def weekly_correction_backfill_job(
    t: Tables, first_run_date: date | datetime | str, n_weeks: int, out_dir: str
) -> DataFrame:
    """purchase_correction for ``n_weeks`` consecutive weekly runs, one output folder per week.

    A week whose folder carries a success marker is complete and skipped on a
    rerun; a week without one (never written, or interrupted) is (re)written.
    The missing weeks are computed together in one pass over the ledgers,
    staged once to cut the lineage, then written week by week.
    """
    spark = t.stores.sparkSession
    grid = correction.weekly_grid(first_run_date, n_weeks)
    weeks = grid.periods()

    def week_dir(p: Period) -> str:
        return f"{out_dir}/week_start={p.start:%Y%m%dT%H%M%S}"

    missing = [i for i, p in enumerate(weeks) if not path_exists(spark, f"{week_dir(p)}/{SUCCESS_MARKER}")]
    if missing:
        lo, hi = min(missing), max(missing)
        sub = PeriodGrid(weeks[lo].start, grid.step, hi - lo + 1)
        rows = correction.purchase_correction_grid(t, sub).select(
            (F.col(PERIOD_INDEX) + F.lit(lo)).alias(PERIOD_INDEX),
            sub.start_col().alias("week_start"),
            "product_id",
            "shelf_life_days",
            "k",
        )
        staging = f"{out_dir}/_staging/run={uuid.uuid4().hex}"
        rows.write.partitionBy(PERIOD_INDEX).parquet(staging)
        try:
            for i in missing:
                week = spark.read.schema(rows.schema).parquet(staging).filter(F.col(PERIOD_INDEX) == i).drop(PERIOD_INDEX)
                week.write.mode("overwrite").parquet(week_dir(weeks[i]))
        finally:
            _delete_own(spark, staging)
    return spark.read.parquet(*[week_dir(p) for p in weeks])
