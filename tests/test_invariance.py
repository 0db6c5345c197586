"""Results do not depend on the session time zone or on the number of shuffle partitions."""

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.timecols import micros_between
from shelfwatch.plans import psb, pv
from shelfwatch.runs import REPORT_WEEK
from shelfwatch.sources.tables import load_tables


@contextmanager
def conf(spark, key, value):
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "key, value",
    [("spark.sql.session.timeZone", "Europe/Berlin"), ("spark.sql.shuffle.partitions", "1")],
)
def test_reports_are_invariant(spark, data_dir, key, value):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    base_psb, base_pv = _rows(psb.psb_report(t, REPORT_WEEK)), _rows(pv.pv_report(t, REPORT_WEEK))
    with conf(spark, key, value):
        assert _rows(psb.psb_report(t, REPORT_WEEK)) == base_psb
        assert _rows(pv.pv_report(t, REPORT_WEEK)) == base_pv


def test_time_arithmetic_ignores_daylight_saving(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 31, 1, 30), datetime(2024, 3, 31, 3, 30))], "a timestamp_ntz, b timestamp_ntz")
    with conf(spark, "spark.sql.session.timeZone", "Europe/Berlin"):
        assert df.select(micros_between(F.col("a"), F.col("b")).alias("d")).first()["d"] == 2 * 3_600_000_000


def test_plans_stay_in_the_jvm(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    for df in (psb.psb_report(t, REPORT_WEEK), pv.pv_report(t, REPORT_WEEK)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "CartesianProduct" not in plan
        # Nested-loop joins only attach one-row scalars (the store count, the failing-product check).
        assert plan.count("BroadcastNestedLoopJoin") <= 2
