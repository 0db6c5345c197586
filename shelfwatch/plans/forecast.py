"""Learned forecast of next week's stock loss per eligible (product, store) pair.

Each pair and week of a weekly grid is described by what the metrics already
measure for it: store, hub and joint stock-out time, on-sale time, flagged
samples, the hub's delivery rate, the weekly sales indicators and the closing
level against the one-unit threshold. The label is whether the pair loses any
store-time (store and hub both out) in the *following* week.

A logistic regression (``pyspark.ml``, trained distributedly) learns from all
but the last labelled week, is scored on that held-out week, and forecasts the
week after the grid from the grid's last week.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.timecols import micros_between, ntz
from shelfwatch.operators.materialize import materialize
from shelfwatch.periods import PERIOD_INDEX, PeriodGrid
from shelfwatch.plans.catalog import hub_unit_threshold, store_unit_threshold
from shelfwatch.plans.correction import supply_rate_grid
from shelfwatch.plans.ledgers import STORE_KEYS
from shelfwatch.plans.psb import PsbGrid
from shelfwatch.plans.pv import PvGrid
from shelfwatch.sources.tables import Tables

KEYS = [PERIOD_INDEX, *STORE_KEYS]
FEATURES = [
    "store_out",
    "hub_out",
    "joint_out",
    "on_sale",
    "ab_pct",
    "instant_pct",
    "supply",
    "rpr",
    "pwo",
    "closing_ratio",
    "closing_below",
]
# Probability at or above which a pair is flagged at risk.
RISK_CUTOFF = 0.5


def weekly_features(t: Tables, weeks: PeriodGrid) -> DataFrame:
    """pidx, product_id, store_id, the FEATURES and ``label`` (loss in the next week; NULL for the last)."""
    psb = PsbGrid(t, weeks)
    length = float(weeks.step_micros)
    store_time = psb.store_spans().groupBy(*KEYS).agg(F.sum(micros_between("start_ts", "end_ts")).alias("_store"))
    # The hub's time is the same for all stores, so its spans are summed up per product.
    inside = micros_between(F.greatest("start_ts", weeks.start_col()), F.least("end_ts", weeks.end_col()))
    hub_time = psb.hub_stockouts().groupBy(PERIOD_INDEX, "product_id").agg(F.sum(inside).alias("_hub"))
    joint = psb.joint_stockout_time()
    pv = PvGrid(t, weeks)
    samples = pv.store_sample_share().select(*KEYS, "ab_pct", "instant_pct")
    supply = supply_rate_grid(t, weeks).select(PERIOD_INDEX, "product_id", "supply")
    feed = t.weekly_stats.select(
        "product_id", "rpr", "pwo", weeks.index_of(F.col("week_start")).cast("int").alias(PERIOD_INDEX)
    ).filter(F.col("week_start") == weeks.start_col())
    closing = psb.closing_stock().join(store_unit_threshold(t), list(STORE_KEYS), "left").select(
        *KEYS, "store_qty", "hub_ts", "hub_qty", F.coalesce("threshold", F.lit(1.0)).alias("_thr")
    )
    hub_threshold = hub_unit_threshold(t).withColumnRenamed("threshold", "_hub_thr")
    # Without a span, the hub was out all week if it closed below threshold with an entry from before.
    hub_out = (F.col("hub_ts") <= weeks.start_col()) & (F.col("hub_qty") < F.coalesce("_hub_thr", F.lit(1.0)))
    frame = (
        pv.on_sale_time()
        .join(store_time, KEYS, "left")
        .join(hub_time, [PERIOD_INDEX, "product_id"], "left")
        .join(hub_threshold, "product_id", "left")
        .join(joint, KEYS, "left")
        .join(samples, KEYS, "left")
        .join(supply, [PERIOD_INDEX, "product_id"], "left")
        .join(feed, [PERIOD_INDEX, "product_id"], "left")
        .join(closing, KEYS, "left")
        .select(
            *KEYS,
            (F.coalesce("_store", F.lit(0)) / length).alias("store_out"),
            (F.coalesce("_hub", F.when(hub_out, F.lit(weeks.step_micros)), F.lit(0)) / length).alias("hub_out"),
            (F.coalesce("lost_micros", F.lit(0)) / length).alias("joint_out"),
            (F.col("micros") / length).alias("on_sale"),
            F.coalesce("ab_pct", F.lit(0.0)).alias("ab_pct"),
            F.coalesce("instant_pct", F.lit(0.0)).alias("instant_pct"),
            F.coalesce("supply", F.lit(100.0)).alias("supply"),
            F.coalesce("rpr", F.lit(0.0)).alias("rpr"),
            F.coalesce("pwo", F.lit(0.0)).alias("pwo"),
            (F.coalesce("store_qty", F.lit(0.0)) / F.when(F.col("_thr") > 0, F.col("_thr")).otherwise(F.lit(1.0))).alias(
                "closing_ratio"
            ),
            (F.coalesce("store_qty", F.lit(0.0)) < F.col("_thr")).cast("double").alias("closing_below"),
            (F.coalesce("lost_micros", F.lit(0)) > 0).cast("double").alias("_lost_now"),
        )
    )
    frame = materialize(frame)
    following = frame.select(
        (F.col(PERIOD_INDEX) - 1).alias(PERIOD_INDEX), *STORE_KEYS, F.col("_lost_now").alias("label")
    )
    return frame.join(following, KEYS, "left").drop("_lost_now")


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )


def fit_and_score(t: Tables, weeks: PeriodGrid) -> tuple[DataFrame, float]:
    """Train on weeks 0..n-3 (labels from the next week), score on week n-2; forecast from week n-1.

    Returns the forecast (product_id, store_id, week_start, risk, at_risk) for the
    week after the grid, and the held-out area under the ROC curve.
    """
    if weeks.count < 3:
        raise ValueError("the forecast needs at least three weeks")
    frame = weekly_features(t, weeks)
    train = frame.filter(F.col(PERIOD_INDEX) < weeks.count - 2)
    held_out = frame.filter(F.col(PERIOD_INDEX) == weeks.count - 2)
    latest = frame.filter(F.col(PERIOD_INDEX) == weeks.count - 1)
    model = _pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(held_out)
    )
    next_week = weeks.periods()[-1].end
    risk = vector_to_array(F.col("probability"))[1]
    forecast = model.transform(latest).select(
        *STORE_KEYS,
        ntz(next_week).alias("week_start"),
        risk.alias("risk"),
        (risk >= F.lit(RISK_CUTOFF)).alias("at_risk"),
    )
    return forecast, auc


def stockout_risk_forecast(t: Tables, weeks: PeriodGrid) -> DataFrame:
    """Risk that each eligible pair loses store-time in the week after ``weeks``."""
    return fit_and_score(t, weeks)[0]


def forecast_week(weeks: PeriodGrid) -> PeriodGrid:
    """The one-week grid the forecast is for."""
    return PeriodGrid(weeks.periods()[-1].end, timedelta(days=7), 1)
