"""The stock-loss forecast: shape of its output and held-out accuracy."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelfwatch import runs
from shelfwatch.periods import PERIOD_INDEX
from shelfwatch.plans import forecast
from shelfwatch.plans.catalog import eligible_assortment
from shelfwatch.sources.tables import load_tables


def test_forecast_beats_persistence_on_held_out_week(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    weeks = runs.HISTORY_WEEKS
    predicted, auc = forecast.fit_and_score(t, weeks)

    pairs = eligible_assortment(t).select("product_id", "store_id")
    assert predicted.count() == pairs.count()
    assert predicted.join(pairs, ["product_id", "store_id"], "left_anti").count() == 0
    assert predicted.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0

    # Persistence baseline: this week's joint stock-out time predicts next week's loss.
    held_out = forecast.weekly_features(t, weeks).filter(F.col(PERIOD_INDEX) == weeks.count - 2)
    baseline = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="joint_out").evaluate(held_out)
    assert auc > 0.5
    assert auc >= baseline


def test_hub_time_needs_no_copy_of_hub_spans_per_store(spark, data_dir, monkeypatch):
    t, weeks = load_tables(spark, f"{data_dir}/sf0.001"), runs.HISTORY_WEEKS
    hub = forecast.PsbGrid(t, weeks).clipped_stockouts().filter("side = 'hub'")
    micros = F.sum(forecast.micros_between("start_ts", "end_ts")) / float(weeks.step_micros)
    want = {tuple(r[:3]): r[3] for r in hub.groupBy(*forecast.KEYS).agg(micros).collect()}
    monkeypatch.delattr(forecast.PsbGrid, "filled_stockouts")
    got = forecast.weekly_features(t, weeks).select(*forecast.KEYS, "hub_out").collect()
    assert want and all(abs(r["hub_out"] - want.get(tuple(r[:3]), 0.0)) < 1e-12 for r in got)
