"""Model steps on purpose-made data: learnable series, metrics, stopping."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from dockcast.functions import metrics
from dockcast.horizons import H60
from dockcast.model.boosting import TreeParams
from dockcast.plans.forecast import ForecastParams, fit_forecasts
from dockcast.schemas import SNAPSHOTS, STATIONS

AS_OF = datetime(2026, 3, 21, 18, 4)


def test_metrics_on_fixed_predictions(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    label, pred = F.col("label"), F.col("prediction")
    row = df.agg(
        metrics.mse(label, pred).alias("mse"), metrics.mae(label, pred).alias("mae"), metrics.r2(label, pred).alias("r2")
    ).first()
    assert math.isclose(row.mse, 4 / 3) and math.isclose(row.mae, 2 / 3) and math.isclose(row.r2, -1.0)
    for name, value in (("mse", row.mse), ("mae", row.mae), ("r2", row.r2)):
        evaluator = RegressionEvaluator(metricName=name, labelCol="label", predictionCol="prediction")
        assert math.isclose(evaluator.evaluate(df), value)


def test_r2_is_null_for_a_constant_label(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert df.agg(metrics.r2(F.col("label"), F.col("prediction")).alias("r2")).first().r2 is None


@pytest.fixture(scope="module")
def learnable(spark):
    """Stations whose hourly count follows a station-specific daily cycle,
    so the newest reading is predictable from the earlier ones."""
    rnd = random.Random(7)
    stations, rows, next_id = [], [], 1
    for s in range(60):
        sid = f"ST-{s}"
        stations.append((sid, 37.5, 127.0, f"{s}. stop", s % 7, s % 11, 1, 2, 3, 4))
        base, amp = rnd.randint(5, 30), rnd.randint(2, 10)
        t = AS_OF.replace(minute=0) - timedelta(days=7)
        while t <= AS_OF:
            count = base + round(amp * math.sin(2 * math.pi * t.hour / 24))
            rows.append((next_id, 40, count, 50, sid, t + timedelta(seconds=20)))
            next_id += 1
            t += timedelta(hours=1)
    return spark.createDataFrame(stations, STATIONS), spark.createDataFrame(rows, SNAPSHOTS)


def test_forecast_beats_the_mean_on_a_learnable_series(spark, learnable):
    stations, snapshots = learnable
    params = ForecastParams(trees=TreeParams(max_rounds=60, patience=20, first_stage=60))
    batch = fit_forecasts(snapshots, stations, [AS_OF], (H60,), params)
    try:
        run = batch.runs[(AS_OF, 60)]
        scores = run.scores.first()
        assert scores.test_score is not None and scores.test_score > 0.5
        forecasts = run.forecasts.collect()
        assert len(forecasts) == 60 and len({r.station_id for r in forecasts}) == 60
        assert {r.time for r in forecasts} == {AS_OF.replace(second=0)}
        assert 1 <= run.boosted.best_round <= 60
        assert abs(sum(v for _, v in run.importances()) - 1.0) < 1e-9
    finally:
        batch.release()


def test_staged_fitting_equals_one_full_fit(spark):
    """Growing the round budget in stages picks the same round, and the same
    model, as scanning one full-length fit with the patience rule."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import GBTRegressor

    from dockcast.model.boosting import best_round, fit_with_early_stopping

    rnd = random.Random(3)
    rows = []
    for i in range(80):
        x = [rnd.random() for _ in range(5)]
        rows.append((i, x, 3 * x[0] + math.sin(6 * x[1]) + rnd.gauss(0, 0.3), i % 3 == 0))
    df = spark.createDataFrame(rows, "k int, f array<double>, label double, is_test boolean").withColumn(
        "fv", array_to_vector("f")
    )
    train, held_out = df.where(~F.col("is_test")), df.where("is_test")
    params = TreeParams(max_depth=3, max_rounds=80, step_size=0.3, patience=8, first_stage=4)
    staged = fit_with_early_stopping(train, held_out, params)

    def regressor(rounds):
        return GBTRegressor(featuresCol="fv", labelCol="label", maxDepth=3, maxIter=rounds, stepSize=0.3,
                            lossType="squared", subsamplingRate=1.0, featureSubsetStrategy="all", seed=params.seed)

    full = regressor(80).fit(train)
    expected, _ = best_round(list(full.evaluateEachIteration(held_out, "squared")), 8)
    assert staged.best_round == expected
    single = regressor(expected).fit(train)
    got = [r.prediction for r in staged.model.transform(df).orderBy("k").collect()]
    want = [r.prediction for r in single.transform(df).orderBy("k").collect()]
    assert got == want


def test_without_held_out_rows_the_full_budget_is_kept(spark):
    from pyspark.ml.functions import array_to_vector

    from dockcast.model.boosting import fit_with_early_stopping

    df = spark.createDataFrame([([float(i), 1.0], float(i % 3)) for i in range(12)], "f array<double>, label double")
    df = df.withColumn("fv", array_to_vector("f"))
    fitted = fit_with_early_stopping(df, df.limit(0), TreeParams(max_rounds=5, patience=2, first_stage=2))
    assert fitted.best_round == fitted.rounds_fitted == 5 and fitted.model.getNumTrees == 5


def test_a_selection_needs_two_slots(spark):
    from dockcast.plans.inputs import horizon_inputs

    stations = spark.createDataFrame([("A", 37.5, 127.0, "a", 1, 2, 3, 4, 5, 6)], STATIONS)
    one_slot = spark.createDataFrame([(1, 10, 3, 30, "A", AS_OF.replace(minute=0, second=5))], SNAPSHOTS)
    with pytest.raises(ValueError, match="at least 2"):
        horizon_inputs(one_slot, stations, [AS_OF], (H60,))
