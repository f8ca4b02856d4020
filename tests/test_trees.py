"""Trees fitted within one task are those that MLlib fits over many."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from dockcast.horizons import H60
from dockcast.model import trees
from dockcast.model.boosting import TreeParams, fit_with_early_stopping
from dockcast.model.trees import binned, boost, thresholds
from dockcast.plans.forecast import ForecastParams, fit_forecasts
from dockcast.schemas import SNAPSHOTS, STATIONS

AS_OF = datetime(2026, 3, 21, 18, 4)


def examples(rows=900, seed=5):
    rnd = np.random.default_rng(seed)
    x = np.column_stack([rnd.random((rows, 3)), rnd.integers(0, 6, rows), np.full(rows, 2.0)])
    return x, np.round(9 * x[:, 0] + 5 * np.sin(6 * x[:, 1]) + x[:, 3] + rnd.normal(0, 1, rows)), np.arange(rows) % 3 == 0


def test_same_model_as_mllib(spark):
    x, label, held_out = examples()
    params = TreeParams(max_depth=2, max_rounds=30, step_size=0.1, patience=6, first_stage=30)
    cuts = [thresholds(column, params.max_bins) for column in x[~held_out].T]
    bins = binned(x, cuts)
    ours = boost(bins[:, ~held_out], label[~held_out], bins[:, held_out], label[held_out], params)

    rows = [(n, row.tolist(), float(y), bool(h)) for n, (row, y, h) in enumerate(zip(x, label, held_out))]
    df = spark.createDataFrame(rows, "k int, f array<double>, label double, is_test boolean").withColumn("fv", array_to_vector("f")).coalesce(1)
    theirs = fit_with_early_stopping(df.where(~F.col("is_test")), df.where("is_test"), params)
    assert ours.best_round == theirs.best_round > 1
    assert np.allclose(ours.losses[: ours.best_round], theirs.held_out_losses[: ours.best_round])
    assert sum(tree.size() for tree in ours.trees) == theirs.model.totalNumNodes
    assert np.allclose(ours.importances(5), theirs.model.featureImportances.toArray())
    expected = [r.prediction for r in theirs.model.transform(df).orderBy("k").collect()]
    assert np.allclose(ours.predict(bins, params.step_size), expected)


def test_without_held_out_rows_all_rounds_are_kept():
    x, label, _ = examples(30)
    bins = binned(x, [thresholds(column, 32) for column in x.T])
    fitted = boost(bins, label, bins[:, :0], label[:0], TreeParams(max_rounds=5, patience=2, first_stage=2))
    assert fitted.best_round == fitted.rounds_fitted == len(fitted.trees) == 5 and fitted.losses == []


def test_levels_below_the_first_count_at_most_half_of_the_rows(monkeypatch):
    x, label, _ = examples()
    bins, counted, count = binned(x, [thresholds(column, 32) for column in x.T]), [], trees._counted
    monkeypatch.setattr(trees, "_counted", lambda bins, n_bins, rows, *rest: counted.append(len(rows)) or count(bins, n_bins, rows, *rest))
    tree = trees.grow(bins, 32, label, 4)
    assert counted[0] == 900 and len(counted) == 4 and max(counted[1:]) <= 450
    leaf = np.array([tree.predict(bins) == value for value in np.unique(tree.predict(bins))])
    assert len(leaf) == 16 and np.allclose([label[rows].mean() for rows in leaf], np.unique(tree.predict(bins)))


def history(spark, stations=150):
    rnd = np.random.default_rng(11)
    sheet = [(f"ST-{s}", 37.5, 127.0, f"{s}. stop", s % 7, s % 11, 1, 2, 3, 4) for s in range(stations)]
    times = [AS_OF.replace(minute=0) - timedelta(hours=h) for h in range(30)]
    readings = [(s, t, int(rnd.integers(0, 900)) + 70 * (s % 13)) for s in range(stations) for t in times]
    rows = [(n, 40, count, 50, f"ST-{s}", t + timedelta(seconds=20)) for n, (s, t, count) in enumerate(readings, start=1)]
    return spark.createDataFrame(rows, SNAPSHOTS), spark.createDataFrame(sheet, STATIONS)


def test_many_models_take_few_jobs_and_equal_those_fitted_over_tasks(spark):
    snapshots, stations = history(spark)
    runs = [AS_OF - timedelta(hours=h) for h in range(3)]
    few = TreeParams(max_depth=1, max_rounds=12, patience=5, first_stage=12)
    found, jobs = [], []
    for limit in (50_000, 10):
        group = f"fits-{limit}"
        spark.sparkContext.setJobGroup(group, group)
        batch = fit_forecasts(snapshots, stations, runs, (H60,), ForecastParams(trees=few, stations_per_fit=limit, stations_per_task=1_000))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        rows = batch.predicted.orderBy("as_of", "station_id").select("prediction", "forecast").collect()
        found.append((np.array(rows), [run.boosted.best_round for run in batch.runs.values()], [s.horizon for s in batch.runs[runs[0], 60].scores.collect()]))
        batch.release()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(found[0][0]) == 450 and np.allclose(found[0][0], found[1][0]) and found[0][1:] == found[1][1:]
    assert jobs[0] < 30
