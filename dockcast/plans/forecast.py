"""Forecast jobs: per-horizon models, the combined publication, replays.

For each (run time, horizon) the job builds one training row per station
(history up to the previous slot -> the newest slot), splits stations with a
seeded hash, scales features on the training stations, fits boosted trees
with early stopping on the held-out stations, then scores every station on its
history shifted one slot forward.

The models of all run times and horizons are fitted in one Spark job, each by one task.
A network with more stations than a task should hold is fitted by MLlib, over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockcast.functions import metrics
from dockcast.functions.codes import round_forecast
from dockcast.functions.time import cut_to_minute as cut_minute
from dockcast.functions.time import ts_literal
from dockcast.horizons import BY_MINUTES, H120, HORIZONS, Horizon, cut_to_minute
from dockcast.model.boosting import TreeParams, as_vectors, fit_with_early_stopping
from dockcast.model.scaling import fit_minmax_by, scale_by
from dockcast.model.split import DEFAULT_SEED, DEFAULT_TEST_PERCENT, with_split
from dockcast.model.trees import binned, boost, thresholds
from dockcast.operators.features import attach_features, feature_names, scoring_frame, training_frame
from dockcast.operators.joins import HORIZON_COLUMNS, attach_coordinates
from dockcast.plans.inputs import GROUP, HorizonInputs, horizon_inputs
from dockcast.schemas import COMBINED, FORECAST_LOG, FORECASTS, NEWEST, SCORES
from dockcast.sources.tables import read_back, replace_partitions


@dataclass(frozen=True)
class ForecastParams:
    trees: TreeParams = TreeParams()
    seed: int = DEFAULT_SEED
    test_percent: int = DEFAULT_TEST_PERCENT
    # Stations whose model one task fits: about 10 KB of features each while it loads them.
    stations_per_fit: int = 50_000
    # Larger models are fitted by MLlib, over tasks of so many stations each, and so many side by side.
    stations_per_task: int = 10_000
    parallel_fits: int = 16


@dataclass(frozen=True)
class FittedTrees:
    """What a fit tells about its model, which has the trees up to ``best_round``."""

    best_round: int
    rounds_fitted: int
    held_out_losses: list[float]
    importances: list[float]
    total_nodes: int


FITTED = "struct<best_round bigint, rounds_fitted bigint, held_out_losses array<double>, importances array<double>, total_nodes bigint>"
FITTED_ARROW = pa.struct({
    "best_round": pa.int64(), "rounds_fitted": pa.int64(), "held_out_losses": pa.list_(pa.float64()),
    "importances": pa.list_(pa.float64()), "total_nodes": pa.int64(),
})
# Per station: the model's value for its newest count, and for its count one step ahead.
PREDICTED_TYPES = "as_of timestamp_ntz, horizon_min int, station_id string, is_test boolean, label double, prediction double, forecast double"
PREDICTED = [column.split()[0] for column in PREDICTED_TYPES.split(", ")]


@dataclass
class HorizonRun:
    """One fitted horizon at one run time, with lazily defined outputs."""

    horizon: Horizon
    as_of: datetime
    n_slots: int
    boosted: FittedTrees
    predictions: DataFrame  # the run's rows of PREDICTED
    train_rows: int
    held_out_rows: int

    @property
    def forecasts(self) -> DataFrame:
        return forecast_rows(self.predictions)

    @property
    def scores(self) -> DataFrame:
        return score_rows(self.predictions)

    def importances(self) -> list[tuple[str, float]]:
        return list(zip(feature_names(self.n_slots), self.boosted.importances))


def forecast_rows(predicted: DataFrame) -> DataFrame:
    return predicted.select("station_id", round_forecast(F.col("forecast")).alias("result"), cut_minute("as_of").alias("time"))


def score_rows(predicted: DataFrame) -> DataFrame:
    """How well each run's model meets the newest counts of its training and held-out stations."""
    label, pred, held_out = F.col("label"), F.col("prediction"), F.col("is_test")
    names = F.create_map(*[F.lit(part) for h in BY_MINUTES.values() for part in (h.step_min, h.name)])
    return predicted.groupBy(*GROUP).agg(
        metrics.r2(F.when(~held_out, label), F.when(~held_out, pred)).alias("train_score"),
        metrics.r2(F.when(held_out, label), F.when(held_out, pred)).alias("test_score"),
        metrics.rmse(F.when(held_out, label), F.when(held_out, pred)).alias("rmse"),
        metrics.mae(F.when(held_out, label), F.when(held_out, pred)).alias("mae"),
    ).select(names[F.col("horizon_min")].alias("horizon"), cut_minute("as_of").alias("time"), *SCORES.fieldNames()[2:])


def model_rows(attached: DataFrame, seed: int, test_percent: int) -> DataFrame:
    """Training and scoring features side by side, one row per station."""
    train = training_frame(attached, GROUP)
    score = scoring_frame(attached, GROUP).withColumnRenamed("features", "score_features")
    keys = [*GROUP, "station_id"]
    return with_split(train.join(score, keys, "inner"), seed, test_percent)


def _fit_in_task(params: TreeParams) -> Callable[[pa.Table], pa.Table]:
    """Fit the model of one run time and horizon, and apply it to all its stations."""

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("station_id").combine_chunks()

        def matrix(name: str) -> np.ndarray:
            return rows[name].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)

        label, held_out = rows["label"].to_numpy(), rows["is_test"].to_numpy()
        features = matrix("scaled")
        cuts = [thresholds(column, params.max_bins) for column in features[~held_out].T]
        bins = binned(features, cuts)
        model = boost(bins[:, ~held_out], label[~held_out], bins[:, held_out], label[held_out], params)
        about = {
            "best_round": model.best_round,
            "rounds_fitted": model.rounds_fitted,
            "held_out_losses": model.losses,
            "importances": model.importances(len(cuts)).tolist(),
            "total_nodes": sum(tree.size() for tree in model.trees),
        }
        predicted = rows.select([*GROUP, "station_id", "is_test", "label"])
        for name, part in (("prediction", bins), ("forecast", binned(matrix("score_scaled"), cuts))):
            predicted = predicted.append_column(name, pa.array(model.predict(part, params.step_size)))
        return predicted.append_column("model", pa.array([about] + [None] * (len(rows) - 1), FITTED_ARROW))

    return fit


def _fit_over_tasks(rows: DataFrame, stations: int, params: ForecastParams) -> tuple[DataFrame, FittedTrees]:
    """Fit one large model with its stations dealt out over tasks, and apply it to all of them."""
    dealt = rows.repartition(-(-stations // params.stations_per_task), "station_id").sortWithinPartitions("station_id")
    vectors = as_vectors(dealt, "scaled")
    fitted = fit_with_early_stopping(vectors.where(~F.col("is_test")), vectors.where(F.col("is_test")), params.trees)
    model = fitted.model
    about = FittedTrees(
        fitted.best_round, fitted.rounds_fitted, fitted.held_out_losses, model.featureImportances.toArray().tolist(), model.totalNumNodes
    )
    known = model.setPredictionCol("prediction").transform(vectors)
    ahead = model.setPredictionCol("forecast").transform(as_vectors(known.drop("fv"), "score_scaled"))
    return ahead.select(*PREDICTED), about


@dataclass
class ForecastBatch:
    """Fitted runs of several horizons and run times sharing one input pass."""

    inputs: HorizonInputs
    rows: DataFrame
    predicted: DataFrame  # columns PREDICTED, of all runs
    runs: dict[tuple[datetime, int], HorizonRun]
    stored: list[DataFrame]

    def release(self) -> None:
        for frame in self.stored:
            frame.unpersist()


def fit_forecasts(
    snapshots: DataFrame,
    accepted: DataFrame,
    as_ofs: list[datetime],
    horizons: tuple[Horizon, ...] = HORIZONS,
    params: ForecastParams = ForecastParams(),
) -> ForecastBatch:
    """Fit one model per (as_of, horizon) from one pass over the history.

    The per-station model rows of every selection are persisted once, and so is what the
    models say about them. Call ``release()`` once the outputs have been written.
    """
    inputs = horizon_inputs(snapshots, accepted, as_ofs, horizons)
    # Training and scoring features are both cut from these.
    attached = attach_features(inputs.histories, accepted, GROUP).persist(StorageLevel.MEMORY_AND_DISK)
    rows = model_rows(attached, params.seed, params.test_percent).persist(StorageLevel.MEMORY_AND_DISK)
    counted = rows.groupBy(*GROUP).agg(F.count_if(~F.col("is_test")).alias("train"), F.count_if("is_test").alias("held_out"))
    sizes = {(r.as_of, r.horizon_min): (r.train, r.held_out) for r in counted.collect()}
    keys = {(a, h.step_min): h for a in as_ofs for h in horizons}
    if any(not sizes.get(key, (0, 0))[0] for key in keys):
        raise ValueError("cannot fit scaling: no training rows")

    ranges = F.broadcast(fit_minmax_by(rows.where(~F.col("is_test")), GROUP))  # one row per model
    scaled = rows.join(ranges, GROUP).select(
        *GROUP, "station_id", "is_test", "label",
        scale_by("features", "lo", "span").alias("scaled"), scale_by("score_features", "lo", "span").alias("score_scaled"),
    )
    large = [key for key in keys if sum(sizes[key]) > params.stations_per_fit]

    def of(frame: DataFrame, key: tuple[datetime, int]) -> DataFrame:
        return frame.where((F.col("as_of") == ts_literal(key[0])) & (F.col("horizon_min") == key[1]))

    parts, about, stored = [], {}, [attached, rows]
    if len(large) < len(keys):
        small = reduce(lambda frame, key: frame.where(~((F.col("as_of") == ts_literal(key[0])) & (F.col("horizon_min") == key[1]))), large, scaled)
        # Many more partitions than models, so that hardly any two models share a task.
        dealt = small.repartition(8 * len(keys), *GROUP)
        fitted = dealt.groupBy(*GROUP).applyInArrow(_fit_in_task(params.trees), f"{PREDICTED_TYPES}, model {FITTED}").persist(StorageLevel.MEMORY_AND_DISK)
        about = {(r.as_of, r.horizon_min): FittedTrees(**r.model.asDict()) for r in fitted.where("model IS NOT NULL").collect()}
        parts.append(fitted.drop("model"))
        stored.append(fitted)
    with ThreadPoolExecutor(params.parallel_fits) as pool:
        for key, (predicted, model) in zip(large, pool.map(lambda key: _fit_over_tasks(of(scaled, key), sum(sizes[key]), params), large)):
            parts.append(predicted)
            about[key] = model
    predicted = reduce(DataFrame.unionByName, parts)
    runs = {
        key: HorizonRun(h, key[0], inputs.axis_lengths[key], about[key], of(predicted, key), *sizes[key]) for key, h in keys.items()
    }
    return ForecastBatch(inputs, rows, predicted, runs, stored)


@dataclass(frozen=True)
class RunSummary:
    """What outlives a fit: the size of the model and its loss curve."""

    horizon: str
    as_of: datetime
    n_slots: int
    best_round: int
    rounds_fitted: int
    held_out_losses: tuple[float, ...]
    train_stations: int
    held_out_stations: int
    features: int
    total_nodes: int
    importances: tuple[tuple[str, float], ...]


def summarize(batch: ForecastBatch) -> dict[tuple[datetime, int], RunSummary]:
    return {
        key: RunSummary(
            horizon=run.horizon.name,
            as_of=run.as_of,
            n_slots=run.n_slots,
            best_round=run.boosted.best_round,
            rounds_fitted=run.boosted.rounds_fitted,
            held_out_losses=tuple(run.boosted.held_out_losses),
            train_stations=run.train_rows,
            held_out_stations=run.held_out_rows,
            features=len(run.boosted.importances),
            total_nodes=run.boosted.total_nodes,
            importances=tuple(run.importances()),
        )
        for key, run in batch.runs.items()
    }


def publish_runs(batch: ForecastBatch, out_dir: str) -> None:
    """Write all runs' forecasts (``predict_<horizon>``), the newest counts they started
    from (``newest``) and their score rows (``grade``), one write per table, replacing
    rows an earlier attempt of the same run wrote."""
    for horizon in {run.horizon for run in batch.runs.values()}:
        forecasts = forecast_rows(batch.predicted.where(F.col("horizon_min") == horizon.step_min))
        replace_partitions(forecasts, f"{out_dir}/predict_{horizon.name}", FORECASTS, ["time"])
    newest = batch.rows.where(F.col("horizon_min") == H120.step_min).select(
        "station_id", F.col("label").alias("now"), cut_minute("as_of").alias("time")
    )
    replace_partitions(newest, f"{out_dir}/newest", NEWEST, ["time"])
    replace_partitions(score_rows(batch.predicted), f"{out_dir}/grade", SCORES, ["horizon", "time"])


def published_forecasts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All published forecasts as rows of the forecast log."""
    tables = [read_back(spark, f"{out_dir}/predict_{h.name}", FORECASTS).withColumn("horizon_min", F.lit(h.step_min)) for h in HORIZONS]
    return reduce(DataFrame.unionByName, tables).select(*FORECAST_LOG.fieldNames())


def combine_published(spark: SparkSession, out_dir: str, accepted: DataFrame, as_ofs: list[datetime]) -> DataFrame:
    """predict_all rows: per station and run time, the current count (newest
    element of its two-hour history, 0 for a gap), the three published
    forecasts of that run and coordinates.  Only stations forecast at all three
    horizons have a row."""
    stamps = [ts_literal(cut_to_minute(a)) for a in as_ofs]

    def published(table: str, schema: StructType) -> DataFrame:
        return read_back(spark, f"{out_dir}/{table}", schema).where(F.col("time").isin(stamps))

    joined = published("newest", NEWEST)
    for h in HORIZONS:
        side = published(f"predict_{h.name}", FORECASTS).withColumnRenamed("result", HORIZON_COLUMNS[h.step_min])
        joined = joined.join(side, ["station_id", "time"], "inner")
    return attach_coordinates(joined, accepted).select(*COMBINED.fieldNames())
