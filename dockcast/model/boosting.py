"""Boosted regression trees with patience-based early stopping (MLlib).

MLlib's own validation stop has no patience: it ends at the first round that
does not improve.  Here the held-out loss curve of a fitted model
(``evaluateEachIteration``) is scanned with the patience rule, and the model is
cut back to its first trees, up to the best round.  With all rows and all
features per tree a shorter fit is the prefix of a longer one, so the round
budget can grow in stages without changing the result:

* a short first stage (10 rounds);
* if the curve has already turned (its best round is not the last), exactly
  best + patience rounds, the fewest that can confirm the stop;
* if it is still improving at the end of the first stage, twice the
  patience, and after that the full budget.

A fit whose training loss reaches zero is settled at once, since every later
tree fits zero residuals and changes nothing.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass, field

from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TreeParams:
    max_depth: int = 4
    max_rounds: int = 600
    step_size: float = 0.1
    patience: int = 100
    # Rounds of the first stage; later stages follow from its loss curve.
    first_stage: int = 10
    seed: int = 42
    max_bins: int = 32


@dataclass
class BoostedModel:
    model: GBTRegressionModel
    best_round: int
    rounds_fitted: int
    held_out_losses: list[float] = field(default_factory=list)


def best_round(losses: list[float], patience: int) -> tuple[int, bool]:
    """Best 1-based round under the patience rule, and whether it stopped.

    Rounds are scanned in order; a round improves when its loss is strictly
    below the best so far; scanning stops once ``patience`` rounds have passed
    without improvement.  Losses 5, 4, 4.5, 4.2, 3 with patience 2 give round 2.
    """
    best, best_loss = 0, float("inf")
    for r, loss in enumerate(losses, start=1):
        if loss < best_loss:
            best, best_loss = r, loss
        elif r - best >= patience:
            return best, True
    return best, False


def as_vectors(df: DataFrame, features: str = "scaled") -> DataFrame:
    return df.withColumn("fv", array_to_vector(F.col(features)))


def _regressor(params: TreeParams, rounds: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="fv",
        labelCol="label",
        maxDepth=params.max_depth,
        maxIter=rounds,
        stepSize=params.step_size,
        lossType="squared",
        maxBins=params.max_bins,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=params.seed,
    )


def _converged(model: GBTRegressionModel, train: DataFrame) -> bool:
    """True when the training loss has reached exactly zero.

    Every later tree is then fitted to zero residuals, predicts zero and leaves
    all predictions, and so the held-out loss, unchanged: no later round can
    improve, and the best round is already known.
    """
    return float(model.evaluateEachIteration(train, "squared")[-1]) == 0.0


def first_trees(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after its first ``rounds`` rounds."""
    if rounds >= model.getNumTrees:
        return model
    fitted = model._java_obj
    context = SparkContext._active_spark_context
    ml = context._jvm.org.apache.spark.ml.regression
    trees = context._gateway.new_array(ml.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for kept, found in ((trees, fitted.trees()), (weights, fitted.treeWeights())):
        for n in range(rounds):
            kept[n] = found[n]
    shorter = ml.GBTRegressionModel(fitted.uid(), trees, weights, fitted.numFeatures())
    return GBTRegressionModel(shorter).setFeaturesCol(model.getFeaturesCol()).setPredictionCol(model.getPredictionCol())


def fit_with_early_stopping(train: DataFrame, held_out: DataFrame, params: TreeParams = TreeParams()) -> BoostedModel:
    """Fit on ``train`` (columns fv, label), choosing the round on ``held_out``.

    Without held-out rows there is nothing to stop on, and all
    ``params.max_rounds`` rounds are kept.
    """
    has_held_out = held_out.limit(1).count() > 0
    if not has_held_out:
        model = _regressor(params, params.max_rounds).fit(train)
        return BoostedModel(model, params.max_rounds, params.max_rounds)
    rounds = min(params.first_stage, params.max_rounds)
    while True:
        model = _regressor(params, rounds).fit(train)
        losses = array("f", model.evaluateEachIteration(held_out, "squared")).tolist()
        best, stopped = best_round(losses, params.patience)
        if stopped or rounds >= params.max_rounds or _converged(model, train):
            break
        if best < rounds:
            rounds = min(params.max_rounds, best + params.patience)
        else:
            rounds = params.max_rounds if rounds >= 2 * params.patience else min(params.max_rounds, 2 * params.patience)
    return BoostedModel(first_trees(model, best), best, rounds, losses)
