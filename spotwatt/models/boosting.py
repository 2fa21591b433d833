"""Distributed gradient-boosted trees with validation-based early stopping.

Spark's built-in booster supports neither early-stopping patience nor warm starts, and it needs a pass over
the data for every level of every tree. Here the trees in a block are fitted in parallel to the same
residuals, each on its own sample of rows and columns, so they share those passes.

Spark ML re-bins the examples for every block, so it is used only for small training sets; see ``binned``.
Its trees are kept as JVM objects throughout, because only the JVM API can combine them into a model.
"""

import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import accumulate, repeat

from py4j.java_gateway import JavaObject
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spotwatt.functions.numbers import deterministic_sum
from spotwatt.models.binned import BinnedTrees
from spotwatt.runtime import checkpointed, run_concurrently, drop_checkpoint
from spotwatt.settings import ModelSettings

# Checkpoint interval, in trees. Trees added since the last checkpoint are applied as rows are read.
CHECKPOINT_TREES = 50

# A tree and its weight in the ensemble.
WeightedTree = tuple[JavaObject, float]
# Training and validation MAE. The latter is None when there are no validation rows.
Errors = tuple[float, float | None]


@dataclass(frozen=True)
class LearningCurve:
    """The mean absolute errors after each tree up to the stopping point, and the best number of trees."""

    train_mae: list[float]
    val_mae: list[float | None]
    best: int


def fit_boosted_trees(
    examples: DataFrame,
    params: GBTRegressor,
    settings: ModelSettings,
    totals: Row | None = None,
) -> tuple[GBTRegressionModel, LearningCurve]:
    """Boost from the mean until validation MAE stops improving, and return the best model and the learning curve.

    The input has ``features``, ``label`` and ``is_train``. Validation rows are used only for early stopping; if
    there are none, the training error is used instead. Each tree is fitted once, and errors are evaluated only when
    early stopping could trigger, which is rare while the model is improving. If ``totals`` is given, the input must
    have the schema that ``BinnedTrees`` expects.
    """
    n_trees, monitored_mae, stop = 0, [], None
    ensemble = (
        BinnedTrees(examples, params, CHECKPOINT_TREES, totals)
        if totals
        else _ForestEnsemble(examples, params)
    )
    with closing(ensemble):
        while stop is None and n_trees < params.getMaxIter():
            earliest_stop = find_stopping_point(
                [*monitored_mae, *[math.inf] * (settings.patience + 1)], settings
            )
            while n_trees < min(earliest_stop, params.getMaxIter()):
                block_size = min(settings.block_trees, params.getMaxIter() - n_trees)
                ensemble.grow(block_size)
                n_trees += block_size
            errors = ensemble.errors()[1:]
            monitored_mae = [
                train_error if val_error is None else val_error
                for train_error, val_error in errors
            ]
            stop = find_stopping_point(monitored_mae, settings)
        best_n_trees = monitored_mae.index(min(monitored_mae[:stop])) + 1
        model = params._copyValues(ensemble.model(best_n_trees))
    train_mae, val_mae = map(list, zip(*errors[:stop], strict=True))
    return model, LearningCurve(train_mae, val_mae, best_n_trees)


def find_stopping_point(errors: Sequence[float], settings: ModelSettings) -> int | None:
    """Return the tree count at which early stopping first triggers, or None if it never does.

    It triggers when the best error's relative improvement over the last ``patience`` trees is at most ``min_gain``.
    """
    best = list(accumulate(errors, min))
    patience = settings.patience
    stalled = (
        n
        for n in range(patience, len(best))
        if best[n] >= best[n - patience] * (1 - settings.min_gain)
    )
    return next((n + 1 for n in stalled), None)


class _ForestEnsemble:
    """The initial mean and the fitted trees, with each block trained as a Spark ML random forest."""

    def __init__(self, examples: DataFrame, params: GBTRegressor):
        self._residuals = _Residuals(examples)
        self._params = params
        self._terms: list[WeightedTree] = []
        self.errors, self.close = self._residuals.errors, self._residuals.close

    def grow(self, n_trees: int) -> None:
        """Add a block of trees, fitted in parallel to the same residuals."""
        if not self._terms:
            self._add(
                [
                    (
                        DecisionTreeRegressor(maxDepth=0)._fit_java(
                            self._residuals.train
                        ),
                        1.0,
                    )
                ]
            )
        self._add(
            _fit_tree_block(
                self._residuals, self._params, n_trees, n_before=len(self._terms) - 1
            )
        )

    def _add(self, block: list[WeightedTree]) -> None:
        self._residuals.subtract(block)
        self._terms += block

    def model(self, n_trees: int) -> GBTRegressionModel:
        """Build a model from the mean and the first ``n_trees`` trees."""
        return GBTRegressionModel(
            _build_gbt_model(self._params.uid, self._terms[: n_trees + 1])
        )


class _Residuals:
    """Tracks residuals during boosting. The ``label`` column of ``train`` holds the current residual.

    The examples are cached on the executors. Lost partitions are reloaded from a checkpoint in the shared folder.
    """

    def __init__(self, examples: DataFrame):
        self._spark = examples.sparkSession
        self._stored = checkpointed(examples).persist()
        self._stored_errors: list[Errors] = []
        self._unstored: list[WeightedTree] = []
        self._has_validation = not self._stored.filter("not is_train").isEmpty()
        self.train = self._stored.filter("is_train")

    def subtract(self, block: Sequence[WeightedTree]) -> None:
        """Subtract a block's predictions from the labels."""
        self._unstored += block
        scored_df = DataFrame(
            _build_gbt_model("unstored", self._unstored).transform(self._stored._jdf),
            self._spark,
        )
        residuals_df = scored_df.selectExpr(
            "features", "label - prediction as label", "is_train"
        )
        if len(self._unstored) >= CHECKPOINT_TREES:
            errors = self.errors()
            residuals_df = checkpointed(residuals_df).persist()
            self.close()
            self._stored, self._stored_errors, self._unstored = residuals_df, errors, []
        self.train = residuals_df.filter("is_train")

    def errors(self) -> list[Errors]:
        """Return the errors after each tree. All trees since the last checkpoint are evaluated in one pass."""
        if not self._unstored:
            return self._stored_errors
        model = _build_gbt_model("unstored", self._unstored)

        def evaluate_mae(condition: str) -> list[float]:
            return list(
                model.evaluateEachIteration(
                    self._stored.filter(condition)._jdf, "absolute"
                )
            )

        train_mae, val_mae = run_concurrently(
            self._spark,
            lambda: evaluate_mae("is_train"),
            lambda: (
                evaluate_mae("not is_train") if self._has_validation else repeat(None)
            ),
        )
        return [*self._stored_errors, *zip(train_mae, val_mae, strict=False)]

    def close(self) -> None:
        """Unpersist the cached data and delete the checkpoint."""
        drop_checkpoint(self._stored.unpersist())


def _fit_tree_block(
    residuals: _Residuals, params: GBTRegressor, n_trees: int, n_before: int
) -> list[WeightedTree]:
    """Fit the next block of trees as a random forest."""
    train_df = residuals.train
    if params.getLossType() == "absolute":
        mae = train_df.agg(deterministic_sum("abs(label)") / F.count("*")).first()[0]
        train_df = train_df.withColumn("label", F.signum("label") * mae)
    gbt_params = {
        param.name: value for param, value in params.extractParamMap().items()
    }
    shared_params = {
        name: value
        for name, value in gbt_params.items()
        if hasattr(RandomForestRegressor, name)
    }
    overrides = {"numTrees": n_trees, "seed": params.getSeed() + n_before}
    forest = RandomForestRegressor(
        **shared_params | overrides, bootstrap=False
    )._fit_java(train_df)
    return [(tree, params.getStepSize()) for tree in forest.trees()]


def _build_gbt_model(uid: str, weighted_trees: Sequence[WeightedTree]) -> JavaObject:
    """Build a native Spark GBT model that can be saved, loaded and applied like any other."""
    jvm = SparkSession.active().sparkContext._jvm
    to_java_array = GBTRegressionModel._new_java_array
    regression, (trees, weights) = jvm.org.apache.spark.ml.regression, zip(
        *weighted_trees, strict=True
    )
    java_trees = to_java_array(list(trees), regression.DecisionTreeRegressionModel)
    return regression.GBTRegressionModel(
        uid,
        java_trees,
        to_java_array(list(weights), jvm.double),
        trees[0].numFeatures(),
    )
