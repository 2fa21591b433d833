"""Fit a single Spark ML regressor across all zones. Input rows have a target, features and a ``split`` column."""

import importlib
import inspect
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.errors import EmptyDataError, SettingsError
from spotwatt.models import binned
from spotwatt.models.boosting import LearningCurve, fit_boosted_trees
from spotwatt.runtime import (
    is_large_training_set,
    checkpointed,
    drop_checkpoint,
    get_task_count,
)
from spotwatt.settings import PRICE, ZONE, ModelSettings, require_known

SEED = 42
MAX_TREES = 1_500
# Regressor aliases and their default params, which settings can override. A tree without splits predicts the mean.
PRESETS = {
    "mean": (DecisionTreeRegressor, {"maxDepth": 0}),
    "ridge": (
        LinearRegression,
        {"regParam": 0.01, "elasticNetParam": 0.0, "solver": "normal"},
    ),
    "random_forest": (
        RandomForestRegressor,
        {"numTrees": 20, "maxDepth": 6, "seed": SEED},
    ),
    "boosted_trees": (
        GBTRegressor,
        {
            "lossType": "squared",
            "maxIter": MAX_TREES,
            "maxDepth": 6,
            "stepSize": 0.05,
            "subsamplingRate": 0.8,
            "featureSubsetStrategy": "0.8",
            "seed": SEED,
        },
    ),
}


@dataclass(frozen=True)
class Regressor:
    """A fitted model whose input columns and base feature are saved and loaded with it."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> "Regressor":
        """Load a saved model from a folder."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new folder."""
        self.pipeline.save(path)

    @property
    def inputs(self) -> list[str]:
        """The feature columns, in the order of the model's input vector."""
        return self.pipeline.stages[0].getInputCols()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Every row must have all input features."""
        return self.pipeline.transform(df).drop("features")

    def importances(self) -> dict[str, float] | None:
        """Return each feature's share of the total split gain, or None for a model without tree splits."""
        model = self.pipeline.stages[1]
        if not hasattr(type(model), "featureImportances") or model.getMaxDepth() == 0:
            return None
        return dict(
            zip(self.inputs, model.featureImportances.toArray().tolist(), strict=True)
        )


def make_estimator(settings: ModelSettings) -> Estimator:
    """Create the configured estimator, rejecting unknown model names and params."""
    if "." in settings.kind:
        estimator_cls = _import_estimator(settings.kind)
        default_params = {}
    else:
        require_known("model", [settings.kind], PRESETS)
        estimator_cls, default_params = PRESETS[settings.kind]
    try:
        estimator = estimator_cls(**{**default_params, **settings.params})
    except TypeError as error:
        raise SettingsError(
            f"{settings.kind} doesn't accept its params: {error}"
        ) from error
    if isinstance(estimator, GBTRegressor):
        if not 1 <= estimator.getMaxIter() <= MAX_TREES:
            raise SettingsError(
                f"maxIter must lie between 1 and {MAX_TREES}, got {estimator.getMaxIter()}"
            )
        if not 0 < estimator.getStepSize() * settings.block_trees <= 1:
            raise SettingsError(
                "stepSize times block_trees must lie in (0, 1], or a block overshoots its residuals"
            )
    return estimator


def get_effective_params(settings: ModelSettings) -> dict:
    """Return the preset's default params merged with the overrides in the settings."""
    return {**PRESETS.get(settings.kind, (None, {}))[1], **settings.params}


def _import_estimator(path: str) -> type[Estimator]:
    module_name, _, class_name = path.rpartition(".")
    try:
        estimator_cls = getattr(importlib.import_module(module_name), class_name)
    except (ImportError, AttributeError) as error:
        raise SettingsError(f"unknown model: {path}") from error
    if not (inspect.isclass(estimator_cls) and issubclass(estimator_cls, Estimator)):
        raise SettingsError(f"{path} isn't a Spark ML estimator")
    return estimator_cls


def fit_regressor(
    df: DataFrame, features: Sequence[str], settings: ModelSettings, target: str = PRICE
) -> Regressor:
    """Fit a regressor on the training rows. Validation rows are used only to select the number of boosted trees."""
    estimator = make_estimator(settings)
    if isinstance(estimator, GBTRegressor):
        return boost_with_early_stopping(df, features, settings, target)[0]
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    labels = _labels(features, target, settings.base_feature)
    train_df = df.filter("split = 'train'")
    examples = checkpointed(
        _prepare_examples(
            train_df, assembler, labels, _require_training_rows(train_df.count())
        )
    )
    try:
        return _build_regressor(
            assembler, estimator.fit(examples), settings.base_feature
        )
    finally:
        drop_checkpoint(examples)


def boost_with_early_stopping(
    df: DataFrame, features: Sequence[str], settings: ModelSettings, target: str = PRICE
) -> tuple[Regressor, LearningCurve]:
    """Boost until ``patience`` trees improve validation MAE by at most ``min_gain``, and keep the best model."""
    params = make_estimator(settings)
    if not isinstance(params, GBTRegressor):
        raise SettingsError(f"{settings.kind} isn't a boosted model")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_val_df = df.filter("split <> 'test'")
    labels = _labels(features, target, settings.base_feature)
    totals = binned.compute_label_totals(train_val_df.select(*labels))
    n_train = _require_training_rows(totals.n_train)
    if is_large_training_set(
        df.sparkSession, n_train
    ) and binned.supports_binned_training(params, len(features), settings.block_trees):
        model, curve = fit_boosted_trees(
            _prepare_keyed_examples(train_val_df, features, labels),
            params,
            settings,
            totals,
        )
    else:
        model, curve = fit_boosted_trees(
            _prepare_examples(train_val_df, assembler, labels, n_train),
            params,
            settings,
        )
    return _build_regressor(assembler, model, settings.base_feature), curve


def _build_regressor(
    assembler: VectorAssembler, model: Transformer, base_feature: str | None
) -> Regressor:
    """Build a pipeline from the fitted stages, adding the base feature, if any, back to the prediction."""
    if base_feature is None:
        return Regressor(PipelineModel([assembler, model]))
    add_base_sql = f"select * except (prediction), prediction + double({base_feature}) as prediction from __THIS__"
    return Regressor(
        PipelineModel([assembler, model, SQLTransformer(statement=add_base_sql)])
    )


def _labels(
    features: Sequence[str], target: str, base_feature: str | None
) -> list[Column]:
    require_known("base feature", [base_feature] if base_feature else [], features)
    label_sql = (
        f"double({target}) - double({base_feature})"
        if base_feature
        else f"double({target})"
    )
    return [F.expr(f"{label_sql} as label"), F.expr("split = 'train' as is_train")]


def _require_training_rows(n_train: int) -> int:
    if not n_train:
        raise EmptyDataError("no training row has the target and all selected features")
    return n_train


def _prepare_examples(
    df: DataFrame, assembler: VectorAssembler, labels: Sequence[Column], n_train: int
) -> DataFrame:
    """Assemble feature vectors with deterministic partitioning that depends only on the training rows.

    Row sampling is seeded per partition, so fixed partitioning and ordering make a fit reproducible
    regardless of the source files or the number of cores.
    """
    n_partitions = get_task_count(df.sparkSession, n_train, fewest_rows=2_000)
    projected_df = df.select(
        ZONE, "ts", F.struct(*labels).alias("_labels"), *assembler.getInputCols()
    )
    partitioned_df = projected_df.repartition(
        n_partitions, ZONE, "ts"
    ).sortWithinPartitions(ZONE, "ts")
    return assembler.transform(partitioned_df).select("features", "_labels.*")


def _prepare_keyed_examples(
    df: DataFrame, features: Sequence[str], labels: Sequence[Column]
) -> DataFrame:
    """Select the labels, a hashed sampling key and the features, without repartitioning."""
    feature_cols = [
        F.col(name).cast("double").alias(f"feature{i}")
        for i, name in enumerate(features)
    ]
    return df.select(*labels, F.xxhash64(ZONE, "ts").alias("key"), *feature_cols)
