"""Fit, save and load the models of a multi-step strategy for the configured model kind.

Ridge regressions, pooled or per zone, are fitted for all steps in a single aggregation. Other regressors are
fitted separately from a scratch table partitioned by model, so each fit reads only its own partition.

Both kinds predict every example that their strategy covers, falling back to the latest value where no model
was fitted.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.errors import StorageError
from spotwatt.models import multi_step, zone_ridge
from spotwatt.models.estimators import Regressor, fit_regressor
from spotwatt.operators.frames import union_by_name
from spotwatt.runtime import (
    run_concurrently,
    materialise,
    create_scratch_folder,
    write_parquet,
)
from spotwatt.settings import ZONE, ModelSettings
from spotwatt.storage.files import HadoopFiles

POOLED_RIDGE = ModelSettings("ridge")
# A single fit leaves the cluster idle between its short stages, but each concurrent fit holds its examples in memory.
MAX_CONCURRENT_MODELS = 8

_HEADER_FILE = "_steps.json"


@dataclass(frozen=True)
class LinearStepModels:
    """Linear models stored as one ``coefficients`` row per model, or per zone and model."""

    strategy: str
    coefficients: DataFrame

    @property
    def inputs(self) -> list[str]:
        """The feature columns, in the same order as the weights."""
        return multi_step.STRATEGY_INPUTS[self.strategy]

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the strategy's examples with a ``prediction`` column."""
        return multi_step.predict_steps(examples, self.coefficients, self.strategy)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the models to a new folder."""
        write_parquet(self.coefficients, folder)
        _write_header(spark, folder, strategy=self.strategy)


@dataclass(frozen=True)
class RegressorStepModels:
    """Spark ML regressors pooled across zones, one for each model ID that had training examples."""

    strategy: str
    regressors: Mapping[int, Regressor]

    @property
    def inputs(self) -> list[str]:
        """The feature columns, in the order each regressor expects."""
        return get_regressor_inputs(self.strategy)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the strategy's examples with a ``prediction`` column."""
        strategy_examples = _write_partitioned_by_model(examples, self.strategy)
        predictions = [
            regressor.predict(strategy_examples.filter(f"model = {model_id}"))
            for model_id, regressor in self.regressors.items()
        ]
        unmatched = strategy_examples.filter(
            ~F.col("model").isin(list(self.regressors))
        )
        return union_by_name(
            [*predictions, unmatched.withColumn("prediction", F.col("latest"))]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the models to a new folder."""
        _for_each_model(
            spark,
            self.regressors,
            lambda model_id: self.regressors[model_id].save(f"{folder}/{model_id}"),
        )
        _write_header(
            spark, folder, strategy=self.strategy, regressors=list(self.regressors)
        )


StepModels = LinearStepModels | RegressorStepModels


def get_regressor_inputs(strategy: str) -> list[str]:
    """Return the strategy's features plus the origin's ``latest`` value, the natural base feature for any step."""
    return list(dict.fromkeys([*multi_step.STRATEGY_INPUTS[strategy], "latest"]))


def is_pooled_ridge(settings: ModelSettings) -> bool:
    """Return whether the settings specify a plain ridge regression, which needs no Spark ML estimator."""
    return (
        settings.kind == POOLED_RIDGE.kind
        and not settings.params
        and not settings.base_feature
    )


def fit_steps(
    examples: DataFrame, strategy: str, settings: ModelSettings
) -> StepModels:
    """Fit a strategy on the training split. The validation split is used only for early stopping in boosting."""
    if is_pooled_ridge(settings):
        return LinearStepModels(
            strategy,
            materialise(multi_step.fit_strategy(examples, strategy), "coefficients"),
        )
    if settings.kind == zone_ridge.KIND:
        return LinearStepModels(strategy, _fit_per_zone(examples, strategy, settings))
    return RegressorStepModels(strategy, _fit_regressors(examples, strategy, settings))


def load_steps(spark: SparkSession, folder: str) -> StepModels:
    """Load saved multi-step models from a folder."""
    files = HadoopFiles(spark, folder)
    if not files.exists(f"{folder}/{_HEADER_FILE}"):
        raise StorageError(f"there are no complete multi-step models at {folder}")
    header = json.loads(files.read_text(f"{folder}/{_HEADER_FILE}"))
    if "regressors" not in header:
        return LinearStepModels(header["strategy"], spark.read.parquet(folder))
    regressors = _for_each_model(
        spark,
        header["regressors"],
        lambda model_id: Regressor.load(f"{folder}/{model_id}"),
    )
    return RegressorStepModels(header["strategy"], regressors)


def _for_each_model(
    spark: SparkSession, model_ids: Iterable[int], action: Callable[[int], Any]
) -> dict[int, Any]:
    results = {}
    for batch in batched(model_ids, MAX_CONCURRENT_MODELS):
        results |= zip(
            batch,
            run_concurrently(spark, *(partial(action, model_id) for model_id in batch)),
            strict=True,
        )
    return results


def _write_header(spark: SparkSession, folder: str, **fields) -> None:
    """Write the header file. It marks the folder as complete, so it must be written last."""
    HadoopFiles(spark, folder).write_text(
        f"{folder}/{_HEADER_FILE}", json.dumps(fields)
    )


def _fit_per_zone(
    examples: DataFrame, strategy: str, settings: ModelSettings
) -> DataFrame:
    """Fit a ridge regression per zone and model by using the pair as a composite zone key."""
    features = multi_step.STRATEGY_INPUTS[strategy]
    keyed_examples = multi_step.select_strategy_examples(examples, strategy).withColumn(
        ZONE, F.struct(ZONE, "model")
    )
    coefficients = zone_ridge.fit_zone_ridge(
        keyed_examples, features, settings, "actual"
    ).coefficients
    weights = F.col("weights.weight").alias("weights")
    return coefficients.select(
        f"{ZONE}.*", "intercept", weights, F.lit(features).alias("input_columns")
    )


def _fit_regressors(
    examples: DataFrame, strategy: str, settings: ModelSettings
) -> dict[int, Regressor]:
    train_val_examples = _write_partitioned_by_model(
        examples.filter("split <> 'test'"), strategy
    )
    distinct_models = (
        train_val_examples.filter("split = 'train'").select("model").distinct()
    )  # At most one row per step.
    model_ids = sorted(row.model for row in distinct_models.collect())
    features = get_regressor_inputs(strategy)
    # Reproducible fits need a unique (zone, ts) key. A shared model sees each origin once per step, so add the step.
    keyed_examples = train_val_examples.withColumn(ZONE, F.struct(ZONE, "horizon_step"))
    return _for_each_model(
        keyed_examples.sparkSession,
        model_ids,
        lambda model_id: fit_regressor(
            keyed_examples.filter(f"model = {model_id}"), features, settings, "actual"
        ),
    )


def _write_partitioned_by_model(examples: DataFrame, strategy: str) -> DataFrame:
    folder = create_scratch_folder(examples.sparkSession, "steps")
    return write_parquet(
        multi_step.select_strategy_examples(examples, strategy),
        f"{folder}/rows",
        partition_by=["model"],
    )
