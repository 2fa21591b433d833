"""Train a forecast strategy, save its models, and log one run with overall and per-step error metrics."""

import logging
import uuid
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.jobs import tracking
from spotwatt.jobs.experiments import ALL_ZONES
from spotwatt.models import multi_step, step_models
from spotwatt.operators import metrics
from spotwatt.operators.catalog import get_target_name
from spotwatt.operators.runs import logged_value
from spotwatt.operators.series import Series
from spotwatt.runtime import write_parquet
from spotwatt.settings import ZONE, FeatureSelection, Settings, require_known
from spotwatt.storage.run_registry import RunRegistry
from spotwatt.storage.workspace import Workspace

log = logging.getLogger(__name__)

OUTPUT = "strategies"
MODELS = "models"

_ERROR_METRICS = {
    "n_rows": "double(count(*))",
    "mae": metrics.FORMULAS["mae"],
    "rmse": metrics.FORMULAS["rmse"],
    "naive_mae": "avg(abs(actual - latest))",
}
_STEP = "_step_"


def run(workspace: Workspace, settings: Settings) -> DataFrame:
    """Train the configured strategy on the stored feature table's target and return per-step error metrics.

    The model type comes from the settings. Model inputs are derived from the target's own history, since the
    table's other features aren't available over the forecast horizon.
    """
    _validate_params(settings)
    if settings.selection != FeatureSelection():
        log.warning(
            "multi-step strategies take their inputs from the target's history, and ignore [selection]"
        )
    features_df = workspace.features(settings).open()
    target = get_target_name(features_df)
    series = Series((ZONE,)).measured(features_df)
    labelled_df = features_df.dropna(subset=[target])
    examples_df = multi_step.build_step_examples(
        labelled_df, series, settings.evaluation.horizon, settings.splits, target
    )
    return get_step_errors(
        workspace.registry, [record(examples_df, workspace, settings, target)]
    )


def record(
    examples_df: DataFrame, workspace: Workspace, settings: Settings, target: str
) -> str:
    """Fit the configured strategy, log the run and return its id. Per-step metrics are named like ``mae_step_3``.

    The run pools all zones and is never promoted, since a champion model predicts a single row from its features.
    """
    strategy = settings.forecast.strategy
    params = _validate_params(settings)
    output = workspace.output(f"{OUTPUT}/{strategy}")
    with output.new_version(
        run_id=uuid.uuid4().hex, target=target, horizon=settings.evaluation.horizon
    ) as version:
        models_path = output.files.absolute(version.path(MODELS))
        models = step_models.fit_steps(examples_df, strategy, settings.model)
        models.save(workspace.spark, models_path)
        errors_df = (
            models.predict(examples_df)
            .groupingSets(
                [["split", "horizon_step"], ["split"]], "split", "horizon_step"
            )
            .agg(
                *(
                    F.expr(f"{formula} as {name}")
                    for name, formula in _ERROR_METRICS.items()
                )
            )
        )
        metrics_df = write_parquet(errors_df, version.path("errors")).unpivot(
            ["split", "horizon_step"], None, "k", "v"
        )
        metric_struct = f"struct(concat_ws('{_STEP}', k, horizon_step) as k, split, v)"
        split_size_exprs = [
            f"coalesce(bigint(max(v) filter (where k = 'n_rows' and split = '{split}')), 0) as n_{split}"
            for split in ("train", "val", "test")
        ]
        summary_df = metrics_df.selectExpr(
            f"collect_list({metric_struct}) filter (where split <> 'train') as run_metrics",
            *split_size_exprs,
        )
        feature_params = {"n_features": len(models.inputs), "features": models.inputs}
        model_metadata = {
            "model_type": settings.model.kind,
            "models_path": models_path,
            **feature_params,
        }
        run_columns = {
            "run_id": F.lit(version.facts["run_id"]),
            ZONE: F.lit(ALL_ZONES),
            "start_time": workspace.registry.next_start_time(),
            "promoted": F.lit(False),
            "tags": tracking.as_entries(
                {"run_name": strategy, **settings.tracking.tags}
            ),
            "params": tracking.as_entries(
                model_metadata, params, tracking.experiment_params(settings, strategy)
            ),
        }
        workspace.registry.add(summary_df.withColumns(run_columns), settings.tracking)
    return version.facts["run_id"]


def _validate_params(settings: Settings) -> dict[str, Any]:
    model = settings.model
    inputs = step_models.get_regressor_inputs(settings.forecast.strategy)
    require_known(
        "base feature", [model.base_feature] if model.base_feature else [], inputs
    )
    return {} if step_models.is_pooled_ridge(model) else tracking.checked_params(model)


def get_step_errors(registry: RunRegistry, run_ids: list[str]) -> DataFrame:
    """Return the error metrics of the given runs, with one row per strategy, held-out split and horizon step."""
    runs_df = registry.runs().filter(F.col("run_id").isin(run_ids))
    run_params_df = runs_df.select(
        "run_id",
        logged_value("params", "temporal_strategy").alias("temporal_strategy"),
        logged_value("params", "n_rows_train").cast("bigint").alias("n_train"),
    )
    step_metrics_df = (
        registry.metrics()
        .join(run_params_df, "run_id")
        .filter(F.col("metric").contains(_STEP))
    )
    step = F.substring_index("metric", _STEP, -1).cast("int").alias("horizon_step")
    metric_exprs = [
        F.expr(
            f"max(if(startswith(metric, '{name}{_STEP}'), metric_value, null)) as {name}"
        )
        for name in _ERROR_METRICS
    ]
    errors_df = step_metrics_df.groupBy(
        "temporal_strategy", "split", step, "n_train"
    ).agg(*metric_exprs)
    return errors_df.withColumn("n_rows", F.col("n_rows").cast("bigint"))
