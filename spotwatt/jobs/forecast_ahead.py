"""Forecast the hours after each zone's latest observation using the saved models of a multi-step strategy."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError
from spotwatt.jobs import train_strategy
from spotwatt.models import multi_step, step_models
from spotwatt.operators.catalog import get_target_name
from spotwatt.runtime import write_parquet
from spotwatt.settings import ZONE, Settings
from spotwatt.storage.workspace import Workspace

log = logging.getLogger(__name__)

OUTPUT = "forecasts"


def run(workspace: Workspace, settings: Settings) -> DataFrame:
    """Write and return one forecast per zone and step, up to the horizon that the strategy was trained for.

    Forecast origins come from the current feature table, so new data needs no retraining. Zones with
    a week of history or less are skipped and written to ``skipped_zones``.
    """
    strategy = settings.forecast.strategy
    if strategy == "single_step":
        raise SettingsError("forecasting ahead needs the direct or the shared strategy")
    training = workspace.output(f"{train_strategy.OUTPUT}/{strategy}").current()
    models = step_models.load_steps(
        workspace.spark, training.path(train_strategy.MODELS)
    )
    features = workspace.features(settings).open()
    target = training.facts["target"]
    run_id = training.facts["run_id"]
    if get_target_name(features) != target:
        raise SettingsError(
            f"the {strategy} models forecast {target}, but the table's target is {get_target_name(features)}"
        )

    steps = multi_step.build_future_steps(
        features.dropna(subset=[target]), [ZONE], training.facts["horizon"], target
    )
    predictions = models.predict(steps).selectExpr(
        ZONE, "ts as origin_ts", "horizon_step", "label_ts as ts", "prediction"
    )
    with workspace.output(OUTPUT).new_version(run_id=run_id, target=target) as version:
        forecasts = write_parquet(
            predictions.withColumn("run_id", F.lit(run_id)), version.path("rows")
        )
        skipped_zones = (
            features.select(ZONE).distinct().join(forecasts, ZONE, "left_anti")
        )
        if n_skipped := write_parquet(
            skipped_zones, version.path("skipped_zones")
        ).count():
            log.warning("%d zones have too little history to be forecast", n_skipped)
    return forecasts
