"""Queries over the training run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.operators import metrics, runs
from spotwatt.operators.frames import union_by_name
from spotwatt.plans.evaluation import forecast_metrics
from spotwatt.plans.inputs import DEFAULTS
from spotwatt.runtime import run_concurrently, materialise
from spotwatt.sources.tables import Tables
from spotwatt.storage.workspace import Workspace

REPORT_SELECTIONS = {
    "all": {},
    "series": {"series": "B"},
    "experiment": {"series": "B", "exp_id": "EXP-010"},
}


def run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a comparison report of the latest runs overall, for one experiment series and for one experiment."""
    runs_df = Tables(spark, data_dir)["model_runs"]
    latest_runs_df = union_by_name(
        runs.select_report_runs(runs_df, tags=tags).withColumn("selection", F.lit(name))
        for name, tags in REPORT_SELECTIONS.items()
    )
    return runs.format_report(
        latest_runs_df, DEFAULTS.evaluation.metrics, ["selection"]
    )


def champion_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's champion model version and its expected input columns."""
    return runs.build_champion_registry(Tables(spark, data_dir)["model_runs"])


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each zone's runs by the primary metric, showing where another run outperforms the champion."""
    return runs.build_leaderboard(
        Tables(spark, data_dir)["model_runs"], DEFAULTS.evaluation.primary_metric
    )


def record_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register historical runs, upsert their recomputed metrics and return all stored metrics."""
    tables = Tables(spark, data_dir)
    registry = Workspace.scratch(spark).registry
    _, metrics_df = run_concurrently(
        spark,
        lambda: registry.add(tables["model_runs"]),
        lambda: materialise(forecast_metrics(spark, data_dir), "scores"),
    )
    return registry.record(metrics_df, list(metrics.FORMULAS))
