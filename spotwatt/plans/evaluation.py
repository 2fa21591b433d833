"""Queries that evaluate each zone's champion model and the predictions logged by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.jobs import evaluate
from spotwatt.models.scoring import Champions
from spotwatt.operators import calendar, metrics, residuals
from spotwatt.operators.selection import in_split
from spotwatt.operators.series import Series
from spotwatt.plans import inputs
from spotwatt.plans.inputs import DEFAULTS
from spotwatt.runtime import run_concurrently, write_parquet
from spotwatt.settings import ZONE
from spotwatt.sources.tables import Tables
from spotwatt.storage.workspace import Workspace

_EVALUATION_SETTINGS = DEFAULTS.evaluation


def _get_features_and_champions(tables: Tables) -> tuple[DataFrame, Champions]:
    features_df, champions = run_concurrently(
        tables.spark,
        lambda: inputs.build_feature_rows(tables),
        lambda: Champions(tables["model_runs"]),
    )
    return features_df, champions


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register previous runs, evaluate each zone's champion on the test split, and return its status and metrics."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.scratch(spark)
    run_concurrently(
        spark,
        lambda: workspace.features(DEFAULTS).write(inputs.build_feature_rows(tables)),
        lambda: workspace.registry.add(tables["model_runs"]),
    )
    return spark.read.parquet(evaluate.run(tables, workspace, DEFAULTS).path("summary"))


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full feature table with the champion models, then write and return the predictions."""
    tables = Tables(spark, data_dir)
    return evaluate.score(
        *_get_features_and_champions(tables),
        tables["market_zones"],
        Workspace.scratch(spark)
    )


def champion_residual_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each champion's test error by calendar category, price quantile and price direction."""
    features_df, champions = _get_features_and_champions(Tables(spark, data_dir))
    predictions_df = champions.score_table(
        features_df, _EVALUATION_SETTINGS.breakdown_columns
    ).filter(in_split("test", DEFAULTS.splits))
    with Workspace.scratch(spark).output(evaluate.OUTPUT).new_version() as version:
        stored_df = write_parquet(predictions_df, version.path("predictions"))
        return evaluate.write_breakdown(
            stored_df, Series((ZONE,)), _EVALUATION_SETTINGS, version, "test"
        )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, sMAPE and R-squared for each logged run and split."""
    predictions_df = inputs.read_logged_predictions(Tables(spark, data_dir))
    return metrics.compute_metrics(
        predictions_df, Series(("run_id", "split")), list(metrics.FORMULAS)
    )


def scaled_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rMAE and MASE for each logged run and split, relative to a weekly seasonal naive forecast."""
    tables = Tables(spark, data_dir)
    period = _EVALUATION_SETTINGS.naive_period

    def compute_train_scale() -> DataFrame:
        prices_df, series = inputs.prices(tables)
        return metrics.compute_mase_scale(
            prices_df.filter(in_split("train", DEFAULTS.splits)), series, period
        )

    predictions_df = inputs.read_logged_predictions(tables, ZONE)
    run_series = inputs.measure_prediction_series(tables, ZONE)
    metrics_df = metrics.compute_metrics(
        predictions_df,
        run_series,
        ["mae", "rmae", "mase"],
        naive_period=period,
        train_scale=compute_train_scale,
    )
    return metrics_df.drop("n_rows")


def diebold_mariano_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each run's errors on the test split differ significantly from those of its zone's earliest run."""
    tables = Tables(spark, data_dir)
    predictions_df = inputs.read_logged_predictions(tables).filter("split = 'test'")
    return metrics.diebold_mariano(
        predictions_df, tables["model_runs"], _EVALUATION_SETTINGS.horizon
    )


def residuals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean absolute residual by hour, day of week, month and holiday flag."""
    tables = Tables(spark, data_dir)
    distances_df = calendar.compute_holiday_distances(
        tables["run_predictions"], tables["market_zones"], tables["holiday_rules"]
    )
    with_calendar_df = calendar.add_calendar(
        inputs.read_logged_predictions(tables, ZONE), distances_df
    )
    return residuals.by_category(
        with_calendar_df, ["run_id", "split"], _EVALUATION_SETTINGS.breakdown_columns
    )


def residuals_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean absolute residual by exact price quintile."""
    tables = Tables(spark, data_dir)
    return residuals.by_quantile(
        inputs.read_logged_predictions(tables),
        inputs.measure_prediction_series(tables),
        _EVALUATION_SETTINGS.quantiles,
    )


def approx_residuals_by_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute residual by approximate price quintile, pooling all runs in each split."""
    predictions_df = inputs.read_logged_predictions(Tables(spark, data_dir))
    return residuals.by_approximate_quantile(
        predictions_df, ["split"], _EVALUATION_SETTINGS.quantiles
    )


def residuals_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean absolute residual by price direction: rising, falling or flat."""
    tables = Tables(spark, data_dir)
    return residuals.by_direction(
        inputs.read_logged_predictions(tables), inputs.measure_prediction_series(tables)
    )


def residual_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's residuals over time, with their rolling mean and standard deviation."""
    tables = Tables(spark, data_dir)
    return residuals.compute_residual_band(
        inputs.read_logged_predictions(tables), inputs.measure_prediction_series(tables)
    )


def sample_week_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's actual prices, predictions and residuals for the sample week."""
    predictions_df = inputs.read_logged_predictions(Tables(spark, data_dir), ZONE).drop(
        "split"
    )
    return residuals.sample_week(predictions_df, _EVALUATION_SETTINGS.sample_week)
