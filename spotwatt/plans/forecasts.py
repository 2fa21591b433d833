"""Queries that forecast prices from price history: baselines, linear models and multi-step strategies."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotwatt.jobs import forecast_ahead, train_strategy
from spotwatt.models import baselines, linear, multi_step, robust, step_models
from spotwatt.operators import feeds, grid, history, metrics
from spotwatt.operators.frames import join_dimension
from spotwatt.operators.guards import warn_about
from spotwatt.operators.selection import in_split, split_label
from spotwatt.operators.series import Series
from spotwatt.plans import inputs
from spotwatt.plans.inputs import DEFAULTS
from spotwatt.runtime import materialise
from spotwatt.settings import LOAD, PRICE, STRATEGIES, ZONE, ForecastSettings, Settings
from spotwatt.sources.tables import Tables
from spotwatt.storage.workspace import Workspace

_SPLITS = DEFAULTS.splits
_HORIZON = DEFAULTS.evaluation.horizon
_RIDGE_SETTINGS = replace(DEFAULTS, model=step_models.POOLED_RIDGE)
_ERROR_METRICS = [f"{metrics.FORMULAS[name]} as {name}" for name in ("mae", "rmse")]


def _with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_label("ts", _SPLITS))


def _lagged_prices(
    tables: Tables, periods: Sequence[int]
) -> tuple[DataFrame, list[str], Series]:
    """Return the materialised training and validation rows with no null lags, the lag column names, and the series.

    The ``level`` column holds the zone's minimum absolute price.
    """
    prices_df, series = inputs.prices(tables)
    lags = history.lags(PRICE, periods)
    with_level_df = series.aggregate(
        prices_df.filter(~in_split("test", _SPLITS)),
        totals={"level": ("min", f"abs({PRICE})")},
    )
    lagged_df = _with_split(lags.add_to(with_level_df, series).dropna())
    return (
        materialise(lagged_df.withColumnRenamed(PRICE, "actual"), "lags"),
        list(lags.outputs),
        series,
    )


def baseline_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each held-out price as its zone's last training price."""
    prices_df = _with_split(
        feeds.get_current_prices(Tables(spark, data_dir)["price_feed"])
    )
    return baselines.persistence(prices_df).selectExpr(
        ZONE, "ts", "split", f"{PRICE} as actual", "prediction"
    )


def baseline_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each held-out price by repeating its zone's last training week."""
    prices_df, series = inputs.prices(Tables(spark, data_dir))
    forecasts_df = baselines.naive_forecasts(_with_split(prices_df), series)
    return forecasts_df.selectExpr(
        ZONE, "ts", "split", f"{PRICE} as actual", "seasonal_naive as prediction"
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's validation errors for the three naive baselines, starting from the raw feeds."""
    aligned_df, series = inputs.read_prices_and_loads(Tables(spark, data_dir))
    filled_df = grid.fill_gaps(
        aligned_df, series, [PRICE, LOAD], drop_unfilled=True
    ).select(ZONE, "ts", PRICE)
    numbered_df = series.aggregate(
        filled_df.filter(~in_split("test", _SPLITS)), {"row": ("sum", "1")}
    )
    post_warmup_df = numbered_df.filter(
        f"row > {max(DEFAULTS.features.lag_periods)}"
    ).drop("row")
    forecasts_df = baselines.naive_forecasts(
        materialise(_with_split(post_warmup_df), "series"), series
    )
    return (
        forecasts_df.filter("n_train is not null")
        .withColumnRenamed(PRICE, "actual")
        .unpivot(
            [ZONE, "n_train", "actual"],
            list(baselines.BASELINES),
            "model",
            "prediction",
        )
        .groupBy(ZONE, "model", "n_train")
        .agg(F.count("*").alias("n_val"), *map(F.expr, _ERROR_METRICS))
    )


def fit_ridge_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on price lags for each zone and return its coefficients and validation MAE."""
    lagged_df, features, _ = _lagged_prices(
        Tables(spark, data_dir), DEFAULTS.features.lag_periods
    )
    models_df = linear.fit_ridge(
        lagged_df.filter("split = 'train'"), [ZONE], features, "actual", around="level"
    )
    predictions_df = join_dimension(lagged_df, models_df, [ZONE]).withColumn(
        "prediction", linear.linear_prediction(features)
    )
    metrics_df = predictions_df.groupBy(
        ZONE, "intercept", *linear.weight_columns(features)
    ).agg(*metrics.split_sizes(), metrics.metric_in_split("mae", "val"))
    return metrics_df.select(
        ZONE,
        "n_train",
        "n_val",
        "intercept",
        *(f"w_{name}" for name in features),
        "val_mae",
    )


def loss_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare squared, absolute and Huber loss by fitting per-zone regressions on three price lags."""
    lagged_df, features, series = _lagged_prices(Tables(spark, data_dir), (1, 24, 168))
    models_df = materialise(
        robust.fit_per_loss(
            lagged_df.filter("split = 'train'"), series, features, "actual"
        ),
        "fits",
    )
    warn_about(
        models_df.filter("not converged").select(ZONE, "loss"), "fits haven't converged"
    )
    predictions_df = join_dimension(lagged_df, models_df, [ZONE]).withColumn(
        "prediction", linear.linear_prediction(features)
    )
    metrics_df = predictions_df.groupBy(
        ZONE, "loss", "intercept", *linear.weight_columns(features)
    ).agg(
        *metrics.split_sizes(),
        F.avg(F.when(F.expr("split = 'train'"), robust.loss_expr(metrics.ERROR))).alias(
            "train_loss"
        ),
        metrics.metric_in_split("mae", "val"),
    )
    return metrics_df.select(
        ZONE,
        "loss",
        "n_train",
        "intercept",
        *(f"w_{name}" for name in features),
        "train_loss",
        "val_mae",
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a linear regression on the 24-hour price lag with an expanding window, and return monthly errors."""
    lagged_df = (
        history.lags(PRICE, [24])
        .add_to(*inputs.prices(Tables(spark, data_dir)))
        .dropna()
    )
    predictions_df = linear.monthly_backtest(
        lagged_df.withColumnRenamed(PRICE, "actual"), [ZONE], "lag_24h", "actual"
    )
    return predictions_df.groupBy(ZONE, "fold_start", "n_train").agg(
        F.count("*").alias("n_test"),
        *map(F.expr, _ERROR_METRICS),
        F.expr("avg(abs(actual - lag_24h)) as naive_mae"),
    )


def coarse_resolution_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily and weekly mean prices one step ahead, with one ridge regression per zone and resolution."""
    keys = ["resolution", ZONE]
    resampled_df = feeds.resample_prices(
        feeds.get_current_prices(Tables(spark, data_dir)["price_feed"])
    )
    period_window = Window.partitionBy(*keys).orderBy(
        "period_start"
    )  # Small partitions: at most one row per day
    split_expr = f"""case when period_start + if(resolution = 'weekly', 7, 1) <= date'{_SPLITS.train_end}' then 'train'
        when period_start < date'{_SPLITS.val_end}' then 'val' else 'test' end"""
    previous_price, first_price = (
        window_fn("mean_price").over(period_window) for window_fn in (F.lag, F.first)
    )
    lagged_df = resampled_df.withColumns(
        {"x": previous_price, "level": first_price, "split": F.expr(split_expr)}
    ).dropna()
    models_df = linear.fit_ridge(
        lagged_df.filter("split = 'train'"), keys, ["x"], "mean_price", around="level"
    )
    holdout_df = join_dimension(
        lagged_df.filter("split <> 'train'"), models_df, keys
    ).withColumnRenamed("mean_price", "actual")
    predictions_df = holdout_df.withColumn(
        "prediction", linear.linear_prediction(["x"])
    )
    return predictions_df.select(*keys, "period_start", "split", "actual", "prediction")


def direct_multi_step_forecast(
    spark: SparkSession, data_dir: str, horizon: int = _HORIZON
) -> DataFrame:
    """Forecast ``horizon`` hours from each test origin, with a separate model for each step."""
    return multi_step.forecast_test_split(
        *inputs.prices(Tables(spark, data_dir)), "direct", horizon, _SPLITS
    )


def shared_multi_step_forecast(
    spark: SparkSession, data_dir: str, horizon: int = _HORIZON
) -> DataFrame:
    """Forecast ``horizon`` hours from each test origin, with a single model that uses the step as a feature."""
    return multi_step.forecast_test_split(
        *inputs.prices(Tables(spark, data_dir)), "shared", horizon, _SPLITS
    )


def strategy_comparison_job(
    spark: SparkSession, data_dir: str, settings: Settings = _RIDGE_SETTINGS
) -> DataFrame:
    """Train every forecast strategy on the same examples and return the per-step errors logged for each run."""
    workspace = Workspace.scratch(spark)
    prices_df, series = inputs.prices(Tables(spark, data_dir))
    examples = multi_step.build_step_examples(
        prices_df, series, settings.evaluation.horizon, settings.splits
    )
    variants = [
        replace(settings, forecast=ForecastSettings(strategy=strategy))
        for strategy in STRATEGIES
    ]
    run_ids = [
        train_strategy.record(examples, workspace, variant, PRICE)
        for variant in variants
    ]
    return train_strategy.get_step_errors(workspace.registry, run_ids)


def forecast_ahead_job(
    spark: SparkSession, data_dir: str, settings: Settings = _RIDGE_SETTINGS
) -> DataFrame:
    """Train and save multi-step models, then reload them to forecast the hours after each zone's latest price.

    Defaults to the direct strategy (one model per step) unless the settings specify a multi-step strategy.
    """
    workspace = Workspace.scratch(spark)
    if settings.forecast.strategy == "single_step":
        settings = replace(settings, forecast=ForecastSettings(strategy="direct"))
    workspace.features(settings).write(
        inputs.build_price_features(Tables(spark, data_dir), settings.features)
    )
    train_strategy.run(workspace, settings)
    return forecast_ahead.run(workspace, settings).drop("run_id")


def recursive_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day recursively from each 23:00 after the training split.

    Uses each zone's latest stored price lag model.
    """
    tables = Tables(spark, data_dir)
    periods = DEFAULTS.features.lag_periods
    models_df = multi_step.get_latest_lag_models(tables["model_runs"], periods)
    return multi_step.forecast_day_ahead_recursively(
        feeds.get_current_prices(tables["price_feed"]),
        models_df,
        periods,
        _SPLITS.train_end,
    )
