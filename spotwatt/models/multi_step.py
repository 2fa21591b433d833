"""Multi-step hourly forecasting with direct, shared and recursive strategies."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.calendar import is_weekend
from spotwatt.functions.numbers import finite_or_null
from spotwatt.functions.times import (
    DAY,
    HOUR,
    to_microseconds,
    utc_midnight,
    period_number,
    period_offset,
    shift_timestamp,
    utc_date,
    utc_hour,
)
from spotwatt.models.linear import fit_ridge, linear_prediction
from spotwatt.operators import history
from spotwatt.operators.feeds import filter_since
from spotwatt.operators.frames import with_columns_evaluated_once, join_dimension
from spotwatt.operators.runs import get_latest_runs
from spotwatt.operators.selection import in_split, split_label
from spotwatt.operators.series import Series
from spotwatt.runtime import materialise
from spotwatt.settings import PRICE, ZONE, Splits, require_at_least

DAY_ROWS, WEEK_ROWS = 24, 168

_SEASONAL_PERIODS = {"same_hour_of_day": DAY_ROWS, "same_hour_of_week": WEEK_ROWS}
_ORIGIN_FEATURES = ["lag_24h", "lag_168h", "rolling_mean_24h", "rolling_mean_168h"]
# Features for the typical level at the target hour. weekend_turn is 1 on Saturday and -1 on Monday.
_BASELINE_FEATURES = [
    "rolling_mean_24h",
    "rolling_mean_168h",
    "same_hour_of_day",
    "same_hour_of_week",
    "weekend_turn",
]
# In the shared model, the origin's deviation from each baseline decays to 1/e after this many hours.
_DECAY_HOURS = 6
_DECAY_FEATURES = {
    f"fading_{baseline}": f"exp(-horizon_step / {_DECAY_HOURS}) * (latest - {baseline})"
    for baseline in ("lag_24h", "lag_168h", "rolling_mean_24h", "same_hour_of_day")
}
_PER_STEP_FEATURES = ["latest", "lag_24h", "lag_168h", *_BASELINE_FEATURES]
STRATEGY_INPUTS = {
    "single_step": _PER_STEP_FEATURES,
    "direct": _PER_STEP_FEATURES,
    "shared": ["horizon_step", *_BASELINE_FEATURES, *_DECAY_FEATURES],
}


def add_targets(
    prices: DataFrame, keys: Sequence[str], horizon: int, column: str = PRICE
) -> DataFrame:
    """Add ``target_<H>``, the value exactly H hours later, for each step up to the horizon."""
    require_at_least("the horizon", 1, horizon)
    return history.add_values_at_offsets(
        prices, keys, column, {f"target_{step}": step for step in range(1, horizon + 1)}
    )


def add_targets_within_split(
    prices: DataFrame, keys: Sequence[str], horizon: int, splits: Splits
) -> DataFrame:
    """Add ``split`` and the targets. Targets in a later split than their origin are null to prevent leakage."""
    split_end = F.when(in_split("train", splits), utc_midnight(splits.train_end)).when(
        in_split("val", splits), utc_midnight(splits.val_end)
    )
    labelled = add_targets(prices, keys, horizon).withColumns(
        {
            "split": split_label("ts", splits),
            "_left": F.unix_micros(split_end) - F.unix_micros("ts"),
        }
    )
    target_exprs = [
        f"if(_left <= {to_microseconds(step * HOUR)}, null, target_{step}) as target_{step}"
        for step in range(1, horizon + 1)
    ]
    return labelled.selectExpr(*prices.columns, "split", *target_exprs)


def build_step_examples(
    df: DataFrame, series: Series, horizon: int, splits: Splits, target: str = PRICE
) -> DataFrame:
    """Build one example per forecast origin and step, with its ``split`` and ``actual`` label.

    Origins require a week of history. Features include the ``latest`` value, the lags and rolling means at the
    origin, and the latest values at the label's hour of day and hour of week. Examples whose label falls in a
    later split than their origin are dropped.
    """
    require_at_least("the horizon", 1, horizon)
    values = df.select(*series.keys, "ts", F.col(target).alias("latest"))
    series, target_offsets = series.measured(values), {
        f"target_{step}": to_microseconds(step * HOUR) for step in range(1, horizon + 1)
    }

    def build_with_single_sort(subset: DataFrame) -> DataFrame:
        # Features and targets make rows much wider. All windows share one ordering, so only the narrow input is sorted.
        micros_series = Series(series.keys, "_instant", ())
        window = Window.partitionBy(*series.keys).orderBy("_instant")
        target_exprs = {
            name: F.first("latest").over(window.rangeBetween(offset, offset))
            for name, offset in target_offsets.items()
        }
        labelled = subset.withColumn("_instant", F.unix_micros("ts")).withColumns(
            target_exprs
        )
        return _add_origin_features(labelled, micros_series, horizon).drop("_instant")

    def build_in_blocks(subset: DataFrame) -> DataFrame:
        return add_targets(
            _add_origin_features(subset, series, horizon),
            series.keys,
            horizon,
            "latest",
        )

    origins = (
        series.route(values, build_with_single_sort, build_in_blocks)
        .filter("lag_168h is not null")
        .withColumns(
            {"targets": F.array(*target_offsets), "split": split_label("ts", splits)}
        )
        .drop(*target_offsets)
    )
    steps = _explode_steps(materialise(origins, "origins"))
    return steps.filter(
        F.col("actual").isNotNull()
        & (split_label("label_ts", splits) == F.col("split"))
    )


def build_future_steps(
    df: DataFrame, keys: Sequence[str], horizon: int, target: str = PRICE
) -> DataFrame:
    """Build examples with a null ``actual`` for the steps after each series' last value.

    Series with less than a week of history are skipped. Only the last week is needed, so each task prunes
    older rows before the shuffle.
    """
    require_at_least("the horizon", 1, horizon)
    recency_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("ts")))
    last_week = df.select(*keys, "ts", target, recency_rank.alias("_age")).filter(
        f"_age <= {WEEK_ROWS + 1}"
    )
    values = last_week.select(*keys, "ts", F.col(target).alias("latest"))
    origins = _add_origin_features(values, Series(tuple(keys)), horizon).filter(
        "lag_168h is not null"
    )
    return _explode_steps(
        origins.withColumn("targets", F.expr(f"array_repeat(double(null), {horizon})"))
    )


def _add_origin_features(df: DataFrame, series: Series, horizon: int) -> DataFrame:
    """Add lags and rolling means of ``latest``, plus an array of per-step lags for each seasonal period."""
    steps = range(1, horizon + 1)
    seasonal_lags = {
        -step % period for step in steps for period in _SEASONAL_PERIODS.values()
    } - {0}
    history_features = history.lags(
        "latest", {*seasonal_lags, DAY_ROWS, WEEK_ROWS}
    ) | history.rolling("latest", [DAY_ROWS, WEEK_ROWS])

    def build_seasonal_array(name: str, period: int) -> str:
        lag_columns = (
            f"lag_{-step % period}h" if step % period else "latest" for step in steps
        )
        return f"array({', '.join(lag_columns)}) as {name}"

    return history_features.add_to(df, series).selectExpr(
        *df.columns,
        *_ORIGIN_FEATURES,
        *(
            build_seasonal_array(name, period)
            for name, period in _SEASONAL_PERIODS.items()
        ),
    )


def _explode_steps(origins: DataFrame) -> DataFrame:
    """Explode ``targets`` into one row per origin and step, and add the step-dependent features."""
    weekend_flag, previous_day_weekend_flag = (
        is_weekend(utc_date("label_ts") - n).cast("double") for n in (0, 1)
    )
    return (
        origins.selectExpr("*", "posexplode(targets) as (index, actual)")
        .withColumns(
            {
                "horizon_step": F.expr("index + 1"),
                **{name: F.expr(f"{name}[index]") for name in _SEASONAL_PERIODS},
            }
        )
        .withColumn("label_ts", shift_timestamp("ts", HOUR, F.col("horizon_step")))
        .withColumn("weekend_turn", weekend_flag - previous_day_weekend_flag)
        .withColumns(
            {name: F.expr(expression) for name, expression in _DECAY_FEATURES.items()}
        )
        .drop("targets", "index")
    )


def select_strategy_examples(examples: DataFrame, strategy: str) -> DataFrame:
    """Select the examples that a strategy forecasts and assign each a ``model`` ID."""
    strategy_examples = (
        examples.filter("horizon_step = 1") if strategy == "single_step" else examples
    )
    return strategy_examples.withColumn(
        "model",
        F.expr("least(horizon_step, 1)" if strategy == "shared" else "horizon_step"),
    )


def fit_strategy(examples: DataFrame, strategy: str) -> DataFrame:
    """Fit a strategy's ridge regressions, pooled across zones, in one pass over the training split.

    ``single_step`` fits a model for the first step only, and ``direct`` fits one per step. ``shared`` fits a single
    model with the step as a feature. It decays the origin's deviation from each baseline by step, because that
    deviation matters less at longer horizons. The result lists each model's features in ``input_columns``.
    """
    features = STRATEGY_INPUTS[strategy]
    models = fit_ridge(
        select_strategy_examples(examples.filter("split = 'train'"), strategy),
        ["model"],
        features,
        "actual",
    )
    return models.withColumn("input_columns", F.lit(features))


def predict_steps(examples: DataFrame, models: DataFrame, strategy: str) -> DataFrame:
    """Add ``prediction`` to the strategy's examples, falling back to ``latest`` where no model was fitted."""
    strategy_examples = select_strategy_examples(examples, strategy)
    if ZONE in models.columns:
        joined = join_dimension(
            strategy_examples,
            models.select(ZONE, "model", "intercept", "weights"),
            [ZONE, "model"],
            "left",
        )
    else:
        pooled_models = F.broadcast(
            models.select("model", "intercept", "weights")
        )  # At most one row per step.
        joined = strategy_examples.join(pooled_models, "model", "left")
    return joined.withColumn(
        "prediction", F.coalesce(linear_prediction(STRATEGY_INPUTS[strategy]), "latest")
    )


def forecast_test_split(
    prices: DataFrame, series: Series, strategy: str, horizon: int, splits: Splits
) -> DataFrame:
    """Fit a strategy and forecast from every origin in the test split."""
    examples = build_step_examples(prices, series, horizon, splits)
    predictions = predict_steps(
        examples.filter("split = 'test'"), fit_strategy(examples, strategy), strategy
    )
    return predictions.selectExpr(
        *series.keys, "ts as origin_ts", "horizon_step", "actual", "prediction"
    )


def get_latest_lag_models(runs: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Return each zone's latest linear model that uses exactly these price lags, with ``weights`` in the same order."""
    feature_names = [f"lag_{lag}h" for lag in lags]
    matching_runs = runs.filter(
        F.sort_array("weights.feature") == F.lit(sorted(feature_names))
    )
    weights = F.transform(
        F.lit(feature_names),
        lambda name: finite_or_null(F.map_from_entries("weights")[name]),
    )
    latest_runs = get_latest_runs(matching_runs, "intercept", "weights")
    return latest_runs.select(
        ZONE, finite_or_null("intercept").alias("intercept"), weights.alias("weights")
    )


def forecast_day_ahead_recursively(
    prices: DataFrame, models: DataFrame, lags: Sequence[int], start: date
) -> DataFrame:
    """Forecast the next day from each 23:00 UTC origin, feeding a one-step model its own predictions as lags.

    Prices are packed into one array per day, so each origin needs only a few neighbouring rows and its
    24 steps are computed by an array ``aggregate`` within the row. A missing input yields a null prediction.
    """
    hourly_price_exprs = ", ".join(
        f"max(if(hour = {hour}, {PRICE}, null))" for hour in range(DAY_ROWS)
    )
    last_hour = F.timestamp_micros(
        period_number("ts", DAY) * to_microseconds(DAY) + to_microseconds(DAY - HOUR)
    )
    daily_prices = (
        prices.filter(period_offset("ts", HOUR) == 0)
        .select(ZONE, last_hour.alias("ts"), utc_hour("ts").alias("hour"), PRICE)
        .groupBy(ZONE, "ts")
        .agg(F.expr(f"array({hourly_price_exprs}) as today"))
    )
    lookback_offsets = {
        f"days_ago_{n}": -n for n in range((max(lags) - 1) // DAY_ROWS, 0, -1)
    }
    with_offset_days = history.add_values_at_offsets(
        daily_prices, [ZONE], "today", {**lookback_offsets, "tomorrow": 1}, DAY
    )
    origins = join_dimension(
        filter_since(with_offset_days, start).filter(
            "element_at(today, -1) is not null"
        ),
        models,
        [ZONE],
    )

    history_exprs = ", ".join(
        [
            *(
                f"coalesce({day}, array_repeat(double(null), {DAY_ROWS}))"
                for day in lookback_offsets
            ),
            "today",
        ]
    )
    next_price_expr = " + ".join(
        [
            "intercept",
            *(f"weights[{i}] * element_at(path, -{lag})" for i, lag in enumerate(lags)),
        ]
    )
    path_expr = f"aggregate(sequence(1, {DAY_ROWS}), concat({history_exprs}), (path, step) -> array_append(path, {next_price_expr}))"
    forecast = with_columns_evaluated_once(
        origins, forecast=F.expr(f"slice({path_expr}, -{DAY_ROWS}, {DAY_ROWS})")
    )
    return forecast.selectExpr(
        ZONE, "ts", "tomorrow", "posexplode(forecast) as (index, prediction)"
    ).select(
        ZONE,
        F.col("ts").alias("origin_ts"),
        F.expr("index + 1 as horizon_step"),
        shift_timestamp("ts", HOUR, F.expr("index + 1")).alias("ts"),
        "prediction",
        F.expr("tomorrow[index] as actual"),
    )
