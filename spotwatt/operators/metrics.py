"""Forecast accuracy metrics for DataFrames with ``actual`` and ``prediction`` columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError
from spotwatt.functions.numbers import is_finite
from spotwatt.operators.frames import join_dimension
from spotwatt.operators.guards import refuse_any
from spotwatt.operators.history import lagged_values
from spotwatt.operators.series import Series
from spotwatt.runtime import materialise
from spotwatt.settings import METRICS, PRICE, ZONE, require_known

ERROR = "(actual - prediction)"
_MAE = f"avg(abs({ERROR}))"
_MSE = f"avg({ERROR} * {ERROR})"
# MAPE is omitted because prices can be zero or negative.
FORMULAS = {
    "mae": _MAE,
    # Clamp to the MAE: when all errors are equal, floating-point rounding could put the RMSE below it.
    "rmse": f"greatest(sqrt({_MSE}), {_MAE})",
    "smape": f"100 * avg(2 * abs({ERROR}) / (abs(actual) + abs(prediction) + 1e-12))",
    "r2": f"if(min(actual) = max(actual), double(max(abs({ERROR})) = 0), 1 - try_divide({_MSE}, var_pop(actual)))",
}
SCALED_METRICS = ("rmae", "mase")

# Diebold-Mariano test: the two-sided 5% normal critical value, and the variance below which the test is skipped.
CRITICAL_VALUE = 1.96
MIN_VARIANCE = 1e-9


def get_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the distinct rows where both ``actual`` and ``prediction`` are finite."""
    return predictions_df.filter(
        is_finite("actual") & is_finite("prediction")
    ).distinct()


def compute_mase_scale(
    df: DataFrame, series: Series, period: int, target_col: str = PRICE
) -> DataFrame:
    """Compute ``mase_scale`` per series: the mean absolute difference between targets ``period`` rows apart."""
    target_df = df.select(*series.keys, series.order, target_col)
    lagged_df = lagged_values({"_naive": (target_col, period)}).add_to(
        target_df, series
    )
    return lagged_df.groupBy(*series.keys).agg(
        F.expr(f"avg(abs({target_col} - _naive)) as mase_scale")
    )


def compute_metrics(
    predictions_df: DataFrame,
    series: Series,
    metrics: Sequence[str],
    *,
    naive_period: int = 168,
    train_scale: Callable[[], DataFrame] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute ``n_rows`` and the requested metrics per series in a single aggregation.

    ``rmae`` divides the MAE by that of a naive forecast, the actual lagged by ``naive_period`` rows within
    the input. ``mase`` divides it by the result of ``train_scale``, which is only called for that metric.
    Both get a status column: ``ok``, or the reason the value is null (``too_short`` or ``zero_scale``).
    If ``strict`` is set, an undefined ratio raises an error.
    """
    require_known("metric", metrics, METRICS)
    base_metrics = dict.fromkeys(
        ["mae", *(name for name in metrics if name in FORMULAS)]
    )
    agg_exprs = [
        "count(*) as n_rows",
        *(f"{FORMULAS[name]} as {name}" for name in base_metrics),
    ]
    if "rmae" in metrics:
        predictions_df = lagged_values({"_naive": ("actual", naive_period)}).add_to(
            predictions_df, series
        )
        agg_exprs.append("avg(abs(actual - _naive)) as rmae_scale")
    metrics_df = predictions_df.groupBy(*series.keys).agg(*map(F.expr, agg_exprs))
    if "mase" in metrics:
        if train_scale is None:
            raise SettingsError("mase needs the scale of the training prices")
        scales_df = train_scale()
        metrics_df = join_dimension(
            metrics_df,
            scales_df,
            [name for name in scales_df.columns if name != "mase_scale"],
            "left",
        )

    scaled_metrics = [name for name in SCALED_METRICS if name in metrics]
    metric_exprs = [
        f"try_divide(mae, {name}_scale) as {name}" if name in scaled_metrics else name
        for name in metrics
    ]
    status_exprs = [
        f"case when {name}_scale is null then 'too_short' when {name}_scale = 0 then 'zero_scale' else 'ok' end"
        f" as {name}_status"
        for name in scaled_metrics
    ]
    metrics_df = metrics_df.selectExpr(
        *series.keys, "n_rows", *metric_exprs, *status_exprs
    )
    if strict and scaled_metrics:
        undefined_df = metrics_df.filter(
            " or ".join(f"{name}_status <> 'ok'" for name in scaled_metrics)
        )
        refuse_any(undefined_df.drop("n_rows", *metrics), "scaled errors are undefined")
    return metrics_df


def split_sizes() -> list[Column]:
    """Return aggregate expressions for the row count of each split: ``n_train``, ``n_val`` and ``n_test``."""
    return [
        F.expr(f"count_if(split = '{split}') as n_{split}")
        for split in ("train", "val", "test")
    ]


def metric_in_split(metric: str, split: str) -> Column:
    """Return an aggregate expression for the MAE or RMSE of one split, aliased as ``<split>_<metric>``."""
    return F.expr(
        FORMULAS[metric].replace(ERROR, f"if(split = '{split}', {ERROR}, null)")
    ).alias(f"{split}_{metric}")


def diebold_mariano(
    predictions_df: DataFrame,
    runs_df: DataFrame,
    horizon: int,
    series: Series = Series(("run_id",)),
) -> DataFrame:
    """Test each run's absolute errors against those of the earliest run in its zone, on shared timestamps.

    Uses the Diebold-Mariano (1995) statistic with autocovariances up to lag ``horizon - 1``. Negative values
    favour the challenger run. The statistic is null if there are too few pairs or the variance is near zero.
    """
    errors_df = materialise(
        predictions_df.selectExpr("run_id", "ts", f"abs({ERROR}) as loss"), "errors"
    )
    candidates_df = runs_df.select("run_id", ZONE, "start_time").join(
        errors_df.select("run_id").distinct(), "run_id"
    )
    reference_runs_df = candidates_df.groupBy(ZONE).agg(
        F.expr("min(struct(start_time, run_id)).run_id as reference_run_id")
    )
    challengers_df = (
        join_dimension(candidates_df, reference_runs_df, [ZONE])
        .filter("run_id <> reference_run_id")
        .drop("start_time")
    )
    reference_errors_df = join_dimension(
        errors_df.selectExpr(
            "run_id as reference_run_id", "ts", "loss as reference_loss"
        ),
        reference_runs_df,
        ["reference_run_id"],
        "left_semi",
    )
    pairs_df = join_dimension(errors_df, challengers_df, ["run_id"]).join(
        reference_errors_df, ["reference_run_id", "ts"]
    )

    def add_rolling_sum(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "recent", F.sum("centred").over(window.rowsBetween(1 - horizon, 0))
        )

    series = series.measured(errors_df)
    with_totals_df = series.aggregate(
        pairs_df,
        totals={"n_pairs": ("sum", "1"), "total": ("sum", "loss - reference_loss")},
    )
    centred_df = with_totals_df.withColumn(
        "centred", F.expr("loss - reference_loss - total / n_pairs")
    )
    # Summing each row's square and twice its products with its lags gives n times the long-run variance.
    stats_df = (
        series.over_rows(centred_df, add_rolling_sum, before=horizon - 1)
        .groupBy("run_id", ZONE, "reference_run_id", "n_pairs")
        .agg(
            F.expr("avg(loss - reference_loss) as mean_loss_diff"),
            F.expr("avg(centred * (2 * recent - centred)) as variance"),
        )
    )
    is_testable = f"n_pairs > {horizon} and variance > {MIN_VARIANCE}"
    return stats_df.selectExpr(
        "* except (variance)",
        f"if({is_testable}, mean_loss_diff / sqrt(variance / n_pairs), null) as dm_stat",
        f"abs(dm_stat) > {CRITICAL_VALUE} as significant",
    )
