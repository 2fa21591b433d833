"""Forecast residual analysis for DataFrames with ``actual`` and ``prediction`` columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from spotwatt.functions.times import WEEK, utc_midnight
from spotwatt.operators.frames import union_by_name
from spotwatt.operators.history import lagged_values
from spotwatt.operators.metrics import ERROR
from spotwatt.operators.quality import QUANTILE_ACCURACY
from spotwatt.operators.series import Series
from spotwatt.runtime import materialise

# The residual band's rolling window is a tenth of the series length, capped at this many rows.
MAX_BAND_WINDOW_ROWS = 50


def _aggregate_mean_abs_residual(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.expr(f"avg(abs({ERROR})) as mean_abs_residual"), F.expr("count(*) as n_rows")
    )


def sample_week(predictions_df: DataFrame, start_date: date) -> DataFrame:
    """Return seven days of rows from ``start_date`` (UTC) with residuals, positive where the forecast was too low."""
    week_df = predictions_df.filter(
        (F.col("ts") >= utc_midnight(start_date))
        & (F.col("ts") < utc_midnight(start_date + WEEK))
    )
    return week_df.selectExpr(
        "*", f"{ERROR} as residual", f"abs({ERROR}) as abs_residual"
    )


def by_category(
    predictions_df: DataFrame, keys: Sequence[str], category_cols: Sequence[str]
) -> DataFrame:
    """Compute the mean absolute residual per ``grouping`` (column name) and ``category`` (its value as a string)."""
    stack_args = ", ".join(f"'{name}', string(`{name}`)" for name in category_cols)
    unpivoted_df = predictions_df.selectExpr(
        "*", f"stack({len(category_cols)}, {stack_args}) as (grouping, category)"
    )
    return _aggregate_mean_abs_residual(unpivoted_df, *keys, "grouping", "category")


def by_direction(predictions_df: DataFrame, series: Series) -> DataFrame:
    """Compute the mean absolute residual for ``rising``, ``falling`` and ``flat`` actuals.

    The first row of each series has no direction and is excluded.
    """
    lagged_df = (
        lagged_values({"_previous": ("actual", 1)})
        .add_to(predictions_df, series)
        .filter("_previous is not null")
    )
    direction_expr = "case when actual > _previous then 'rising' when actual < _previous then 'falling' else 'flat' end"
    return _aggregate_mean_abs_residual(
        lagged_df.withColumn("direction", F.expr(direction_expr)),
        *series.keys,
        "direction",
    )


def by_quantile(predictions_df: DataFrame, series: Series, n_bins: int) -> DataFrame:
    """Compute the mean absolute residual per bin, using exact, interpolated quantiles of each series' actuals.

    Edges are deduplicated and bins are right-inclusive, so equal actuals share a bin and a constant
    series has no bins. Edges are derived from the ranks of the distinct values, because Spark's exact
    percentile would hold all of a series' values in one task.
    """
    value_series = series.measured(predictions_df).subdivided(order="actual")
    value_stats_df = predictions_df.groupBy(*series.keys, "actual").agg(
        F.expr("count(*) as n"), F.expr(f"sum(abs({ERROR})) as error")
    )
    value_series = value_series.measured(value_stats_df)
    ranked_df = value_series.aggregate(
        value_stats_df, running={"up_to": ("sum", "n")}, totals={"size": ("sum", "n")}
    )

    bound_aggs, edge_exprs = {}, []
    for k in range(n_bins + 1):
        position = f"(size - 1) * {k} div {n_bins}"
        fraction = f"(size - 1) * {k} % {n_bins} / {n_bins}"
        bound_aggs[f"low{k}"] = ("min", f"if(up_to > {position}, actual, null)")
        bound_aggs[f"high{k}"] = ("min", f"if(up_to > {position} + 1, actual, null)")
        edge_exprs.append(f"low{k} + coalesce((high{k} - low{k}) * ({fraction}), 0)")
    binned_df = (
        value_series.aggregate(ranked_df, totals=bound_aggs)
        .withColumn("edges", F.expr(f"array_distinct(array({', '.join(edge_exprs)}))"))
        .withColumn(
            "bin", F.expr("greatest(1, size(filter(edges, edge -> edge < actual)))")
        )
        .filter(f"low0 < low{n_bins}")
    )
    return binned_df.groupBy(*series.keys, "bin").agg(
        F.expr("min(edges[bin - 1]) as lower_edge"),
        F.expr("min(edges[bin]) as upper_edge"),
        F.expr("sum(error) / sum(n) as mean_abs_residual"),
        F.expr("sum(n) as n_rows"),
    )


def by_approximate_quantile(
    predictions_df: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the exact mean absolute residual per approximate quantile bin of the actuals, including empty bins.

    Quantile sketches depend on input order, so the edges are materialised before rows are binned.
    """
    errors_df = materialise(
        predictions_df.select(*keys, "actual", "prediction"), "errors"
    )
    probabilities = ", ".join(f"{k} / {n_bins}" for k in range(1, n_bins))
    edges_df = errors_df.groupBy(*keys).agg(
        F.expr("count(*) as n_total"),
        F.expr(
            f"array_append(percentile_approx(actual, array({probabilities}), {QUANTILE_ACCURACY}), max(actual)) as edges"
        ),
    )
    edges_df = materialise(edges_df, "edges")
    bin_index_expr = " + ".join(f"int(actual > edges[{k}])" for k in range(n_bins - 1))
    bin_stats_df = _aggregate_mean_abs_residual(
        errors_df.join(edges_df, list(keys)).withColumn(
            "bin", F.expr(f"1 + {bin_index_expr}")
        ),
        *keys,
        "bin",
    )
    bins_df = edges_df.selectExpr("*", f"explode(sequence(1, {n_bins})) as bin")
    return bins_df.join(bin_stats_df, [*keys, "bin"], "left").selectExpr(
        *keys,
        "bin",
        "n_total",
        "edges[bin - 1] as upper_edge",
        "mean_abs_residual",
        "coalesce(n_rows, 0) as n_rows",
    )


def compute_breakdown(
    predictions_df: DataFrame, series: Series, category_cols: Sequence[str], n_bins: int
) -> DataFrame:
    """Union the residual breakdowns by category, price quantile and direction.

    Columns missing from the input are skipped, as is the quantile breakdown if ``n_bins`` is 0. The input is
    scanned up to three times, so it should be materialised.
    """
    series = series.measured(predictions_df)
    available_cols = [name for name in category_cols if name in predictions_df.columns]

    def label_breakdown(df: DataFrame, grouping: str, category_col: str) -> DataFrame:
        label_exprs = [
            f"'{grouping}' as grouping",
            f"string({category_col}) as category",
        ]
        return df.selectExpr(*series.keys, *label_exprs, "mean_abs_residual", "n_rows")

    breakdown_dfs = [
        label_breakdown(by_direction(predictions_df, series), "direction", "direction")
    ]
    if available_cols:
        breakdown_dfs.append(by_category(predictions_df, series.keys, available_cols))
    if n_bins:
        breakdown_dfs.append(
            label_breakdown(
                by_quantile(predictions_df, series, n_bins), "price_quantile", "bin"
            )
        )
    return union_by_name(breakdown_dfs)


def compute_residual_band(predictions_df: DataFrame, series: Series) -> DataFrame:
    """Return residuals with their trailing mean and population standard deviation, to show bias and changing spread.

    Window frame bounds must be constants, but the window size varies by series. Row numbers are therefore
    scaled so that a fixed range frame covers exactly the required number of rows.
    """
    range_size = MAX_BAND_WINDOW_ROWS**2

    def add_band(df: DataFrame, window: WindowSpec) -> DataFrame:
        indexed_df = df.withColumn(
            "_axis",
            F.row_number().over(window) * F.expr(f"ceil({range_size} / window_rows)"),
        )
        trailing_window = window.orderBy("_axis").rangeBetween(1 - range_size, 0)
        return indexed_df.withColumns(
            {
                "band_mean": F.avg("residual").over(trailing_window),
                "band_std": F.stddev_pop("residual").over(trailing_window),
            }
        )

    series = series.measured(predictions_df)
    residuals_df = predictions_df.selectExpr(*series.keys, "ts", f"{ERROR} as residual")
    with_window_size_df = series.aggregate(
        residuals_df, totals={"_size": ("sum", "1")}
    ).withColumn(
        "window_rows",
        F.expr(f"int(least(greatest(_size div 10, 1), {MAX_BAND_WINDOW_ROWS}))"),
    )
    return series.over_rows(
        with_window_size_df, add_band, before=MAX_BAND_WINDOW_ROWS - 1
    ).drop("_size", "_axis")
