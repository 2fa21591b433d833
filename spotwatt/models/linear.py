"""Linear regressions for many groups at once.

Fitting needs only each group's sums and sums of products. These are standard aggregates, so groups of any
size benefit from map-side aggregation, and each group's small linear system is solved within a single row.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.times import utc_date


def _array_sql(items: Sequence[str]) -> str:
    return f"array({', '.join(items)})"


def solve(equations: Sequence[Sequence[str]]) -> Column:
    """Solve a positive definite linear system given as an augmented matrix of SQL expressions.

    Such a system needs no pivoting, so Gauss-Jordan elimination is a fold over its rows.
    """
    size = len(equations)
    elimination_sql = """transform(rows, (row, i) -> zip_with(row, rows[p], (own, pivotal) ->
        if(i = p, try_divide(own, rows[p][p]), own - row[p] * try_divide(pivotal, rows[p][p]))))"""
    matrix_sql = f"cast({_array_sql([_array_sql(row) for row in equations])} as array<array<double>>)"
    return F.expr(
        f"transform(aggregate(sequence(0, {size - 1}), {matrix_sql}, (rows, p) -> {elimination_sql}), r -> r[{size}])"
    )


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float = 1.0,
    around: str = "0",
) -> DataFrame:
    """Fit a ridge regression per group in one pass, returning ``n_train``, ``intercept`` and ``weights``.

    Rows must have no missing values. The fit minimises the sum of squared errors plus ``penalty`` times the
    sum of squared weights. For numerical stability, values are centred on ``around``, a SQL expression that
    must be constant within each group and similar in magnitude to its values.
    """
    columns = [*features, target]
    n_features = len(features)
    pairs = [
        (i, j)
        for i, j in combinations_with_replacement(range(n_features + 1), 2)
        if i < n_features
    ]
    sums_df = (
        df.selectExpr(
            *keys,
            f"{around} as centre",
            *(f"{name} - {around} as x{i}" for i, name in enumerate(columns)),
        )
        .groupBy(*keys)
        .agg(
            F.expr("count(*) as n_train"),
            F.expr("max(centre) as centre"),
            *(F.expr(f"sum(x{i}) as sum_{i}") for i in range(n_features + 1)),
            *(F.expr(f"sum(x{i} * x{j}) as sum_{i}_{j}") for i, j in pairs),
        )
        .filter("n_train > 0")
    )

    def coefficient_sql(i: int, j: int) -> str:
        return f"sum_{min(i, j)}_{max(i, j)} - sum_{i} / n_train * sum_{j} + {penalty if i == j else 0}d"

    weights_df = sums_df.withColumn(
        "weights",
        solve(
            [
                [coefficient_sql(i, j) for j in range(n_features + 1)]
                for i in range(n_features)
            ]
        ),
    )
    means = [f"(centre + sum_{i} / n_train)" for i in range(n_features + 1)]
    intercept = " - ".join(
        [means[n_features], *(f"weights[{i}] * {means[i]}" for i in range(n_features))]
    )
    return weights_df.selectExpr(
        *keys, "n_train", f"{intercept} as intercept", "weights"
    )


def linear_prediction(features: Sequence[str]) -> Column:
    """Build the prediction expression for rows joined to their group's ``intercept`` and ``weights``."""
    return F.expr(
        " + ".join(
            [
                "intercept",
                *(f"weights[{i}] * {name}" for i, name in enumerate(features)),
            ]
        )
    )


def weight_columns(features: Sequence[str]) -> list[Column]:
    """Expand ``weights`` into one ``w_<feature>`` column per feature."""
    return [F.expr(f"weights[{i}] as w_{name}") for i, name in enumerate(features)]


def monthly_backtest(
    df: DataFrame, keys: Sequence[str], feature: str, target: str, penalty: float = 1.0
) -> DataFrame:
    """Backtest a single-feature ridge regression on an expanding window of all earlier months.

    Adds ``fold_start``, ``n_train`` and ``prediction``. Rows in the first month of a series have no training
    data and are dropped. Each row is aggregated once: a fold's moments are obtained by merging those of the
    earlier months around a common centre.
    """
    folds_df = df.withColumn("fold_start", F.trunc(utc_date("ts"), "month"))
    monthly_stats_df = folds_df.groupBy(*keys, "fold_start").agg(
        F.expr("count(*) as n"),
        F.expr(f"avg({feature}) as x"),
        F.expr(f"avg({target}) as y"),
        F.expr(f"var_pop({feature}) as xx"),
        F.expr(f"covar_pop({feature}, {target}) as xy"),
    )
    series_window = Window.partitionBy(*keys).orderBy("fold_start")
    train_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    sum_terms = {
        "n_train": "n",
        "sum_x": "n * (x - centre)",
        "sum_y": "n * (y - centre)",
        "sum_xx": "n * (xx + (x - centre) * (x - centre))",
        "sum_xy": "n * (xy + (x - centre) * (y - centre))",
    }
    models_df = (
        monthly_stats_df.withColumn("centre", F.first("x").over(series_window))
        .withColumns(
            {
                name: F.sum(F.expr(term)).over(train_window)
                for name, term in sum_terms.items()
            }
        )
        .filter("n_train is not null")
        .selectExpr(
            *keys,
            "fold_start",
            "n_train",
            f"array((sum_xy - sum_x * sum_y / n_train) / (sum_xx - sum_x * sum_x / n_train + {penalty}d)) as weights",
            "centre + sum_y / n_train - weights[0] * (centre + sum_x / n_train) as intercept",
        )
    )
    test_df = folds_df.join(models_df, [*keys, "fold_start"])
    return test_df.withColumn("prediction", linear_prediction([feature])).drop(
        "intercept", "weights"
    )
