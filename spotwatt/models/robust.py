"""Per-series linear regression with robust losses that are less sensitive to price spikes than squared error.

Models are fitted by iteratively reweighted least squares (IRLS). A series that fits in one task is solved in
memory. Larger series stay distributed, with one Spark aggregation per iteration. Both implementations use the
same feature centring, sample weights and stopping criteria, so their iterations match.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.models.linear import solve
from spotwatt.operators.frames import join_dimension, union_by_name
from spotwatt.operators.series import Series
from spotwatt.runtime import materialise
from spotwatt.settings import require_known

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOSSES = ("squared", "absolute", "huber")
HUBER_THRESHOLD = 1.0
# Absolute loss is smoothed below this fraction of the previous mean error, which raises the loss by at most
# half that fraction.
_SMOOTHING = 1e-3
# Stop when the relative decrease in loss is within the tolerance, or at the iteration limit.
TOLERANCE, MAX_ITERATIONS = 1e-7, 500
# A tiny ridge penalty keeps the system non-singular with constant or duplicate features.
_RIDGE_PENALTY = 1e-12


def loss_expr(error: str) -> Column:
    """Compute the loss for an error, using the loss function named in the row's ``loss`` column."""
    abs_error = f"abs({error})"
    threshold = f"{HUBER_THRESHOLD}d"
    return F.expr(
        f"""case when loss = 'squared' then {abs_error} * {abs_error} when loss = 'absolute' then {abs_error}
        when {abs_error} <= {threshold} then {abs_error} * {abs_error} / 2 else {threshold} * ({abs_error} - {threshold} / 2) end"""
    )


def fit_per_loss(
    df: DataFrame,
    series: Series,
    features: Sequence[str],
    target: str,
    losses: Sequence[str] = LOSSES,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit the unpenalised ``intercept`` and ``weights`` that minimise the mean loss for each series and ``loss``.

    ``converged`` is false if the loss was still decreasing after ``max_iterations``.
    """
    require_known("loss", losses, LOSSES)
    keys, features, losses = list(series.keys), list(features), list(losses)
    key_schema = ", ".join(f"{name} {dtype}" for name, dtype in df.select(*keys).dtypes)

    def fit_series(group: pd.DataFrame) -> pd.DataFrame:
        feature_matrix = group[features].to_numpy(float)
        labels = group[target].to_numpy(float)
        key_values = [group[key].iloc[0] for key in keys]
        return pd.DataFrame(
            [
                (
                    *key_values,
                    loss,
                    *_fit_arrays(feature_matrix, labels, loss, max_iterations),
                )
                for loss in losses
            ]
        )

    def fit_with_pandas(subset: DataFrame) -> DataFrame:
        schema = f"{key_schema}, loss string, intercept double, weights array<double>, converged boolean"
        return subset.groupBy(*keys).applyInPandas(fit_series, schema)

    return series.measured(df).route(
        df.select(*keys, *features, target),
        fit_with_pandas,
        lambda subset: _fit_by_aggregation(
            subset, keys, features, target, losses, max_iterations
        ),
    )


def _fit_arrays(
    feature_matrix: np.ndarray, labels: np.ndarray, loss: str, max_iterations: int
) -> tuple[float, np.ndarray, bool]:
    feature_means = feature_matrix.mean(axis=0)
    design_matrix = np.column_stack(
        [np.ones(len(labels)), feature_matrix - feature_means]
    )

    def solve_weighted(sample_weights: np.ndarray) -> np.ndarray:
        gram_matrix = design_matrix.T * sample_weights @ design_matrix
        ridge = _RIDGE_PENALTY * np.diag(gram_matrix.diagonal() + sample_weights.sum())
        return np.linalg.solve(
            gram_matrix + ridge, design_matrix.T * sample_weights @ labels
        )

    solution = solve_weighted(np.ones(len(labels)))
    previous_cost = None
    converged = loss == "squared"
    for _ in range(max_iterations):
        if converged:
            break
        abs_error = np.abs(labels - design_matrix @ solution)
        clipped_error = np.minimum(abs_error, HUBER_THRESHOLD)
        cost = (
            clipped_error * (abs_error - clipped_error / 2)
            if loss == "huber"
            else abs_error
        ).mean()
        threshold = (
            HUBER_THRESHOLD
            if loss == "huber"
            else max(
                _SMOOTHING * (1 if previous_cost is None else previous_cost), 1e-12
            )
        )
        converged = previous_cost is not None and bool(
            previous_cost - cost <= TOLERANCE * cost
        )
        if not converged:
            solution = solve_weighted(1 / np.maximum(abs_error, threshold))
            previous_cost = cost
    return solution[0] - feature_means @ solution[1:], solution[1:], converged


def _fit_by_aggregation(
    df: DataFrame,
    keys: list[str],
    features: list[str],
    target: str,
    losses: list[str],
    max_iterations: int,
) -> DataFrame:
    group_keys = [*keys, "loss", "centre"]
    design_exprs = [
        "1d",
        *(f"({name} - centre[{n}])" for n, name in enumerate(features)),
    ]

    def build_gram_entry(i: int, j: int) -> str:
        total = f"sum(weight * {design_exprs[min(i, j)]} * {design_exprs[max(i, j)]})"
        return (
            f"{total} + {_RIDGE_PENALTY}d * ({total} + sum(weight))"
            if i == j
            else total
        )

    indices = range(len(design_exprs))
    solution_expr = solve(
        [
            [
                *(build_gram_entry(i, j) for j in indices),
                f"sum(weight * {design_exprs[i]} * {target})",
            ]
            for i in indices
        ]
    )
    feature_means = df.groupBy(*keys).agg(
        F.array(*map(F.avg, features)).alias("centre")
    )
    grouped = (
        join_dimension(df, feature_means, keys)
        .withColumn("weight", F.lit(1.0))
        .groupBy(*keys, "centre")
    )
    initial_fits = grouped.agg(solution_expr.alias("solution")).withColumn(
        "loss", F.explode(F.lit(losses))
    )
    fits = materialise(
        initial_fits.selectExpr(
            "*", "double(null) as reached", "loss = 'squared' as converged"
        ),
        "reweighted",
    )

    error = " - ".join(
        [target, *(f"solution[{i}] * {design_exprs[i]}" for i in indices)]
    )
    threshold = f"if(loss = 'huber', {HUBER_THRESHOLD}d, greatest({_SMOOTHING}d * coalesce(reached, 1), 1e-12))"
    for _ in range(max_iterations):
        if fits.where("not converged").isEmpty():
            break
        updated_fits = (
            df.join(fits.where("not converged"), keys)
            .selectExpr(
                "*",
                f"{error} as error",
                f"1 / greatest(abs({error}), {threshold}) as weight",
            )
            .groupBy(*group_keys, "solution", "reached")
            .agg(
                solution_expr.alias("refitted"), F.avg(loss_expr("error")).alias("cost")
            )
            .withColumn(
                "converged",
                F.expr(f"coalesce(reached - cost <= {TOLERANCE}d * cost, false)"),
            )
            .selectExpr(
                *group_keys,
                "if(converged, solution, refitted) as solution",
                "cost as reached",
                "converged",
            )
        )
        fits = materialise(
            union_by_name([fits.where("converged"), updated_fits]), "reweighted"
        )
    intercept = " - ".join(
        ["solution[0]", *(f"solution[{i}] * centre[{i - 1}]" for i in indices[1:])]
    )
    weights = f"slice(solution, 2, {len(features)}) as weights"
    return fits.selectExpr(
        *keys, "loss", f"{intercept} as intercept", weights, "converged"
    )
