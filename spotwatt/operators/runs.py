"""Queries over logged training runs: champion selection, leaderboards and reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.numbers import finite_or_null, format_four_decimals, is_finite
from spotwatt.operators.frames import join_dimension
from spotwatt.operators.series import Series
from spotwatt.settings import ZONE

REPORT_SIZE = 50
# Params that distinguish one experiment from another.
REPORT_PARAMS = (
    "temporal_strategy",
    "derivative_order",
    "derivative_smooth_windows",
    "weather_derivative_order",
    "weather_derivative_smooth_windows",
    "select_groups",
    "select_columns_n",
    "superset_groups",
    "feature_groups",
    "n_features",
    "n_rows_train",
    "n_rows_val",
    "n_rows_test",
)
# Columns that exist only on runs trained by this library, mapped to their data types.
_TRAINING_COLUMNS = {
    "model_path": "string",
    "input_columns": "array<string>",
    "training_id": "string",
    "training_path": "string",
    "steps_hash": "string",
}


def logged_value(entries_col: str, key: str, split: str | None = None) -> Column:
    """Return the last value logged for ``key`` (and ``split``, for metrics) in a run's entries, or null if absent."""

    def matches(entry: Column) -> Column:
        return (
            entry["k"] == key
            if split is None
            else (entry["k"] == key) & (entry["split"] == split)
        )

    return F.try_element_at(F.filter(entries_col, matches), F.lit(-1))["v"]


def has_linear_model() -> Column:
    """Check whether a run has a valid linear model: a finite intercept, and weights that are all named and finite."""
    weights_valid = F.forall(
        "weights",
        lambda entry: entry["feature"].isNotNull() & is_finite(entry["weight"]),
    )
    return F.coalesce(
        is_finite("intercept") & (F.size("weights") > 0) & weights_valid, F.lit(False)
    )


def has_model() -> Column:
    """Check whether a registered run has a saved Spark ML model or a valid linear model."""
    return F.col("model_path").isNotNull() | has_linear_model()


def get_latest_runs(runs_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each zone's latest run by start time, breaking ties by highest run ID."""
    latest_run = F.max_by(F.struct(*columns), F.struct("start_time", "run_id"))
    return runs_df.groupBy(ZONE).agg(latest_run.alias("run")).select(ZONE, "run.*")


def champions(runs_df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return each zone's latest promoted run and its model, regardless of scores.

    If ``run_id`` is given, that run overrides the champion of its zone.
    """
    model_cols = [
        name
        for name in ("intercept", "weights", *_TRAINING_COLUMNS)
        if name in runs_df.columns
    ]
    is_override = F.col("run_id").eqNullSafe(F.lit(run_id))
    champion_run = F.max_by(
        F.struct("run_id", "start_time", *model_cols),
        F.struct(is_override, "start_time", "run_id"),
    )
    champions_df = (
        runs_df.filter(F.col("promoted") | is_override)
        .groupBy(ZONE)
        .agg(champion_run.alias("run"))
    )
    return champions_df.select(ZONE, "run.*")


def get_champion_models(runs_df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return the champions with an ``inputs`` column: the model's required features, or null if no model was saved.

    A model is either linear and stored on its run, or a Spark ML model saved at ``model_path``.
    """
    champions_df = champions(runs_df, run_id)
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _TRAINING_COLUMNS.items()
        if name not in runs_df.columns
    }
    inputs = F.when(F.col("model_path").isNotNull(), F.col("input_columns")).when(
        has_linear_model(), F.col("weights.feature")
    )
    return (
        champions_df.withColumns(missing_cols)
        .withColumn("inputs", inputs)
        .drop("input_columns")
    )


def build_champion_registry(runs_df: DataFrame) -> DataFrame:
    """Return each zone's model version count, champion version and the champion's input columns.

    The champion's version is the number of runs up to and including it, which avoids sorting each zone's runs.
    """
    champions_df = get_champion_models(runs_df).selectExpr(
        ZONE,
        "start_time as champion_start",
        "run_id as champion",
        "array_join(inputs, ',') as input_columns",
    )
    joined_df = join_dimension(
        runs_df.select(ZONE, "start_time", "run_id"), champions_df, [ZONE], "left"
    )
    version_counts_df = joined_df.groupBy(ZONE, "champion", "input_columns").agg(
        F.expr("count(*) as n_versions"),
        F.expr(
            "count_if(start_time < champion_start or (start_time = champion_start and run_id <= champion)) as n"
        ),
    )
    return version_counts_df.selectExpr(
        ZONE,
        "n_versions",
        "champion as run_id",
        "nullif(n, 0) as version",
        "input_columns is not null as has_model",
        "input_columns",
    )


def get_champion_scopes(runs_df: DataFrame) -> DataFrame:
    """Return the champion and its model scope for each zone that has runs.

    The scope is ``pooled`` (shared across zones), ``zone`` (zone-specific) or ``none``. ``model_id`` is the
    training ID for a pooled model and the run ID for any other saved model.
    """
    is_pooled = "model_path is not null"
    scopes_df = (
        runs_df.select(ZONE)
        .distinct()
        .join(get_champion_models(runs_df), ZONE, "left")
        .selectExpr(
            ZONE,
            f"case when {is_pooled} then 'pooled' when run_id is not null then 'zone' else 'none' end as scope",
            "run_id",
            f"case when {is_pooled} then training_id when inputs is not null then run_id end as model_id",
            "model_path",
            "array_size(inputs) as n_inputs",
        )
    )
    return join_dimension(
        scopes_df,
        scopes_df.groupBy("model_id").agg(F.count("*").alias("n_zones")),
        ["model_id"],
        "left",
    )


def build_leaderboard(runs_df: DataFrame, metric: str = "mae") -> DataFrame:
    """Rank each zone's runs by a validation metric, and include their test score and a champion flag.

    Ties share a rank. Runs without a finite validation score are excluded.
    """
    val_col = f"val_{metric}"
    test_col = f"test_{metric}"
    scores_df = (
        runs_df.select(
            "run_id",
            ZONE,
            logged_value("tags", "exp_id").alias("exp_id"),
            finite_or_null(logged_value("run_metrics", metric, "val")).alias(val_col),
            finite_or_null(logged_value("run_metrics", metric, "test")).alias(test_col),
        )
        .filter(f"{val_col} is not null")
        .withColumn("_cost", F.expr(f"-{val_col}" if metric == "r2" else val_col))
    )
    score_counts_df = Series((ZONE,), "_cost").aggregate(
        scores_df.groupBy(ZONE, "_cost").count(),
        running={"_up_to": ("sum", "count"), "_best": ("min", "_cost")},
    )
    ranked_df = scores_df.join(score_counts_df, [ZONE, "_cost"])
    return join_dimension(
        ranked_df,
        champions(runs_df).selectExpr(ZONE, "run_id as champion"),
        [ZONE],
        "left",
    ).selectExpr(
        "run_id",
        ZONE,
        "exp_id",
        val_col,
        test_col,
        f"int(_up_to - count + 1) as {metric}_rank",
        "_cost - _best as gap_to_best",
        "run_id <=> champion as is_champion",
    )


def build_experiment_summary(
    runs_df: DataFrame, aliased_runs_df: DataFrame, metric: str = "mae"
) -> DataFrame:
    """Summarise each experiment and zone: run count, best validation score, and the champion and its score.

    The champion is the run that appears in ``aliased_runs_df``. If several appear under different model
    names, the latest is used.
    """
    score = finite_or_null(logged_value("run_metrics", metric, "val"))
    flagged_df = runs_df.withColumn("score", score).join(
        aliased_runs_df.selectExpr("run_id", "true as is_aliased"), "run_id", "left"
    )
    summary_df = flagged_df.groupBy("experiment", ZONE).agg(
        F.expr("count(*) as n_runs"),
        F.expr(f"{'max' if metric == 'r2' else 'min'}(score) as best_val_{metric}"),
        F.expr(
            "max(if(is_aliased, struct(start_time, run_id, score), null)) as champion"
        ),
    )
    champion_exprs = [
        "champion.run_id as champion_run_id",
        f"champion.score as champion_val_{metric}",
    ]
    return summary_df.selectExpr(
        "experiment as experiment_name",
        ZONE,
        "n_runs",
        f"best_val_{metric}",
        *champion_exprs,
    )


def build_run_report(
    runs_df: DataFrame,
    metrics: Sequence[str],
    *,
    run_id: str | None = None,
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a comparison table of the latest runs matching all ``tags``, or of the run with the given ID."""
    return format_report(select_report_runs(runs_df, run_id=run_id, tags=tags), metrics)


def select_report_runs(
    runs_df: DataFrame,
    *,
    run_id: str | None = None,
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the runs to report and add their ``position``. ``run_id`` takes precedence over ``tags``."""
    if run_id is not None:
        runs_df = runs_df.filter(F.col("run_id") == run_id)
    else:
        for key, value in (tags or {}).items():
            runs_df = runs_df.filter(logged_value("tags", key) == value)
    order_cols = [F.desc("start_time"), F.asc("run_id")]
    return (
        runs_df.orderBy(*order_cols)
        .limit(REPORT_SIZE)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_cols)))
    )


def format_report(
    runs_df: DataFrame, metrics: Sequence[str], label_cols: Sequence[str] = ()
) -> DataFrame:
    """Format report values as strings, with missing values left empty and metrics shown to four decimal places."""
    metric_exprs = {
        f"{split}_{name}": logged_value("run_metrics", name, split)
        for split in ("val", "test")
        for name in metrics
    }
    param_exprs = [
        F.coalesce(logged_value("params", name), F.lit("")).alias(name)
        for name in REPORT_PARAMS
    ]
    formatted_metrics = [
        format_four_decimals(name).alias(name) for name in metric_exprs
    ]
    run_name = F.coalesce(logged_value("tags", "run_name"), "run_id").alias("run_name")
    return runs_df.withColumns(metric_exprs).select(
        *label_cols, "position", "run_id", run_name, *param_exprs, *formatted_metrics
    )


def get_logged_metrics(runs_df: DataFrame) -> DataFrame:
    """Return the last logged value per run, split and metric. Non-finite values become null."""
    entries_df = runs_df.selectExpr(
        "run_id", "posexplode(run_metrics) as (position, entry)"
    )
    return (
        entries_df.filter("entry.k is not null and entry.split is not null")
        .groupBy("run_id", F.expr("entry.split as split"), F.expr("entry.k as metric"))
        .agg(F.max_by(finite_or_null("entry.v"), "position").alias("metric_value"))
    )
