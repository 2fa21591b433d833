"""DuckDB SQL for queries that train and register models. New run IDs are generated at runtime, so they are null here."""

from collections.abc import Mapping, Sequence

from spotwatt.plans.evaluation_sql import CHAMPION_TEST_METRICS
from spotwatt.plans.feature_table_sql import FEATURES
from spotwatt.plans.forecasts_sql import naive_forecasts
from spotwatt.plans.ingest_sql import CLEAN_SERIES
from spotwatt.plans.inputs_sql import (
    LAG_PERIODS,
    TRAIN_END,
    VAL_END,
    ZONE_WINDOW,
    latest,
)
from spotwatt.plans.runs_sql import CHAMPIONS, LEADERBOARD


def _lagged_rows_sql(
    series_sql: str,
    target_col: str,
    lags: Mapping[str, Sequence[int]],
    split_ends: Sequence[str],
) -> str:
    """Build SQL for the lag features (``x0``, ``x1``, ...), ``actual`` and ``split``, dropping rows with missing lags."""
    lag_exprs = [
        f"lag({name}, {period}) over w"
        for name, periods in lags.items()
        for period in periods
    ]
    return f"""
    select * from (
        select bidding_zone, {target_col} as actual, {", ".join(f"{expr} as x{n}" for n, expr in enumerate(lag_exprs))},
            case when ts < {split_ends[0]} then 'train' when ts < {split_ends[1]} then 'val' else 'test' end as split
        from ({series_sql}) where {target_col} is not null {ZONE_WINDOW}
    ) where columns(*) is not null"""


def _ridge_errors_sql(features_sql: str, n_features: int, penalty: float = 1) -> str:
    """Build SQL for each zone's split sizes and ridge regression errors, fitting by Gauss-Jordan elimination."""
    columns = [*(f"x{n}" for n in range(n_features)), "actual"]
    matrix_indices = [(i, j) for i in range(n_features) for j in range(n_features + 1)]
    moments = [
        f"count(*) * covar_pop({columns[i]}, {columns[j]}) + {penalty * (i == j)} as a{i}_{j}"
        for i, j in matrix_indices
    ]
    solver_sql = f"select bidding_zone, [{', '.join(f'avg({name})' for name in columns)}] as means, {', '.join(moments)}"
    solver_sql += " from examples where split = 'train' group by bidding_zone"
    for p in range(n_features):
        reduced_exprs = [
            f"{'' if i == p else f'a{i}_{j} - a{i}_{p} * '}a{p}_{j} / a{p}_{p} as a{i}_{j}"
            for i, j in matrix_indices
        ]
        solver_sql = f"select bidding_zone, means, {', '.join(reduced_exprs)} from ({solver_sql})"
    prediction_expr = " + ".join(
        [
            "means[-1]",
            *(
                f"a{i}_{n_features} * (x{i} - means[{i + 1}])"
                for i in range(n_features)
            ),
        ]
    )
    return f"""
    with examples as materialized ({features_sql})
    select bidding_zone, count(*) filter (split = 'train') as n_train, count(*) filter (split = 'val') as n_val,
        count(*) filter (split = 'test') as n_test, avg(abs(error)) filter (split = 'val') as val_mae,
        avg(abs(error)) filter (split = 'test') as mae, sqrt(avg(error * error) filter (split = 'test')) as rmse
    from (select *, actual - ({prediction_expr}) as error from examples left join ({solver_sql}) using (bidding_zone))
    group by bidding_zone"""


def _previous_training_sql(series_sql: str) -> str:
    split_ends = (
        "timestamptz '2023-12-24 00:00:00+00'",
        "timestamptz '2024-04-01 00:00:00+00'",
    )
    features_sql = _lagged_rows_sql(
        series_sql,
        "price_eur_mwh",
        {"price_eur_mwh": (1, 24, 72), "load_mw": (1,)},
        split_ends,
    )
    return _ridge_errors_sql(features_sql, 4, penalty=1000)


REPEATED_TRAINING = f"""
with before as materialized (
    with price_feed as (from main.price_feed where landed_at < timestamptz '2024-07-15 00:00:00+00'),
        load_feed as (from main.load_feed where landed_at < timestamptz '2024-07-15 00:00:00+00')
    from ({CLEAN_SERIES})
), after as materialized ({CLEAN_SERIES}),
changed as ((from before except from after) union all (from after except from before))
select bidding_zone, bidding_zone not in (select bidding_zone from changed) as same_data,
    coalesce(recorded.n_train, 0) as recorded_n_train, coalesce(recorded.n_val, 0) as recorded_n_val,
    recorded.val_mae as recorded_val_mae,
    coalesce(repeated.n_train, 0) as n_train, coalesce(repeated.n_val, 0) as n_val, repeated.val_mae
from ({_previous_training_sql("from before")}) as recorded
full join ({_previous_training_sql("from after")}) as repeated using (bidding_zone)
where recorded.n_train > 0 or repeated.n_train > 0
"""


def _training_errors_sql(
    series_sql: str, target_col: str, lag_periods: Sequence[int]
) -> str:
    features_sql = _lagged_rows_sql(
        series_sql, target_col, {target_col: lag_periods}, (TRAIN_END, VAL_END)
    )
    return f"({_ridge_errors_sql(features_sql, len(lag_periods))}) where n_train > 0"


ALIAS_EVALUATIONS = f"""
with clean as materialized ({CLEAN_SERIES}),
trainings as (
    select 1 as turn, * from {_training_errors_sql("from clean", "price_eur_mwh", [24])}
    union all select 2, * from {_training_errors_sql("from clean", "price_eur_mwh", LAG_PERIODS)}
), imported as (select bidding_zone, count(*) as n_versions from model_runs group by all)
select bidding_zone, 'champion' as model_alias, version, run_id,
    coalesce(status, case when not has_model then 'no_model'
        when not list_has_all({FEATURES}, inputs) then 'missing_feature' else 'no_rows' end) as status,
    coalesce(n_rows, 0) as n_rows, mae, rmse
from ({CHAMPIONS}) left join ({CHAMPION_TEST_METRICS}) using (bidding_zone, run_id)
union all
select bidding_zone, 'challenger', coalesce(n_versions, 0) + 3 * count(*) over zones - 2, null,
    if(n_test = 0, 'no_rows', 'ok'), n_test, mae, rmse
from trainings left join imported using (bidding_zone)
window zones as (partition by bidding_zone) qualify turn = max(turn) over zones
"""


def _rows_after_warmup_sql(feed: str, target_col: str) -> str:
    return f"""
    select bidding_zone, ts, {target_col} as price_eur_mwh from ({latest(feed, target_col)}) where {target_col} is not null
    {ZONE_WINDOW} qualify row_number() over w > {max(LAG_PERIODS)}"""


EXPERIMENT_SUMMARY = f"""
with scores as (select run_id, val_mae from ({LEADERBOARD}))
select 'main' as experiment_name, bidding_zone, count(*) as n_runs, min(val_mae) as best_val_mae,
    any_value(champion) as champion_run_id, max(val_mae) filter (run_id = champion) as champion_val_mae
from model_runs left join scores using (run_id)
left join (select bidding_zone, run_id as champion from ({CHAMPIONS})) using (bidding_zone) group by bidding_zone
""" + "".join(
    f"""
    union all
    select '{name}', bidding_zone, 3, least(val_mae, naive_mae), null, val_mae
    from (from {_training_errors_sql(latest(feed, target_col), target_col, LAG_PERIODS)}) left join (
        select bidding_zone, least(avg(abs(actual - persistence)), avg(abs(actual - seasonal_naive))) as naive_mae
        from ({naive_forecasts(_rows_after_warmup_sql(feed, target_col))}) where split = 'val' group by all
    ) using (bidding_zone)"""
    for name, feed, target_col in (
        ("price_trial", "price_feed", "price_eur_mwh"),
        ("load_trial", "load_feed", "load_mw"),
    )
)
