"""DuckDB SQL for queries over the training run history."""

from spotwatt.operators.runs import REPORT_PARAMS
from spotwatt.plans.inputs_sql import (
    ACCURACY_COLUMNS,
    USABLE_PREDICTIONS,
    finite_or_null,
)


def _last_logged_value(entries_col: str, key: str, split: str | None = None) -> str:
    split_filter = f" and entry.split = '{split}'" if split else ""
    return (
        f"[entry.v for entry in {entries_col} if entry.k = '{key}'{split_filter}][-1]"
    )


def _format_metric(metric: str, split: str) -> str:
    metric_expr = _last_logged_value("run_metrics", metric, split)
    return f"coalesce(if(isnan({metric_expr}), 'nan', printf('%.4f', {metric_expr})), '') as {split}_{metric}"


CHAMPIONS = """
select *, [entry.feature for entry in weights] as inputs,
    coalesce(isfinite(intercept) and len(weights) > 0 and len(weights)
        = len([entry for entry in weights if entry.feature is not null and isfinite(entry.weight)]), false) as has_model
from (select *, row_number() over (partition by bidding_zone order by start_time, run_id) as version from model_runs)
where promoted qualify version = max(version) over (partition by bidding_zone)
"""

CHAMPION_REGISTRY = f"""
select bidding_zone, n_versions, run_id, version, coalesce(has_model, false) as has_model,
    case when has_model then array_to_string(inputs, ',') end as input_columns
from (select bidding_zone, count(*) as n_versions from model_runs group by all)
left join ({CHAMPIONS}) using (bidding_zone)
"""

RUN_REPORT = f"""
with selected as (
    select 'all' as selection, * from model_runs
    union all select 'series', * from model_runs where {_last_logged_value("tags", "series")} = 'B'
    union all select 'experiment', * from model_runs
    where {_last_logged_value("tags", "series")} = 'B' and {_last_logged_value("tags", "exp_id")} = 'EXP-010'
)
select selection, (row_number() over (partition by selection order by start_time desc, run_id))::int as position,
    run_id, coalesce({_last_logged_value("tags", "run_name")}, run_id) as run_name,
    {", ".join(f"coalesce({_last_logged_value('params', name)}, '') as {name}" for name in REPORT_PARAMS)},
    {", ".join(_format_metric(m, split) for split in ("val", "test") for m in ("mae", "rmse", "smape", "rmae", "r2"))}
from selected qualify position <= 50
"""

LEADERBOARD = f"""
with scored as (
    select run_id, bidding_zone, {_last_logged_value("tags", "exp_id")} as exp_id,
        {finite_or_null(_last_logged_value("run_metrics", "mae", "val"))} as val_mae,
        {finite_or_null(_last_logged_value("run_metrics", "mae", "test"))} as test_mae
    from model_runs
)
select *, (rank() over w)::int as mae_rank, val_mae - min(val_mae) over w as gap_to_best,
    run_id in (select run_id from ({CHAMPIONS})) as is_champion
from scored where val_mae is not null window w as (partition by bidding_zone order by val_mae)
"""

MERGED_METRICS = f"""
with logged as (
    select run_id, entry.split, entry.k as metric, entry.v, true as was_there
    from (select run_id, unnest(run_metrics) as entry, generate_subscripts(run_metrics, 1) as i from model_runs)
    where entry.k is not null and entry.split is not null
    qualify i = max(i) over (partition by run_id, entry.split, entry.k)
), scores as (
    select run_id, split, {ACCURACY_COLUMNS}
    from ({USABLE_PREDICTIONS}) semi join model_runs using (run_id) group by all
), computed as (unpivot scores on mae, rmse, smape, r2 into name metric value result)
select run_id, split, metric, coalesce(result, {finite_or_null("v")}) as metric_value,
    case when result is null then 'kept' when was_there then 'updated' else 'inserted' end as outcome
from logged full join computed using (run_id, split, metric)
"""
