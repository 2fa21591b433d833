"""DuckDB reference SQL for the forecast evaluation queries."""

from spotwatt.plans.feature_table_sql import FEATURE_TABLE, FEATURES
from spotwatt.plans.features_sql import with_calendar
from spotwatt.plans.inputs_sql import (
    ACCURACY_COLUMNS,
    PRICE_SERIES,
    TRAIN_END,
    USABLE_PREDICTIONS,
    VAL_END,
    ZONE_WINDOW,
)
from spotwatt.plans.runs_sql import CHAMPIONS

_MEAN_ERROR = "avg(abs(actual - prediction)) as mean_abs_residual, count(*) as n_rows"
_CATEGORIES = ("hour", "day_of_week", "month", "is_holiday")
_RUN_WINDOW = "window w as (partition by run_id, split order by ts)"

_SCORED = f"""
select bidding_zone, ts, run_id, price_eur_mwh as actual, intercept + list_sum(terms) as prediction,
    {", ".join(_CATEGORIES)}
from (
    select *, [entry.weight * cells[list_position({FEATURES}, entry.feature)] for entry in weights] as terms
    from (select *, [{", ".join(f"{name}::double" for name in FEATURES)}] as cells from ({FEATURE_TABLE}))
    join ({CHAMPIONS}) using (bidding_zone) where has_model
) where list_count(terms) = len(terms)
"""

CHAMPION_PREDICTIONS = (
    f"select bidding_zone, ts, run_id, actual, prediction from ({_SCORED})"
)

CHAMPION_TEST_METRICS = f"""
with tested as (
    select *, abs(actual - lag(actual, 168) over w) as naive_error from ({_SCORED}) where ts >= {VAL_END} {ZONE_WINDOW}
), scores as (select bidding_zone, {ACCURACY_COLUMNS}, avg(naive_error) as scale from tested group by all)
select bidding_zone, run_id,
    case when has_model is not true then 'no_model' when not list_has_all({FEATURES}, inputs) then 'missing_feature'
        when n_rows is null then 'no_rows' else 'ok' end as status,
    coalesce(n_rows, 0) as n_rows, mae, rmse, smape, mae / nullif(scale, 0) as rmae, r2
from market_zones left join ({CHAMPIONS}) using (bidding_zone) left join scores using (bidding_zone)
"""

RUN_METRICS = (
    f"select run_id, split, {ACCURACY_COLUMNS} from ({USABLE_PREDICTIONS}) group by all"
)


def _status(scale_column: str) -> str:
    return f"case when {scale_column} is null then 'too_short' when {scale_column} = 0 then 'zero_scale' else 'ok' end"


SCALED_ERRORS = f"""
with runs as (
    select run_id, bidding_zone, split, avg(abs(actual - prediction)) as mae, avg(abs(actual - naive)) as own_scale
    from (select *, lag(actual, 168) over w as naive from ({USABLE_PREDICTIONS})
        window w as (partition by run_id, bidding_zone, split order by ts))
    group by all
), zones as (
    select bidding_zone, avg(abs(price_eur_mwh - naive)) as train_scale
    from (select *, lag(price_eur_mwh, 168) over w as naive from ({PRICE_SERIES}) where ts < {TRAIN_END} {ZONE_WINDOW})
    group by all
)
select run_id, bidding_zone, split, mae, mae / nullif(own_scale, 0) as rmae, mae / nullif(train_scale, 0) as mase,
    {_status("own_scale")} as rmae_status, {_status("train_scale")} as mase_status
from runs left join zones using (bidding_zone)
"""

_AUTOCOVARIANCE_TERMS = " + ".join(
    f"coalesce(centred * lag(centred, {k}) over w, 0)" for k in range(1, 24)
)

DIEBOLD_MARIANO = f"""
with errors as (
    select run_id, model_runs.bidding_zone, ts, abs(actual - prediction) as loss,
        first_value(run_id) over (partition by model_runs.bidding_zone order by start_time, run_id) as reference_run_id
    from ({USABLE_PREDICTIONS}) join model_runs using (run_id) where split = 'test'
), pairs as (
    select own.*, own.loss - other.loss as d, d - avg(d) over (partition by own.run_id) as centred
    from errors as own join errors as other on other.run_id = own.reference_run_id and other.ts = own.ts
    where own.run_id <> own.reference_run_id
), tests as (
    select run_id, bidding_zone, reference_run_id, count(*) as n_pairs, avg(d) as mean_loss_diff, avg(term) as v
    from (select *, centred * centred + 2 * ({_AUTOCOVARIANCE_TERMS}) as term from pairs
        window w as (partition by run_id order by ts))
    group by all
)
select * exclude (v), case when n_pairs > 24 and v > 1e-9 then mean_loss_diff / sqrt(v / n_pairs) end as dm_stat,
    abs(dm_stat) > 1.96 as significant
from tests
"""


def _by_category(keys: str) -> str:
    return " union all ".join(
        f"""select {keys}, '{name}' as "grouping", {name}::varchar as category, {_MEAN_ERROR}
        from scored group by all"""
        for name in _CATEGORIES
    )


def _by_quantile(keys: str) -> str:
    low, high = (
        f"ascending[least((len(ascending) - 1) * k // 5 + {n}, len(ascending))]"
        for n in (1, 2)
    )
    return f"""
    select {keys}, bin, edges[bin] as lower_edge, edges[bin + 1] as upper_edge, {_MEAN_ERROR}
    from (
        select *, greatest(1, len([edge for edge in edges if edge < actual]))::int as bin
        from scored join (
            select {keys}, list_sort(list_distinct(
                [{low} + ({high} - {low}) * ((len(ascending) - 1) * k % 5 / 5) for k in range(6)])) as edges
            from (select {keys}, list(actual order by actual) as ascending from scored group by all)
        ) using ({keys})
        where len(edges) > 1
    ) group by all"""


def _by_direction(keys: str) -> str:
    return f"""
    select {keys}, ['falling', 'flat', 'rising'][sign(step) + 2] as direction, {_MEAN_ERROR}
    from (select *, actual - lag(actual) over (partition by {keys} order by ts) as step from scored)
    where step is not null group by all"""


RESIDUALS_BY_CATEGORY = f"with scored as ({with_calendar(USABLE_PREDICTIONS)}) {_by_category('run_id, split')}"
RESIDUALS_BY_QUANTILE = (
    f"with scored as ({USABLE_PREDICTIONS}) {_by_quantile('run_id, split')}"
)
RESIDUALS_BY_DIRECTION = (
    f"with scored as ({USABLE_PREDICTIONS}) {_by_direction('run_id, split')}"
)

CHAMPION_BREAKDOWN = f"""
with scored as materialized (select * from ({_SCORED}) where ts >= {VAL_END})
{_by_category("bidding_zone")}
union all
select bidding_zone, 'price_quantile', bin::varchar, mean_abs_residual, n_rows from ({_by_quantile("bidding_zone")})
union all
select bidding_zone, 'direction', direction, mean_abs_residual, n_rows from ({_by_direction("bidding_zone")})
"""

RESIDUAL_BAND = f"""
select *, avg(residual) over (w rows window_rows - 1 preceding) as band_mean,
    stddev_pop(residual) over (w rows window_rows - 1 preceding) as band_std
from (
    select run_id, split, ts, actual - prediction as residual,
        least(greatest(count(*) over (partition by run_id, split) // 10, 1), 50)::int as window_rows
    from ({USABLE_PREDICTIONS})
) {_RUN_WINDOW}
"""

SAMPLE_WEEK = f"""
select run_id, bidding_zone, ts, actual, prediction, actual - prediction as residual, abs(residual) as abs_residual
from ({USABLE_PREDICTIONS})
where ts >= timestamptz '2024-03-04 00:00:00+00' and ts < timestamptz '2024-03-11 00:00:00+00'
"""
