"""DuckDB SQL for forecasts with a closed-form solution."""

from spotwatt.plans.ingest_sql import FORWARD_FILLED, RESAMPLED_PRICES
from spotwatt.plans.inputs_sql import (
    LAG_PERIODS,
    PRICE_SERIES,
    TRAIN_END,
    UTC_DATE,
    ZONE_WINDOW,
    finite_or_null,
    split_label_sql,
)

_ERROR_METRICS = "avg(abs(actual - prediction)) as mae, sqrt(avg(pow(actual - prediction, 2))) as rmse"
# Univariate ridge regression of actual on x, with an L2 penalty of 1.
_RIDGE_COEFFICIENTS = "regr_sxy(actual, x) / (regr_sxx(actual, x) + 1) as slope, avg(actual) - slope * avg(x) as intercept"


def naive_forecasts(prices_sql: str) -> str:
    """Build SQL for the mean, persistence and seasonal naive forecasts on the validation and test splits."""
    return f"""
    with labelled as (select bidding_zone, ts, {split_label_sql("ts")} as split, price_eur_mwh as actual from ({prices_sql})),
    training as (
        select bidding_zone, count(*) as n_train, avg(actual) as mean, arg_max(actual, ts) as persistence,
            list(actual order by ts)[-least(168, count(*)):] as season
        from labelled where split = 'train' group by bidding_zone
    ), held_out as (
        select *, row_number() over (partition by bidding_zone, split order by ts) - 1 as i
        from labelled where split <> 'train'
    )
    select * exclude (season), coalesce(season[i % len(season) + 1], 0) as seasonal_naive
    from held_out left join training using (bidding_zone)"""


PERSISTENCE_FORECASTS = f"""
select bidding_zone, ts, split, actual, persistence as prediction from ({naive_forecasts(PRICE_SERIES)})
where n_train is not null
"""

SEASONAL_NAIVE_FORECASTS = f"""
select bidding_zone, ts, split, actual, seasonal_naive as prediction from ({naive_forecasts(PRICE_SERIES)})
"""

_ROWS_AFTER_WARMUP = f"""
select * from ({FORWARD_FILLED}) where price_eur_mwh is not null and load_mw is not null
{ZONE_WINDOW} qualify row_number() over w > 168
"""

BASELINE_ERRORS = f"""
select bidding_zone, model, n_train, count(*) as n_val, {_ERROR_METRICS}
from (unpivot ({naive_forecasts(_ROWS_AFTER_WARMUP)}) on mean, persistence, seasonal_naive into name model value prediction)
where split = 'val' and n_train is not null group by all
"""

MONTHLY_BACKTEST = f"""
with lagged as (
    select bidding_zone, date_trunc('month', {UTC_DATE})::date as fold_start, price_eur_mwh as actual,
        lag(price_eur_mwh, 24) over w as x
    from ({PRICE_SERIES}) {ZONE_WINDOW} qualify x is not null
), models as (
    select folds.*, count(*) as n_train, {_RIDGE_COEFFICIENTS}
    from (select distinct bidding_zone, fold_start from lagged) as folds
    join lagged on lagged.bidding_zone = folds.bidding_zone and lagged.fold_start < folds.fold_start
    group by folds.bidding_zone, folds.fold_start
)
select bidding_zone, fold_start, n_train, count(*) as n_test, {_ERROR_METRICS}, avg(abs(actual - x)) as naive_mae
from (select *, intercept + slope * x as prediction from lagged join models using (bidding_zone, fold_start))
group by all
"""

COARSE_FORECASTS = f"""
with periods as (
    select resolution, bidding_zone, period_start, mean_price as actual,
        lag(mean_price) over (partition by resolution, bidding_zone order by period_start) as x,
        period_start + if(resolution = 'weekly', 6, 0) < date '2023-12-31' as is_train
    from ({RESAMPLED_PRICES}) qualify x is not null
), models as (select resolution, bidding_zone, {_RIDGE_COEFFICIENTS} from periods where is_train group by resolution, bidding_zone)
select resolution, bidding_zone, period_start, if(period_start < date '2024-06-30', 'val', 'test') as split, actual,
    intercept + slope * x as prediction
from periods join models using (resolution, bidding_zone) where not is_train
"""

_WEIGHTS = ", ".join(
    finite_or_null(f"weights[list_position(features, 'lag_{period}h')].weight")
    + f" as w{period}"
    for period in LAG_PERIODS
)
_NEXT_PRICE = " + ".join(
    ["intercept", *(f"w{period} * path[-{period}]" for period in LAG_PERIODS)]
)

RECURSIVE_FORECASTS = f"""
with recursive prices as ({PRICE_SERIES}),
models as (
    select bidding_zone, {finite_or_null("intercept")} as intercept, {_WEIGHTS}
    from (select *, [entry.feature for entry in weights] as features from model_runs)
    where list_sort(features) = {sorted(f"lag_{period}h" for period in LAG_PERIODS)}
    qualify row_number() over (partition by bidding_zone order by start_time desc, run_id desc) = 1
), needed as (
    select bidding_zone, ts as origin_ts, ts - to_hours(unnest(range(168))) as ts
    from prices where ts >= {TRAIN_END} and timezone('UTC', ts)::time = time '23:00:00'
), steps as (
    select bidding_zone, origin_ts, 0 as horizon_step, list(price_eur_mwh order by ts) as path
    from needed left join prices using (bidding_zone, ts) group by bidding_zone, origin_ts
    union all
    select bidding_zone, origin_ts, horizon_step + 1, list_append(path, {_NEXT_PRICE})
    from steps join models using (bidding_zone) where horizon_step < 24
), forecasts as (
    select bidding_zone, origin_ts, horizon_step, origin_ts + to_hours(horizon_step) as ts, path[-1] as prediction
    from steps where horizon_step > 0
)
select forecasts.*, price_eur_mwh as actual from forecasts left join prices using (bidding_zone, ts)
"""

# The 24-hour forecast horizon after each zone's latest price, with the min and max of its last 168 prices.
FORECAST_HOURS = f"""
select *, origin_ts + to_hours(horizon_step) as ts from (
    select bidding_zone, max(ts) as origin_ts, unnest(range(1, 25))::int as horizon_step,
        list_min(arg_max(price_eur_mwh, ts, 168)) as low, list_max(arg_max(price_eur_mwh, ts, 168)) as high
    from ({PRICE_SERIES}) group by bidding_zone having count(*) > 168
)
"""
