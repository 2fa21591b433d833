"""DuckDB reference SQL for the full feature table and the queries that read it."""

from spotwatt.plans.features_sql import AVAILABILITY_COLUMNS, with_calendar
from spotwatt.plans.ingest_sql import CLEAN_SERIES
from spotwatt.plans.inputs_sql import (
    LAG_COLUMNS,
    LAG_PERIODS,
    TRAIN_END,
    VAL_END,
    ZONE_WINDOW,
    derivative_columns,
    rolling_columns,
    split_label_sql,
)
from spotwatt.plans.weather_sql import join_weather_sql
from spotwatt.settings import WEATHER_VARIABLES

_COVARIATE_COLUMNS = ["coal_mw", "gas_mw", "hydro_mw", "load_mw", "solar_mw", "wind_mw"]
FEATURE_GROUPS = {
    "calendar": [
        *("hour", "day_of_week", "month", "week_of_year", "is_holiday", "is_workday"),
        *("days_to_next_holiday", "days_since_last_holiday"),
    ],
    "availability_lag": [f"{name}_lag1h" for name in _COVARIATE_COLUMNS],
    "weather": [f"site{n}__{name}" for n in (1, 2, 3, 4) for name in WEATHER_VARIABLES],
    "lag": [f"lag_{period}h" for period in LAG_PERIODS],
    "rolling": [
        f"rolling_{stat}_{window_size}h"
        for window_size in (24, 168)
        for stat in ("mean", "std")
    ],
    "derivative": [
        f"price_eur_mwh_diff_{order}_w{window_size}"
        for window_size in (3, 6, 12)
        for order in (1, 2)
    ],
}
FEATURES = [name for names in FEATURE_GROUPS.values() for name in names]

_WITH_COVARIATES = f"""
select * exclude ({", ".join(_COVARIATE_COLUMNS)}), {AVAILABILITY_COLUMNS} from ({with_calendar(CLEAN_SERIES)}) {ZONE_WINDOW}
"""

FEATURE_TABLE = f"""
select *, {LAG_COLUMNS}, {rolling_columns(0)}, {derivative_columns(0)}
from ({join_weather_sql(_WITH_COVARIATES)}) {ZONE_WINDOW}
"""

_COLUMN_SPECS = [
    ("bidding_zone", "identifier", "base"),
    ("ts", "identifier", "base"),
    ("price_eur_mwh", "target", "base"),
    ("is_imputed", "meta", "imputation"),
    *(
        (name, "feature", group)
        for group, names in FEATURE_GROUPS.items()
        for name in names
    ),
]

COLUMN_PROFILE = f"""
with counts as (select count(*) as n_rows, count(columns(*)) from ({FEATURE_TABLE})),
declared (position, column_name, role, feature_group) as (
    values {", ".join(str((position, *spec)) for position, spec in enumerate(_COLUMN_SPECS, 1))}
)
select column_name, position, role, feature_group, (feature_group = 'availability_lag')::int as availability_lag_hours,
    case when feature_group = 'availability_lag' then replace(column_name, '_lag1h', '') end as derived_from,
    n_rows, n_rows - n_filled as n_null
from declared
join (unpivot counts on columns(* exclude n_rows) into name column_name value n_filled) using (column_name)
"""

_PRICE_HISTORY = FEATURE_GROUPS["lag"] + FEATURE_GROUPS["rolling"]
_SELECTED_FEATURES = [
    *FEATURE_GROUPS["calendar"],
    "load_mw_lag1h",
    *(f"site{n}__wind_speed_100m" for n in (1, 2, 3, 4)),
    *_PRICE_HISTORY,
]

MODEL_INPUT = f"""
select * from (
    select bidding_zone, ts, price_eur_mwh, {split_label_sql("ts")} as split, {", ".join(_SELECTED_FEATURES)} from ({FEATURE_TABLE})
) where columns(*) is not null
"""

SPLIT_SUMMARY = f"with features as materialized ({FEATURE_TABLE}) " + " union all ".join(
    f"""select '{selection}' as selection, bidding_zone, {split_label_sql("ts")} as split, count(*) as n_rows,
        min(ts) as first_ts, max(ts) as last_ts
    from features where {" and ".join(f"{name} is not null" for name in names)} group by all"""
    for selection, names in {
        "calendar": FEATURE_GROUPS["calendar"],
        "lags": _PRICE_HISTORY,
        "all": FEATURES,
    }.items()
)

TRAINING_SNAPSHOT = (
    f"select * from ({FEATURE_TABLE}) where ts < {TRAIN_END} and columns(*) is not null"
)

_MONITORED_COLUMNS = ", ".join(
    ["price_eur_mwh", "load_mw_lag1h", *FEATURE_GROUPS["weather"]]
)

FEATURE_DRIFT = f"""
with features as materialized ({FEATURE_TABLE}),
sides as (
    select bidding_zone, true as trained_on, {_MONITORED_COLUMNS} from features where ts < {TRAIN_END} and columns(*) is not null
    union all select bidding_zone, false, {_MONITORED_COLUMNS} from features where ts >= {VAL_END}
), cells as (unpivot sides on {_MONITORED_COLUMNS} into name column_name value value),
sorted as (
    select bidding_zone, column_name, list(value order by value) as ascending from cells where trained_on group by all
), cuts as (
    select bidding_zone, column_name,
        list_distinct([ascending[(k * len(ascending) + 9) // 10] for k in range(1, 10)]) as cuts
    from sorted
), bins as (
    select bidding_zone, column_name, len([cut for cut in cuts if cut < value]) as bin,
        count(*) filter (trained_on) as n_old, count(*) filter (not trained_on) as n_new
    from cells join cuts using (bidding_zone, column_name) group by all
), shares as (
    select *, (sum(n_old) over per_column)::bigint as n_reference, (sum(n_new) over per_column)::bigint as n_current,
        greatest(n_old / n_reference, 0.0001) as r, greatest(n_new / n_current, 0.0001) as c
    from bins window per_column as (partition by bidding_zone, column_name)
)
select bidding_zone, column_name, n_reference, n_current, sum((c - r) * ln(c / r)) as psi
from shares where n_current > 0 group by all
"""
