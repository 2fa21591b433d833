"""DuckDB reference SQL for the queries that each add one feature group."""

from spotwatt.plans.ingest_sql import ALIGNED_SERIES
from spotwatt.plans.inputs_sql import (
    LAG_COLUMNS,
    LAG_PERIODS,
    PRICE_SERIES,
    UTC_DATE,
    UTC_TIME,
    VAL_END,
    ZONE_WINDOW,
    derivative_columns,
    finite_or_null,
    price_series_sql,
    rolling_columns,
    split_label_sql,
)

_PRICE_TIMES = "select distinct bidding_zone, ts from price_feed"


def _holidays(source_table: str) -> str:
    """Return SQL for each zone's holidays in the years ``source_table`` covers, plus one year before and after.

    Easter is computed with the anonymous Gregorian algorithm of 1876.
    """
    return f"""
    with years as (
        select bidding_zone, unnest(range(year(min({UTC_TIME})) - 1, year(max({UTC_TIME})) + 2)) as y
        from {source_table} group by bidding_zone
    ), easters as (
        select *, y // 100 as century,
            (19 * (y % 19) + century - century // 4 - (century - (century + 8) // 25 + 1) // 3 + 15) % 30 as h,
            (32 + 2 * (century % 4) + 2 * (y % 100 // 4) - h - y % 4) % 7 as l,
            h + l - 7 * ((y % 19 + 11 * h + 22 * l) // 451) + 114 as n,
            make_date(y, n // 31, n % 31 + 1) as easter
        from years
    )
    select distinct bidding_zone,
        coalesce(easter + easter_offset, try_cast(y || '-' || rule_month || '-' || rule_day as date)) as holiday
    from easters join market_zones using (bidding_zone) join holiday_rules using (country)
    where holiday is not null"""


def with_calendar(source_sql: str) -> str:
    """Return SQL that adds the eight calendar columns to the result of ``source_sql``."""
    return f"""
    with dated as (select *, {UTC_DATE} as calendar_date from ({source_sql})), holidays as ({_holidays("dated")})
    select dated.* exclude (calendar_date), hour({UTC_TIME})::int as hour,
        (isodow(calendar_date) - 1)::int as day_of_week, month(calendar_date)::int as month,
        weekofyear(calendar_date)::int as week_of_year,
        coming.holiday is not distinct from calendar_date as is_holiday,
        isodow(calendar_date) < 6 and coming.holiday is distinct from calendar_date as is_workday,
        coming.holiday - calendar_date as days_to_next_holiday, calendar_date - past.holiday as days_since_last_holiday
    from dated
    asof left join holidays as coming on coming.bidding_zone = dated.bidding_zone and calendar_date <= coming.holiday
    asof left join holidays as past on past.bidding_zone = dated.bidding_zone and calendar_date >= past.holiday"""


HOLIDAY_CALENDAR = _holidays("price_feed")
CALENDAR_FEATURES = f"select * exclude (days_to_next_holiday, days_since_last_holiday) from ({with_calendar(_PRICE_TIMES)})"
HOLIDAY_PROXIMITY = f"select bidding_zone, ts, days_to_next_holiday, days_since_last_holiday from ({with_calendar(_PRICE_TIMES)})"

_LOCAL_TIMES = f"""
select bidding_zone, ts as instant, timezone('UTC', timezone(coalesce(time_zone, 'UTC'), ts)) as ts
from ({_PRICE_TIMES})
left join (select * from market_zones where time_zone in (select name from pg_timezone_names())) using (bidding_zone)
"""

LOCAL_CALENDAR_FEATURES = f"""
select bidding_zone, instant as ts, hour, day_of_week, month, week_of_year, is_holiday, is_workday
from ({with_calendar(_LOCAL_TIMES)})
"""

LONG_WEEKENDS = f"""
with dates as (select distinct bidding_zone, {UTC_DATE} as calendar_date from price_feed),
around as (
    select bidding_zone,
        unnest(range(min(calendar_date) - 300, max(calendar_date) + 300, interval 1 day))::date as holiday
    from dates group by bidding_zone
), workdays as (
    select bidding_zone, holiday as workday from around anti join ({HOLIDAY_CALENDAR}) using (bidding_zone, holiday)
    where isodow(holiday) < 6
)
select dates.*, greatest(coming.workday - past.workday - 1, 0)::int as days_off, days_off >= 3 as is_long_weekend
from dates
asof join workdays as coming on coming.bidding_zone = dates.bidding_zone and calendar_date <= coming.workday
asof join workdays as past on past.bidding_zone = dates.bidding_zone and calendar_date >= past.workday
"""

LAG_FEATURES = f"select *, {LAG_COLUMNS} from ({PRICE_SERIES}) {ZONE_WINDOW}"
ROLLING_FEATURES = f"select *, {rolling_columns(0)} from ({PRICE_SERIES}) {ZONE_WINDOW}"
DERIVATIVE_FEATURES = (
    f"select *, {derivative_columns(0)} from ({PRICE_SERIES}) {ZONE_WINDOW}"
)
LEAK_FREE_FEATURES = f"select *, {LAG_COLUMNS}, {rolling_columns(1)}, {derivative_columns(1)} from ({PRICE_SERIES}) {ZONE_WINDOW}"


def _prices_at_offsets(
    hour_offsets: dict[str, int], join_condition: str = "true", extra_columns: str = ""
) -> str:
    columns = ", ".join(
        f"max(other.price_eur_mwh) filter (hours = {n}) as {name}"
        for name, n in hour_offsets.items()
    )
    return f"""
    with prices as (select *, {split_label_sql("ts")} as split from ({PRICE_SERIES})),
    wanted as (
        select *, ts + to_hours(hours) as other_ts from (select *, unnest({list(hour_offsets.values())}) as hours from prices)
    )
    select wanted.bidding_zone, wanted.ts, wanted.price_eur_mwh, {extra_columns} {columns}
    from wanted left join prices as other
        on other.bidding_zone = wanted.bidding_zone and other.ts = other_ts and {join_condition}
    group by all"""


LAGS_BY_TIME = _prices_at_offsets({f"lag_{period}h": -period for period in LAG_PERIODS})
MULTI_STEP_TARGETS = _prices_at_offsets(
    {f"target_{n}": n for n in range(1, 25)},
    "other.split = wanted.split",
    "wanted.split,",
)

AVAILABILITY_COLUMNS = ", ".join(
    f"lag({name}_mw) over w as {name}_mw_lag1h"
    for name in ("coal", "gas", "hydro", "load", "solar", "wind")
)

AVAILABILITY_LAGS = f"""
select bidding_zone, ts, price_eur_mwh, {AVAILABILITY_COLUMNS}
from ({ALIGNED_SERIES}) where price_eur_mwh is not null {ZONE_WINDOW}
"""

KNOWN_LOAD = f"""
select bidding_zone, ts, price_eur_mwh, known.ts as load_ts, known.load_mw from (
    select prices.*, max(struct_pack(loads.ts, record_id, load_mw)) as known
    from ({PRICE_SERIES}) as prices left join (select * from load_feed where isfinite(load_mw)) as loads
        on loads.bidding_zone = prices.bidding_zone and landed_at <= prices.ts
        and epoch_us(loads.ts) + 3600000000 <= epoch_us(prices.ts)
    group by all
)
"""

_FLOW_LAG_COLUMNS = ", ".join(
    f"lag(flow{n}.flow_mw) over w as flow{n}_lag1h" for n in range(1, 6)
)
_FLOW_JOINS = " ".join(
    f"""left join flows as flow{n}
        on (flow{n}.bidding_zone, flow{n}.neighbour, flow{n}.ts) = (prices.bidding_zone, neighbours[{n}], prices.ts)"""
    for n in range(1, 6)
)

LAGGED_FLOWS = f"""
with flows as (
    select bidding_zone, neighbour, ts, {finite_or_null("flow_mw")} as flow_mw from flow_feed
    qualify row_number() over (partition by bidding_zone, neighbour, ts order by record_id desc) = 1
)
select prices.*, {_FLOW_LAG_COLUMNS}
from ({PRICE_SERIES}) as prices left join market_zones using (bidding_zone) {_FLOW_JOINS}
window w as (partition by prices.bidding_zone order by prices.ts)
"""

_VALUE_COLUMNS = ["price_eur_mwh", *(f"lag_{period}h" for period in LAG_PERIODS)]

CHANGED_LAG_FEATURES = f"""
with stale as (
    select *, {LAG_COLUMNS} from ({price_series_sql(f"(from price_feed where landed_at < {VAL_END})")}) {ZONE_WINDOW}
), fresh as ({LAG_FEATURES})
select bidding_zone, ts,
    case when stale.ts is null then 'inserted' when fresh.ts is null then 'deleted' else 'updated' end as change,
    {", ".join(f"fresh.{name}" for name in _VALUE_COLUMNS)}
from stale full join fresh using (bidding_zone, ts)
where {" or ".join(f"stale.{name} is distinct from fresh.{name}" for name in _VALUE_COLUMNS)}
"""
