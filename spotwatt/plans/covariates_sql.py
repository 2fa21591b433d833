"""DuckDB reference SQL for two consecutive ingestion runs of each zone's stored generation and weather data."""

from spotwatt.plans.ingest_sql import (
    CLEAN_SERIES,
    GENERATION_MIX,
    PRICES_AND_LOADS,
    SOURCE_CONSISTENCY,
)
from spotwatt.plans.inputs_sql import UTC_DATE, VAL_END
from spotwatt.plans.weather_sql import HOURLY_WEATHER

_SPAN = "min(ts) as request_start, max(ts) as request_end"
_COVARIATE_REQUESTS = f"""
select bidding_zone, 'generation' as dataset, null as site, {_SPAN} from ({PRICES_AND_LOADS})
where bidding_zone in (select bidding_zone from ({SOURCE_CONSISTENCY}) where verdict <> 'mixed') group by all
union all
select bidding_zone, 'weather/' || site, site, {_SPAN} from ({CLEAN_SERIES})
join (select bidding_zone, unnest(list_distinct(sites)) as site from market_zones) using (bidding_zone) group by all
"""

STORED_COVARIATES = f"""
with requests as materialized (
    select 1 as turn, * from (
        with price_feed as (from main.price_feed where landed_at < {VAL_END}),
            load_feed as (from main.load_feed where landed_at < {VAL_END})
        from ({_COVARIATE_REQUESTS})
    ) union all select 2, * from ({_COVARIATE_REQUESTS})
), fetched as (
    select turn, bidding_zone, dataset, ts from requests join ({GENERATION_MIX}) using (bidding_zone)
    where site is null and ts between request_start and request_end
    union all
    select turn, bidding_zone, dataset, ts from requests join ({HOURLY_WEATHER}) using (site)
    where {UTC_DATE} between timezone('UTC', request_start)::date and timezone('UTC', request_end)::date
), extents as (
    select turn, bidding_zone, dataset, count(*) as n, min(ts) as first_ts, max(ts) as last_ts from fetched group by all
), outcomes as (
    select bidding_zone, dataset, site, request_start, request_end, n, first_ts, last_ts,
        coalesce(first_ts <= request_start and last_ts >= request_end, false) as covered,
        coalesce(extents.turn = 1 and covered, false) as kept, kept or extents.turn = 2 as is_current
    from requests left join extents using (bidding_zone, dataset) where requests.turn = 2
    qualify row_number() over (partition by bidding_zone, dataset order by kept desc, extents.turn desc) = 1
)
select bidding_zone, dataset, request_start, request_end, if(kept, 'kept', 'replaced') as action,
    if(is_current, n, 0) as row_count, if(is_current, first_ts, null) as first_ts,
    if(is_current, last_ts, null) as last_ts, covered,
    if(bool_and(covered or site is null) over (partition by bidding_zone), coalesce(n_clean, 0), 0) as n_feature_rows
from outcomes
left join (select bidding_zone, count(*) as n_clean from ({CLEAN_SERIES}) group by all) using (bidding_zone)
"""
