"""DuckDB SQL for the weather queries."""

from spotwatt.plans.ingest_sql import CLEAN_SERIES
from spotwatt.plans.inputs_sql import (
    PRICE_SERIES,
    START,
    UTC_DATE,
    finite_or_null,
    parse_offset_timestamp,
)
from spotwatt.settings import WEATHER_VARIABLES

_SLOTS = (1, 2, 3, 4)
_MINUTE = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d"

_VALUE_LISTS = ", ".join(
    f"""[{finite_or_null("try_cast(text as double)")} for text in json_extract_string(document, '$.hourly.{name}[*]')]
        as {name}"""
    for name in WEATHER_VARIABLES
)
_HAS_MISSING_ARRAY = " or ".join(
    f"json_type(document, '$.hourly.{name}') is distinct from 'ARRAY'"
    for name in ("time", *WEATHER_VARIABLES)
)

_PAYLOADS = f"""
select *, case when data_source = 'synthetic' then 'synthetic'
    when json_type(document) is distinct from 'OBJECT' then 'malformed' when {_HAS_MISSING_ARRAY} then 'missing_data'
    when list_count(times) < len(times) then 'bad_time' when list_unique(times) < len(times) then 'duplicate_time'
    else 'ok' end as status
from (
    select *, {_VALUE_LISTS},
        [case when regexp_full_match(text, '{_MINUTE}') then try_cast(text || ':00Z' as timestamptz) end
            for text in json_extract_string(document, '$.hourly.time[*]')] as times
    from (
        select distinct payload_id, site, data_source, case when json_valid(body) then body end as document
        from weather_payloads
    )
)
"""

_PAYLOAD_HOURS = f"""
select * from (
    select payload_id, site, unnest(times) as ts, {", ".join(f"unnest({name}) as {name}" for name in WEATHER_VARIABLES)}
    from ({_PAYLOADS}) where status = 'ok'
) where ts is not null
"""

HOURLY_WEATHER = f"""
select * exclude (payload_id) from ({_PAYLOAD_HOURS}) qualify payload_id = max(payload_id) over (partition by site, ts)
"""

PAYLOAD_AUDIT = f"""
select payload_id, site, status, case when status = 'ok' then count(ts) end as n_hours,
    min(ts) as first_ts, max(ts) as last_ts,
    case when status = 'ok' then 5 * count(ts) - {" - ".join(f"count({name})" for name in WEATHER_VARIABLES)} end
        as n_missing_values
from (select payload_id, site, status from ({_PAYLOADS})) left join ({_PAYLOAD_HOURS}) using (payload_id, site)
group by payload_id, site, status
"""


def _cache_coverage_sql(variables: tuple[str, ...]) -> str:
    return f"""
    with spans as (
        select bidding_zone, min(ts) as request_start, max(ts) as request_end
        from price_feed where ts >= {START} group by all
    ), requests as (
        select distinct * from (select bidding_zone, unnest(sites) as site, cache_manifest from market_zones)
        join spans using (bidding_zone) where site is not null
    ), entries as (
        select *, json_extract(case when json_valid(cache_manifest) then cache_manifest end, '/' || site) as entry,
            {parse_offset_timestamp("json_extract_string(entry, '$.date_range[0]')")} as first_ts,
            {parse_offset_timestamp("json_extract_string(entry, '$.date_range[1]')")} as last_ts
        from requests
    )
    select *, case when entry is null or json_type(entry) = 'NULL' then 'absent'
        when first_ts is null or last_ts is null or json_type(entry, '$.variables') is distinct from 'ARRAY'
            then 'malformed'
        when json_extract_string(entry, '$.source') = 'synthetic' then 'synthetic'
        when first_ts > request_start or last_ts < request_end then 'range'
        when not list_has_all(json_extract_string(entry, '$.variables[*]'), {list(variables)}) then 'variables'
    end as reason
    from entries"""


COVERAGE_MISSES = f"""
select bidding_zone, site, request_start, request_end, reason from ({_cache_coverage_sql(WEATHER_VARIABLES)})
where reason is not null
"""

REFRESHED_MANIFEST = f"""
with verdicts as ({_cache_coverage_sql(WEATHER_VARIABLES)})
select bidding_zone, site, 'kept' as action, first_ts, last_ts,
    case when json_type(entry, '$.row_count') in ('BIGINT', 'UBIGINT')
        then try_cast(json_extract(entry, '$.row_count') as bigint) end as row_count
from verdicts where reason is null
union all
select bidding_zone, verdicts.site, if(count(ts) = 0, 'failed', 'replaced'), min(ts), max(ts), nullif(count(ts), 0)
from verdicts left join ({HOURLY_WEATHER}) as weather on weather.site = verdicts.site
    and {UTC_DATE} between timezone('UTC', request_start)::date and timezone('UTC', request_end)::date
where reason is not null group by bidding_zone, verdicts.site
"""

COVERED_WEATHER = f"""
select bidding_zone, weather.*
from ({_cache_coverage_sql(("temperature_2m", "wind_speed_100m"))}) join ({HOURLY_WEATHER}) as weather using (site)
where reason is null and ts between first_ts and last_ts
"""


def join_weather_sql(base_query: str) -> str:
    """Return SQL that left-joins each row of ``base_query`` to the weather at its zone's four sites."""
    columns = ", ".join(
        f"site{n}.{name} as site{n}__{name}"
        for n in _SLOTS
        for name in WEATHER_VARIABLES
    )
    joins = " ".join(
        f"left join weather as site{n} on site{n}.site = sites[{n}] and site{n}.ts = base.ts"
        for n in _SLOTS
    )
    return f"""
    with weather as ({HOURLY_WEATHER})
    select base.*, {columns} from ({base_query}) as base left join market_zones using (bidding_zone) {joins}"""


PRICES_WITH_WEATHER = join_weather_sql(PRICE_SERIES)

WIND_SPEED_CHANGES = f"""
select site, ts, wind_speed_100m,
    avg(wind_speed_100m) over (w rows 2 preceding)
        - avg(wind_speed_100m) over (w rows between 3 preceding and 1 preceding) as wind_speed_100m_diff_1_w3
from ({HOURLY_WEATHER}) window w as (partition by site order by ts)
"""

_MISSING_PER_SITE = ", ".join(
    f"count(*) - count({' + '.join(f'site{n}__{name}' for name in WEATHER_VARIABLES)}) as n_missing_site{n}"
    for n in _SLOTS
)

MERGE_DIAGNOSTICS = f"""
select *, wind_corr is null or abs(wind_corr) < 0.05 as suspect from (
    select bidding_zone, count(*) as n_rows, {_MISSING_PER_SITE},
        {finite_or_null("corr(site1__wind_speed_100m, wind_mw)")} as wind_corr
    from ({join_weather_sql(CLEAN_SERIES)}) group by all
)
"""
