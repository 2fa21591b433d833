"""DuckDB SQL for the ingest queries."""

from spotwatt.plans.inputs_sql import (
    PRICE_SERIES,
    START,
    UTC_DATE,
    finite_or_null,
    latest,
)

# Regex matching the psr_type labels of each energy source.
_SOURCES = {
    "wind_mw": "wind",
    "solar_mw": "solar",
    "coal_mw": "coal|lignite",
    "gas_mw": "gas",
    "hydro_mw": "hydro",
}
_PRICE_AND_LOAD = ["price_eur_mwh", "load_mw"]

MERGED_GENERATION_CHUNKS = f"""
select distinct bidding_zone, unit_id, ts, measure_kind, psr_type, {finite_or_null("mw")} as mw, chunk_seq
from generation_feed
join (select * from market_zones where time_zone in (select name from pg_timezone_names())) using (bidding_zone)
where ts between make_timestamptz(chunk_year, 1, 1, 0, 0, 0, time_zone)
    and make_timestamptz(chunk_year + 1, 1, 1, 0, 0, 0, time_zone)
qualify chunk_seq = max(chunk_seq) over (partition by bidding_zone, ts)
"""

_SOURCE_SUMS = ", ".join(
    f"""case when bool_or(bool_or(regexp_matches(lower(psr_type), '{pattern}'))) over (partition by bidding_zone)
        then coalesce(sum(mw) filter (regexp_matches(lower(psr_type), '{pattern}')), 0) end as {name}"""
    for name, pattern in _SOURCES.items()
)

GENERATION_MIX = f"""
select bidding_zone, ts, {_SOURCE_SUMS}
from ({MERGED_GENERATION_CHUNKS}) where measure_kind = 'generation' group by bidding_zone, ts
"""

PRICES_AND_LOADS = f"""
select * from ({latest("price_feed", "price_eur_mwh")})
full join ({latest("load_feed", "load_mw")}) using (bidding_zone, ts)
where ts >= {START}
"""

ALIGNED_SERIES = f"""
select * from ({PRICES_AND_LOADS}) full join ({GENERATION_MIX}) using (bidding_zone, ts)
where ts >= {START} and bidding_zone in (select bidding_zone from market_zones)
"""

SOURCE_CONSISTENCY = """
with datasets as (
    select bidding_zone, 'price' as dataset, data_source from price_feed
    union select bidding_zone, 'load', data_source from load_feed
    union select bidding_zone, 'generation', data_source from generation_feed
    union select bidding_zone, 'weather/' || site, data_source
    from (select bidding_zone, unnest(sites) as site from market_zones) join weather_payloads using (site)
), listed as (
    select bidding_zone,
        string_agg(distinct dataset, ',' order by dataset) filter (data_source = 'synthetic') as made_up,
        string_agg(distinct dataset, ',' order by dataset) filter (data_source <> 'synthetic') as measured
    from market_zones left join datasets using (bidding_zone) group by all
)
select bidding_zone,
    case when made_up is not null and measured is not null then 'mixed' when made_up is not null then 'synthetic'
        when measured is not null then 'real' else 'empty' end as verdict,
    coalesce(made_up, '') as synthetic_datasets, coalesce(measured, '') as real_datasets
from listed
"""


def _grid_sql(source_sql: str, columns: list[str], step_hours: int = 1) -> str:
    """Build SQL that reindexes rows to a regular time grid, adding a gap group ID (``run``) and length (``gap``)."""
    sunday_offset = (
        " + to_hours(24 * (7 - isodow(timezone('UTC', min(ts)))))"
        if step_hours == 168
        else ""
    )
    return f"""
    with observed as ({source_sql}),
    spans as (select bidding_zone, min(ts){sunday_offset} as origin, max(ts) as last_ts from observed group by all),
    slots as (
        select bidding_zone, origin,
            unnest(range(floor((epoch(last_ts) - epoch(origin)) / {3600 * step_hours})::bigint + 1)) as slot
        from spans
    ), laid as (
        select *, {" and ".join(f"{name} is not null" for name in columns)} as complete
        from (select bidding_zone, slot, origin + to_hours(slot * {step_hours}) as ts from slots)
        left join observed using (bidding_zone, ts)
    ), runs as (select *, sum(complete::int) over (partition by bidding_zone order by slot) as run from laid)
    select *, count(*) filter (not complete) over (partition by bidding_zone, run) as gap from runs"""


def _fill_gaps_sql(
    source_sql: str, columns: list[str], step_hours: int = 1, interpolate: bool = False
) -> str:
    def build_fill_expr(name: str) -> str:
        prev_value = f"last_value({name} ignore nulls) over back"
        next_value = f"last_value({name} ignore nulls) over ahead"
        observed_slot = f"case when {name} is not null then slot end"
        fraction = f"(slot - max({observed_slot}) over back) / (min({observed_slot}) over ahead - max({observed_slot}) over back)"
        return (
            f"coalesce({prev_value} + ({next_value} - {prev_value}) * {fraction}, {prev_value})"
            if interpolate
            else prev_value
        )

    filled_columns = ", ".join(
        f"coalesce({name}, case when gap <= 2 then {build_fill_expr(name)} end) as {name}"
        for name in columns
    )
    return f"""
    select * exclude (complete), not complete and {" and ".join(f"{c} is not null" for c in columns)} as is_imputed
    from (
        select bidding_zone, ts, {filled_columns}, complete from ({_grid_sql(source_sql, columns, step_hours)})
        window back as (partition by bidding_zone order by slot),
            ahead as (partition by bidding_zone order by slot desc)
    )"""


FORWARD_FILLED = _fill_gaps_sql(PRICES_AND_LOADS, _PRICE_AND_LOAD)
INTERPOLATED = _fill_gaps_sql(PRICES_AND_LOADS, _PRICE_AND_LOAD, interpolate=True)

_VALIDATED_SERIES = f"""
select * from ({ALIGNED_SERIES})
where bidding_zone not in (select bidding_zone from ({SOURCE_CONSISTENCY}) where verdict = 'mixed')
"""

CLEAN_SERIES = f"select * from ({_fill_gaps_sql(_VALIDATED_SERIES, [*_PRICE_AND_LOAD, *_SOURCES])}) where columns(*) is not null"

MANIFEST_WITHOUT_HASH = f"""
with laid as (
    select bidding_zone, count(*) as n_grid_rows,
        {", ".join(f"count({name}) as n_{name.partition('_')[0]}" for name in [*_PRICE_AND_LOAD, *_SOURCES])}
    from ({_grid_sql(_VALIDATED_SERIES, [*_PRICE_AND_LOAD, *_SOURCES])}) group by all
), kept as (
    select bidding_zone, min(ts) as first_ts, max(ts) as last_ts, count(*) as n, count(*) filter (is_imputed) as imputed
    from ({CLEAN_SERIES}) group by all
)
select bidding_zone, first_ts, last_ts, n_grid_rows, coalesce(n, 0) as row_count,
    coalesce(imputed, 0) as n_imputed_rows, n_grid_rows - coalesce(n, 0) as n_dropped_rows,
    laid.* exclude (bidding_zone, n_grid_rows)
from laid left join kept using (bidding_zone)
"""

MISSING_RUNS = f"""
select bidding_zone, min(ts) as run_start, max(ts) as run_end, count(*) as n_periods,
    count(*) - count(price_eur_mwh) as n_price_missing, count(*) - count(load_mw) as n_load_missing,
    count(*) <= 2 as fillable
from ({_grid_sql(PRICES_AND_LOADS, _PRICE_AND_LOAD)}) where not complete group by bidding_zone, run
"""

_LATEST_PRICES = (
    f"select * from ({latest('price_feed', 'price_eur_mwh')}) where ts >= {START}"
)

COARSE_GRIDS = f"""
select 'daily' as resolution, * from ({_fill_gaps_sql(_LATEST_PRICES, ["price_eur_mwh"], 24)})
union all select 'weekly', * from ({_fill_gaps_sql(_LATEST_PRICES, ["price_eur_mwh"], 168)})
"""

RESAMPLED_PRICES = f"""
with prices as ({PRICE_SERIES})
select 'daily' as resolution, bidding_zone, {UTC_DATE} as period_start, count(*) as n_prices,
    avg(price_eur_mwh) as mean_price
from prices group by all
union all
select 'weekly', bidding_zone, date_trunc('week', {UTC_DATE})::date, count(*), avg(price_eur_mwh)
from prices group by all
"""

GAP_REPORT = f"""
with times as (
    select 'price' as feed, bidding_zone, ts from price_feed
    union select 'load', bidding_zone, ts from load_feed
    union select 'generation', bidding_zone, ts from generation_feed
), steps as (
    select *, epoch_us(ts) - lag(epoch_us(ts)) over (partition by feed, bidding_zone order by ts) as step
    from times where ts >= {START}
)
select feed, bidding_zone, count(*) as n_times, count(*) filter (step > 10800000000) as n_long_gaps,
    coalesce(max(step), 0) // 1000000 as max_step_seconds
from steps group by all
"""

FEED_CONTRACT_REPORT = f"""
with delivered as (
    select 'price' as feed, bidding_zone, ts, {finite_or_null("price_eur_mwh")} as value from price_feed
    union all select 'load', bidding_zone, ts, {finite_or_null("load_mw")} from load_feed
), counted as (
    select *, count(distinct value) over (partition by feed, bidding_zone, ts) as n_values from delivered
), faults as (
    select feed, bidding_zone, count(*) as n_rows, count(*) - count(value) as n_missing,
        count(*) - count(distinct ts) as n_duplicate_ts, count(distinct ts) filter (n_values > 1) as n_conflicting_ts,
        bidding_zone in (select bidding_zone from market_zones) as known_zone
    from counted group by feed, bidding_zone
)
select *, known_zone and n_duplicate_ts = 0 as passes_ingest,
    known_zone and n_duplicate_ts = 0 and n_missing = 0 as passes_strict
from faults
"""
