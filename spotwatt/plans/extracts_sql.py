"""DuckDB reference SQL for the CSV extract queries."""

from spotwatt.plans.inputs_sql import UTC_DATE, finite_or_null

_CLOCK = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_FILES = r"""
select file_id, upper(trim(zone_label, ' ')) as bidding_zone, regexp_split_to_array(csv_text, '\r?\n') as lines,
    coalesce(lines[1] = 'timestamp,price,currency', false) as header_ok
from price_files
"""

_LINES = rf"""
select file_id, bidding_zone, line_number,
    case when len(fields) <> 3 then null
        when regexp_full_match(fields[1], '{_CLOCK}') then try_cast(fields[1] || 'Z' as timestamptz)
        when regexp_full_match(fields[1], '{_CLOCK}(Z|[+-]\d\d:\d\d)') then try_cast(fields[1] as timestamptz)
    end as ts,
    {finite_or_null("try_cast(fields[2] as double)")} as price, nullif(upper(fields[3]), '') as currency
from (
    select *, [trim(field, ' ') for field in string_split(line, ',')] as fields
    from (
        select file_id, bidding_zone, unnest(lines) as line, generate_subscripts(lines, 1) as line_number
        from ({_FILES}) where header_ok
    )
    where line_number > 1 and line <> ''
)
"""

_VALID_LINES = f"select * from ({_LINES}) semi join market_zones using (bidding_zone) where ts is not null"

EXTRACT_PRICES = f"select * exclude (line_number) from ({_VALID_LINES})"

EXTRACT_FAULTS = f"""
with lines as (
    select *, ts < lag(ts ignore nulls) over (partition by file_id order by line_number) as goes_back from ({_LINES})
), faults as (
    select file_id, header_ok, count(line_number) as n_lines, count(line_number) - count(ts) as n_invalid,
        count(ts) filter (price is null) as n_null_price, count(ts) - count(distinct ts) as n_duplicate_ts,
        count(*) filter (goes_back) as n_out_of_order
    from (select file_id, header_ok from ({_FILES})) left join lines using (file_id) group by all
)
select *, header_ok and n_invalid + n_null_price + n_duplicate_ts + n_out_of_order = 0 as passed from faults
"""

PRICES_IN_EUR = f"""
with prices as (
    select *, {UTC_DATE} as price_date from ({_VALID_LINES}) where price is not null
    qualify row_number() over (partition by bidding_zone, ts order by file_id desc, line_number desc) = 1
), rates as (
    select distinct * from fx_rates where isfinite(units_per_eur) and units_per_eur > 0 and currency <> 'EUR'
), rated as (
    select bidding_zone, ts, price, prices.currency, rate_date,
        case when prices.currency = 'EUR' then 1 else units_per_eur end as units_per_eur
    from prices asof left join rates on prices.currency = rates.currency and price_date >= rate_date
)
select *, price / units_per_eur as price_eur_mwh from rated
"""
