"""DuckDB SQL for the final state of the streaming jobs after all input rows are processed."""

from spotwatt.plans.ingest_sql import PRICES_AND_LOADS
from spotwatt.plans.inputs_sql import (
    LAG_PERIODS,
    PRICE_SERIES,
    START,
    UTC_DATE,
    ZONE_WINDOW,
    finite_or_null,
    price_series_sql,
    parse_offset_timestamp,
)
from spotwatt.plans.runs_sql import CHAMPIONS

STORED_PRICES = f"""
select bidding_zone, ts, {finite_or_null("price_eur_mwh")} as price_eur_mwh, record_id, landed_at,
    min(landed_at) over (partition by bidding_zone, ts) as first_landed_at
from price_feed where ts >= {START}
qualify row_number() over (partition by bidding_zone, ts order by record_id desc) = 1
"""

ALIGNED_FEEDS = f"select *, price_eur_mwh is not null and load_mw is not null as is_complete from ({PRICES_AND_LOADS})"

GAP_ALERTS = f"""
select bidding_zone, lag(ts) over w as last_seen_ts, ts as resumed_ts,
    (epoch_us(ts) - epoch_us(last_seen_ts)) // 1000000 as gap_seconds
from load_feed where isfinite(load_mw) {ZONE_WINDOW} qualify epoch_us(ts) - epoch_us(last_seen_ts) > 10800000000
"""

PUBLICATION_LAG = f"""
select bidding_zone, {UTC_DATE} as delivery_date, count(*) as n_times, count(*) filter (delay > 60) as n_late,
    avg(delay) as mean_delay_minutes, max(delay) as max_delay_minutes
from (
    select bidding_zone, ts, (epoch_us(min(landed_at)) - epoch_us(ts)) / 60000000 as delay
    from load_feed where isfinite(load_mw) group by bidding_zone, ts
) group by all
"""

_LATEST_LAG_COLUMNS = ", ".join(
    f"newest_first[{period}] as lag_{period}h" for period in LAG_PERIODS
)
_LATEST_ROLLING_COLUMNS = ", ".join(
    f"list_avg(newest_first[:{n}]) as rolling_mean_{n}h, list_stddev_samp(newest_first[:{n}]) as rolling_std_{n}h"
    for n in (24, 168)
)

NEXT_HOUR_FEATURES = f"""
select bidding_zone, next_ts, {_LATEST_LAG_COLUMNS}, {_LATEST_ROLLING_COLUMNS} from (
    select bidding_zone, max(ts) + to_hours(1) as next_ts, list(price_eur_mwh order by ts desc) as newest_first
    from ({price_series_sql("(from price_feed where isfinite(price_eur_mwh))")}) group by all
)
"""

# CTEs that parse the requests and compute the first validation error and the prediction for each feature object.
_REQUEST_VALIDATION_CTES = f"""
with ranges (feature, low, high) as (
    values ('hour', 0, 23), ('day_of_week', 0, 6), ('month', 1, 12), ('week_of_year', 1, 53),
        ('is_holiday', 0, 1), ('is_workday', 0, 1)
), requests as (
    select *, json_extract(document, '$.features[*]') as listed,
        json_type(document, '$.features') is distinct from 'ARRAY'
            or len([item for item in listed if json_type(item) is distinct from 'OBJECT']) > 0 as malformed
    from (
        select distinct request_id, bidding_zone, case when json_valid(body)
            and not regexp_matches(regexp_replace(body, '"[^"]*"', '', 'g'), '(?i)nan|inf') then body end as document
        from scoring_requests
    ) left join ({CHAMPIONS}) using (bidding_zone)
), items as (
    select request_id, bidding_zone, run_id, intercept, weights, inputs, unnest(listed) as item,
        (generate_subscripts(listed, 1) - 1)::int as row_index
    from requests where not malformed and has_model
), cells as (
    select request_id, row_index, entry.feature, entry.weight, json_extract(item, '/' || entry.feature) as cell,
        case when json_type(cell) in ('BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE')
            then {finite_or_null("try_cast(cell as double)")} end as number
    from (select request_id, row_index, item, unnest(weights) as entry from items)
), sums as (
    select request_id, row_index, sum(weight * number) as total, bool_or(number is null) as bad_value,
        bool_or(number not between low and high) as out_of_range
    from cells left join ranges using (feature) group by all
), objects as (
    select *, {parse_offset_timestamp("json_extract_string(item, '$.timestamp')")} as ts, intercept + total as prediction,
        case when list_sort([name for name in json_keys(item) if name <> 'timestamp'])
                <> list_sort(list_distinct(inputs)) then 'columns'
            when bad_value then 'value' when out_of_range then 'range'
            when list_contains(json_keys(item), 'timestamp') and ts is null then 'timestamp' end as fault
    from items join sums using (request_id, row_index)
)"""

REQUEST_VALIDATION_RESULTS = f"""
{_REQUEST_VALIDATION_CTES}
select request_id,
    case when malformed then 'malformed' when has_model is not true then 'no_model' when len(listed) = 0 then 'empty'
        else coalesce(fault, 'ok') end as status,
    bad_row, case when not malformed then len(listed)::int end as n_rows
from requests left join (
    select request_id, arg_min(fault, row_index) as fault, min(row_index) as bad_row
    from objects where fault is not null group by all
) using (request_id)
"""

SERVED_PREDICTIONS = f"""
{_REQUEST_VALIDATION_CTES}
select request_id, row_index, bidding_zone, run_id, ts, prediction from objects
qualify count(fault) over (partition by request_id) = 0
"""

# A request is late if it is at least an hour older than the latest request of an earlier delivery.
# The watermark is truncated to milliseconds.
REQUEST_OUTCOMES = f"""
with delivered as (
    select distinct request_id, bidding_zone, epoch_us(received_at) as received, min(request_id) over () as lowest,
        max(request_id::hugeint) over () + 1 - lowest as n_ids,
        (request_id >= lowest + n_ids // 3)::int + (request_id >= lowest + 2 * n_ids // 3)::int as delivery
    from scoring_requests
), watermarks as (
    select delivery, max(max(received)) over earlier // 1000 * 1000 - 3600000000 as watermark from delivered
    group by delivery window earlier as (order by delivery rows between unbounded preceding and 1 preceding)
)
select request_id, bidding_zone, received <= greatest(watermark, 0) as was_late, status,
    coalesce(n_scored, 0) as n_predictions, mean_prediction
from delivered join watermarks using (delivery) join ({REQUEST_VALIDATION_RESULTS}) using (request_id) left join (
    select request_id, count(*) as n_scored, avg(prediction) as mean_prediction from ({SERVED_PREDICTIONS}) group by all
) using (request_id)
"""

SERVED_ACCURACY = f"""
select bidding_zone, {UTC_DATE} as delivery_date, count(*) as n_predictions, count(price_eur_mwh) as n_matched,
    avg(abs(price_eur_mwh - prediction)) as mae, avg(price_eur_mwh - prediction) as bias
from ({SERVED_PREDICTIONS}) left join ({PRICE_SERIES}) using (bidding_zone, ts) where ts is not null group by all
"""


def _as_of_values_sql(feed_table: str, value_column: str, time_predicate: str) -> str:
    """Return SQL listing the values available as of each request time, latest first, per zone and target timestamp."""
    return f"""
    select bidding_zone, received_at, ts, list(value order by value_ts desc) filter (isfinite(value)) as newest_first
    from (
        select bidding_zone, received_at, moments.ts, feed.ts as value_ts, arg_max_null({value_column}, record_id) as value
        from moments join {feed_table} feed using (bidding_zone) where landed_at <= received_at and {time_predicate} group by all
    ) group by all"""


_FEATURES_FROM_ACTUALS = (
    *(f"lag_{period}h" for period in LAG_PERIODS),
    *(
        f"rolling_{stat}_{window_size}h"
        for window_size in (24, 168)
        for stat in ("mean", "std")
    ),
    "load_mw_lag1h",
)

PREDICTIONS_FROM_ACTUALS = f"""
{_REQUEST_VALIDATION_CTES}, served as (
    select request_id, row_index, bidding_zone, received_at, ts, intercept, prediction as sent_prediction
    from objects join (select distinct request_id, received_at from scoring_requests) using (request_id)
    qualify count(fault) over (partition by request_id) = 0 and ts is not null
), moments as (
    select distinct bidding_zone, received_at, ts from served
), known as (
    select served.*, {_LATEST_LAG_COLUMNS}, {_LATEST_ROLLING_COLUMNS}, loads[1] as load_mw_lag1h from served
    left join ({_as_of_values_sql("price_feed", "price_eur_mwh", "feed.ts < moments.ts")})
        using (bidding_zone, received_at, ts)
    left join (
        select * rename (newest_first as loads)
        from ({_as_of_values_sql("load_feed", "load_mw", "feed.ts <= moments.ts - to_hours(1)")})
    ) using (bidding_zone, received_at, ts)
), replaced as (
    select request_id, row_index, weight,
        case feature {" ".join(f"when '{name}' then {name}" for name in _FEATURES_FROM_ACTUALS)} else number end as value
    from cells join known using (request_id, row_index)
)
select request_id, row_index, bidding_zone, ts, {", ".join(_FEATURES_FROM_ACTUALS)}, sent_prediction, intercept + total as prediction
from known join (
    select request_id, row_index, case when count(value) = count(*) then sum(weight * value) end as total
    from replaced group by all
) using (request_id, row_index)
"""
