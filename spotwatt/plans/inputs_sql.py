"""DuckDB SQL for shared query inputs, written for readability rather than scalability."""

START = "timestamptz '2019-11-20 00:00:00+00'"
TRAIN_END = "timestamptz '2023-12-31 00:00:00+00'"
VAL_END = "timestamptz '2024-06-30 00:00:00+00'"

UTC_TIME = "timezone('UTC', ts)"
UTC_DATE = f"{UTC_TIME}::date"
LAG_PERIODS = (1, 2, 3, 24, 48, 168)
ZONE_WINDOW = "window w as (partition by bidding_zone order by ts)"


def finite_or_null(expr: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with null."""
    return f"(case when isfinite({expr}) then {expr} end)"


def split_label_sql(ts: str) -> str:
    """Build a SQL expression that assigns a timestamp to the train, validation or test split."""
    return f"(case when {ts} < {TRAIN_END} then 'train' when {ts} < {VAL_END} then 'val' else 'test' end)"


def latest(feed: str, value_col: str) -> str:
    """Build SQL that deduplicates a feed by zone and timestamp, keeping the row with the highest ``record_id``."""
    return f"""
    select bidding_zone, ts, {finite_or_null(value_col)} as {value_col} from {feed}
    qualify row_number() over (partition by bidding_zone, ts order by record_id desc) = 1"""


def price_series_sql(feed: str) -> str:
    """Build SQL for a feed's latest prices, excluding withdrawn (null or non-finite) values."""
    return f"select * from ({latest(feed, 'price_eur_mwh')}) where price_eur_mwh is not null"


def parse_offset_timestamp(expr: str) -> str:
    """Build a SQL expression that parses an ISO-8601 timestamp with a UTC offset, returning null for other input."""
    pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    )
    return f"(case when regexp_full_match({expr}, '{pattern}') then try_cast({expr} as timestamptz) end)"


def _window_frame(window_size: int, offset: int) -> str:
    return (
        f"(w rows between {window_size - 1 + offset} preceding and {offset} preceding)"
    )


def rolling_columns(offset: int) -> str:
    """Build SQL columns for rolling statistics over window ``w``, ending ``offset`` rows before the current row."""
    return ", ".join(
        f"{agg_func}(price_eur_mwh) over {_window_frame(window_size, offset)} as rolling_{name}_{window_size}h"
        for window_size in (24, 168)
        for name, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
    )


def derivative_columns(offset: int) -> str:
    """Build SQL columns for smoothed differences over window ``w``, ending ``offset`` rows before the current row."""
    return ", ".join(
        f"avg(price_eur_mwh) over {_window_frame(window_size, offset)} - avg(price_eur_mwh) over {_window_frame(window_size, offset + lag)}"
        f" as price_eur_mwh_diff_{lag}_w{window_size}"
        for window_size in (3, 6, 12)
        for lag in (1, 2)
    )


PRICE_SERIES = price_series_sql("price_feed")
LAG_COLUMNS = ", ".join(
    f"lag(price_eur_mwh, {period}) over w as lag_{period}h" for period in LAG_PERIODS
)
USABLE_PREDICTIONS = "select distinct * from run_predictions where isfinite(actual) and isfinite(prediction)"
ACCURACY_COLUMNS = """
    count(*) as n_rows, avg(abs(actual - prediction)) as mae, sqrt(avg(pow(actual - prediction, 2))) as rmse,
    100 * avg(2 * abs(actual - prediction) / (abs(actual) + abs(prediction) + 1e-12)) as smape,
    case when min(actual) = max(actual) then bool_and(actual = prediction)::double
        else 1 - sum(pow(actual - prediction, 2)) / regr_sxx(actual, actual) end as r2"""
