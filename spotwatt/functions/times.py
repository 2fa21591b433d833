"""UTC date and hour expressions and timestamp parsing, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotwatt.functions.numbers import as_column, floor_div

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
PERIODS = {"hourly": HOUR, "daily": DAY, "weekly": WEEK}

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, Spark's timestamp resolution."""
    return duration // timedelta(microseconds=1)


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on a date as a constant timestamp, which allows predicate pushdown."""
    return F.timestamp_micros(
        F.lit(to_microseconds(datetime.combine(day, time(), UTC) - _EPOCH))
    )


def period_number(ts: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor_div(F.unix_micros(ts), to_microseconds(period))


def period_offset(ts: Column | str, period: timedelta) -> Column:
    """Return a timestamp's offset from the start of its period, in microseconds."""
    return F.pmod(F.unix_micros(ts), F.lit(to_microseconds(period)))


def shift_timestamp(
    ts: Column | str, period: timedelta, n_periods: Column | int = 1
) -> Column:
    """Shift a timestamp by ``n_periods`` fixed-length periods, unaffected by DST transitions."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(to_microseconds(period)).cast("bigint") * n_periods
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_number(ts, HOUR), F.lit(24)).cast("int")


def year_month(day: Column | str) -> Column:
    """Format a date as a year-month string, such as ``2024-03``."""
    return F.format_string("%04d-%02d", F.year(day), F.month(day))


def is_time_zone(col_name: str) -> Column:
    """Return whether the value in ``col_name`` is a valid time zone ID."""
    return F.expr(f"try_make_timestamp(2000, 1, 1, 0, 0, 0, {col_name}) is not null")


def parse_utc_minute(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` as a UTC timestamp, or return null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}T\d\d:\d\d\z"),
        F.concat(text, F.lit(":00Z")).try_cast("timestamp"),
    )


def parse_extract_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp, or return null if it is invalid.

    ``T`` is also accepted as the separator. A trailing ``Z`` or offset is optional; the default is UTC.
    """
    text = as_column(text)
    ts_pattern = rf"^{_DATE_PATTERN}[ T]\d\d:\d\d:\d\d"
    with_offset = F.when(text.rlike(rf"{ts_pattern}(Z|[+-]\d\d:\d\d)\z"), text)
    return with_offset.when(
        text.rlike(rf"{ts_pattern}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def parse_zoned_time(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp ending in ``Z`` or an offset, or return null. A space may replace the ``T``."""
    text = as_column(text)
    well_formed = text.rlike(
        rf"^{_DATE_PATTERN}[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
    )
    with_seconds = F.regexp_replace(text, r"([T ]\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.when(well_formed, with_seconds.try_cast("timestamp"))


def parse_any_time(text: Column | str) -> Column:
    """Parse an ISO-8601 date or datetime as a timestamp, or return null. The offset defaults to UTC."""
    text = as_column(text)
    with_offset = F.when(
        text.rlike(rf"^{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00Z"))
    )
    return parse_zoned_time(
        with_offset.when(text.rlike(r":[\d.]+[Z+-]"), text).otherwise(
            F.concat(text, F.lit("Z"))
        )
    )
