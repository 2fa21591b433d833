"""Coverage checks that determine whether stored datasets can serve a request or need a refresh."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.times import (
    DAY,
    WEEK,
    to_microseconds,
    period_number,
    shift_timestamp,
)
from spotwatt.operators.guards import refuse_any, warn_about
from spotwatt.runtime import materialise
from spotwatt.settings import ZONE


def get_time_spans(df: DataFrame) -> DataFrame:
    """Return each zone's earliest and latest timestamps as ``request_start`` and ``request_end``."""
    return df.groupBy(ZONE).agg(
        F.min("ts").alias("request_start"), F.max("ts").alias("request_end")
    )


def build_weather_requests(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one request per zone and site for the listed zones that have rows in ``df``."""
    sites = zones.selectExpr(
        ZONE, "explode(array_distinct(array_compact(sites))) as site"
    )
    return sites.join(get_time_spans(df), ZONE)


def check_request_coverage(
    requests: DataFrame,
    manifest: DataFrame,
    join_keys: Sequence[str],
    variables: Sequence[str],
    allow_synthetic: bool = False,
) -> DataFrame:
    """Each request with its manifest entry and the ``reason`` why that doesn't cover it, or null if it does."""
    variable_literals = ", ".join(f"'{name}'" for name in variables)
    reason_expr = f"""case
        when _recorded is null then 'absent'
        when first_ts is null or last_ts is null or variables is null then 'malformed'
        when source = 'synthetic' and not {allow_synthetic} then 'synthetic'
        when first_ts > request_start or last_ts < request_end then 'range'
        when size(array_except(array({variable_literals}), variables)) > 0 then 'variables' end"""
    joined = requests.join(
        manifest.withColumn("_recorded", F.lit(True)), list(join_keys), "left"
    )
    return joined.withColumn("reason", F.expr(reason_expr)).drop("_recorded")


def get_weather_in_ranges(
    ranges: DataFrame, weather: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return the weather from ``start`` to ``end``, inclusive, for each zone and site in ``ranges``.

    Joining on site and week limits the rows matched per range in a task, and avoids skew when many zones
    share a site. The merge hint prevents broadcasting the exploded weeks, since Spark estimates their size
    from the unexploded ranges.
    """
    weeks = F.sequence(period_number("_start", WEEK), period_number("_end", WEEK))
    site_weeks = (
        ranges.select(ZONE, "site", start.alias("_start"), end.alias("_end"))
        .filter("_start <= _end")
        .withColumn("_week", F.explode(weeks))
    )
    joined = weather.withColumn("_week", period_number("ts", WEEK)).join(
        site_weeks.hint("merge"), ["site", "_week"]
    )
    return joined.filter("ts between _start and _end").select(ZONE, *weather.columns)


def get_weather_on_requested_dates(
    requests: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the weather for each request's site, with the requested range expanded to full UTC days."""
    start, last_day_start = (
        F.timestamp_micros(period_number(ts, DAY) * to_microseconds(DAY))
        for ts in ("request_start", "request_end")
    )
    return get_weather_in_ranges(
        requests,
        weather,
        start,
        shift_timestamp(last_day_start, DAY - timedelta(microseconds=1)),
    )


def read_covered_weather(
    coverage: DataFrame, weather: DataFrame, strict: bool = False
) -> DataFrame:
    """For each covered request, return all weather in the time range of its manifest entry.

    Uncovered requests return no rows. They trigger a warning with their reason, or an error if ``strict`` is set.
    """
    coverage = materialise(
        coverage.select(ZONE, "site", "first_ts", "last_ts", "reason"), "verdicts"
    )
    uncovered = coverage.filter("reason is not null").select(ZONE, "site", "reason")
    (refuse_any if strict else warn_about)(
        uncovered, "stored weather doesn't cover the request"
    )
    return get_weather_in_ranges(
        coverage.filter("reason is null"), weather, F.col("first_ts"), F.col("last_ts")
    )
