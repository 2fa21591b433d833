"""Parsing of weather archive responses: JSON bodies with parallel arrays of hourly values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.json_values import parse_strict_json
from spotwatt.functions.numbers import parse_number
from spotwatt.functions.times import parse_utc_minute
from spotwatt.operators import weeks
from spotwatt.operators.frames import with_columns_evaluated_once
from spotwatt.settings import WEATHER_VARIABLES


def parse_payloads(
    payloads_df: DataFrame,
    variables: Sequence[str] = WEATHER_VARIABLES,
    allow_synthetic: bool = False,
) -> DataFrame:
    """Parse and validate each payload, adding ``status`` and ``hours`` columns.

    For accepted payloads, ``body`` is set to null and ``hours`` holds the timestamps with their raw string values.
    The status is ``ok`` or the first rejection reason that applies: ``synthetic``, ``malformed`` (not a JSON
    object), ``missing_data`` (an array is missing), ``bad_time`` or ``duplicate_time``.
    """
    array_fields = ("time", *variables)
    hourly_schema = ", ".join(f"{name}: array<string>" for name in array_fields)
    document = F.try_variant_get(
        parse_strict_json("body"), "$", f"struct<hourly: struct<{hourly_schema}>>"
    )
    parsed_df = with_columns_evaluated_once(payloads_df, document=document)
    with_ts_df = with_columns_evaluated_once(
        parsed_df,
        ts=F.transform("document.hourly.time", lambda text: parse_utc_minute(text)),
    )
    status_expr = f"""case
        when data_source = 'synthetic' and not {allow_synthetic} then 'synthetic'
        when document is null then 'malformed'
        when {" or ".join(f"document.hourly.{name} is null" for name in array_fields)} then 'missing_data'
        when exists(ts, instant -> instant is null) then 'bad_time'
        when size(array_distinct(ts)) < size(ts) then 'duplicate_time'
        else 'ok' end"""
    return with_ts_df.selectExpr(
        "*", "document.hourly.*", f"{status_expr} as status"
    ).selectExpr(
        *(name for name in payloads_df.columns if name != "body"),
        "status",
        "if(status = 'ok', null, body) as body",
        f"if(status = 'ok', slice(arrays_zip(ts, {', '.join(variables)}), 1, size(ts)), null) as hours",
    )


def extract_hourly_weather(
    parsed_df: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Return one row per site and timestamp, taking all values, including nulls, from the latest payload.

    ``synthetic`` indicates whether that payload holds generated rather than measured data.
    """
    exploded_df = parsed_df.selectExpr(
        "site",
        "payload_id",
        "data_source = 'synthetic' as synthetic",
        "inline_outer(hours)",
    )
    hourly_df = exploded_df.filter("ts is not null").withColumns(
        {name: parse_number(name) for name in variables}
    )
    latest_aggs = [
        F.expr(f"max_by({name}, payload_id) as {name}")
        for name in (*variables, "synthetic")
    ]
    # Repartition by week to keep consecutive hours together, which compresses far better in the shuffle and on disk.
    repartitioned_df = hourly_df.select("*", weeks.week_number()).repartition(
        "site", weeks.NUMBER
    )
    return (
        repartitioned_df.groupBy("site", weeks.NUMBER, "ts")
        .agg(*latest_aggs)
        .drop(weeks.NUMBER)
    )


def audit_payloads(
    parsed_df: DataFrame, variables: Sequence[str] = WEATHER_VARIABLES
) -> DataFrame:
    """Return one row per payload with its status and, if accepted, its time coverage and missing value count."""
    raw_values = F.concat(*(f"hours.{name}" for name in variables))
    missing_values = F.filter(raw_values, lambda text: parse_number(text).isNull())
    return parsed_df.select(
        "payload_id",
        "site",
        "status",
        F.array_size("hours").cast("bigint").alias("n_hours"),
        F.array_min("hours.ts").alias("first_ts"),
        F.array_max("hours.ts").alias("last_ts"),
        F.array_size(missing_values).cast("bigint").alias("n_missing_values"),
    ).distinct()


def get_rejected_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct rejected payloads with their body and rejection reason."""
    rejected_df = parsed_df.filter("status <> 'ok'")
    return rejected_df.selectExpr(
        "payload_id", "site", "fetched_at", "status as reason", "body"
    ).distinct()
