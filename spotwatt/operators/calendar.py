"""Public holidays and derived calendar features. Dates and hours are in UTC by default."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.calendar import easter_sunday, try_make_date, is_weekend
from spotwatt.functions.times import (
    DAY,
    is_time_zone,
    to_microseconds,
    utc_date,
    utc_hour,
)
from spotwatt.operators import weeks
from spotwatt.settings import ZONE

CALENDAR_COLUMNS = (
    "hour",
    "day_of_week",
    "month",
    "week_of_year",
    "is_holiday",
    "is_workday",
)
PROXIMITY_COLUMNS = ("days_to_next_holiday", "days_since_last_holiday")


def _build_holiday_lists(
    df: DataFrame, zones: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each zone's date range and sorted ``holidays`` for those years, padded by one year on each side.

    The array size is bounded by the date range, regardless of the row count.
    """
    date_ranges = df.groupBy(ZONE).agg(
        utc_date(F.min("ts")).alias("first_date"),
        utc_date(F.max("ts")).alias("last_date"),
    )
    years = date_ranges.join(zones.select(ZONE, "country"), ZONE).withColumn(
        "year", F.expr("explode(sequence(year(first_date) - 1, year(last_date) + 1))")
    )
    distinct_rules = rules.select(
        "country", "rule_month", "rule_day", "easter_offset"
    ).distinct()
    holiday = F.coalesce(
        F.date_add(easter_sunday("year"), "easter_offset"),
        try_make_date("year", "rule_month", "rule_day"),
    )
    return (
        years.join(distinct_rules, "country")
        .groupBy(ZONE, "first_date", "last_date")
        .agg(F.sort_array(F.collect_set(holiday)).alias("holidays"))
    )


def build_holiday_calendar(
    df: DataFrame, zones: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each zone's distinct holidays for the years its data spans, padded by one year on each side."""
    return _build_holiday_lists(df, zones, rules).selectExpr(
        ZONE, "explode(holidays) as holiday"
    )


def find_countries_without_rules(zones: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the countries in ``zones`` that have no holiday rules."""
    return zones.join(rules, "country", "left_anti").select("country").distinct()


def compute_holiday_distances(
    df: DataFrame, zones: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute the days to the next and since the last holiday for each ``calendar_date`` in each zone's date range.

    Exploding the dates between consecutive holidays turns a forward and backward lookup into an equi-join.
    """
    holiday_pairs = "arrays_zip(array_prepend(holidays, date(null)), array_append(holidays, date(null)))"
    start = "greatest(previous, first_date)"
    end = "least(following - 1, last_date)"
    return (
        _build_holiday_lists(df, zones, rules)
        .selectExpr(
            ZONE,
            "first_date",
            "last_date",
            f"inline({holiday_pairs}) as (previous, following)",
        )
        .filter(f"{start} <= {end}")
        .selectExpr("*", f"explode(sequence({start}, {end})) as calendar_date")
        .selectExpr(
            ZONE,
            "calendar_date",
            "bigint(if(calendar_date = previous, 0, datediff(following, calendar_date))) as days_to_next_holiday",
            "bigint(datediff(calendar_date, previous)) as days_since_last_holiday",
        )
    )


def join_by_date(
    df: DataFrame, daily_df: DataFrame, preserve_partitioning: bool = False
) -> DataFrame:
    """Left-join a DataFrame that has one row per zone and ``calendar_date``.

    If ``df`` is already partitioned by zone, set ``preserve_partitioning`` to avoid shuffling it.
    """
    if preserve_partitioning:
        with_timestamp = daily_df.withColumn(
            "ts",
            F.timestamp_micros(F.unix_date("calendar_date") * to_microseconds(DAY)),
        )
        packed = weeks.pack_by_week(
            with_timestamp.drop("calendar_date").repartition(ZONE), [ZONE], DAY
        )
        value_columns = daily_df.drop(ZONE, "calendar_date").columns
        return weeks.join_packed(
            df,
            packed,
            dict.fromkeys(value_columns, weeks.TIMES),
            preserve_partitioning,
            DAY,
        )
    with_date = df.withColumn("calendar_date", utc_date("ts"))
    return with_date.join(daily_df, [ZONE, "calendar_date"], "left").drop(
        "calendar_date"
    )


def add_calendar(
    df: DataFrame, holiday_distances: DataFrame, preserve_partitioning: bool = False
) -> DataFrame:
    """Add the calendar and holiday proximity columns using precomputed holiday distances. Monday is day 0."""
    day = utc_date("ts")
    is_holiday = F.expr("days_since_last_holiday <=> 0")
    return join_by_date(df, holiday_distances, preserve_partitioning).withColumns(
        {
            "hour": utc_hour("ts"),
            "day_of_week": F.weekday(day),
            "month": F.month(day),
            "week_of_year": F.weekofyear(day),
            "is_holiday": is_holiday,
            "is_workday": ~(is_weekend(day) | is_holiday),
        }
    )


def apply_in_local_time(
    df: DataFrame, zones: DataFrame, add_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add calendar columns in each zone's local time, since demand follows local time across DST transitions.

    ``add_columns`` receives ``ts`` in local time. Zones without a valid time zone fall back to UTC.
    """
    time_zones = zones.filter(is_time_zone("time_zone")).select(ZONE, "time_zone")
    local_ts = F.from_utc_timestamp("ts", F.coalesce("time_zone", F.lit("UTC")))
    localised = (
        df.join(time_zones, ZONE, "left")
        .withColumns({"_instant": F.col("ts"), "ts": local_ts})
        .drop("time_zone")
    )
    return add_columns(localised).withColumn("ts", F.col("_instant")).drop("_instant")


def find_long_weekends(df: DataFrame, zones: DataFrame, rules: DataFrame) -> DataFrame:
    """For each zone and date, count the consecutive days off that include it and flag runs of 3 or more.

    Only runs with a holiday differ from a regular weekend, so the gaps-and-islands step covers just
    holidays and nearby weekend days: at most one row per zone and date.
    """
    nearby_dates = build_holiday_calendar(df, zones, rules).selectExpr(
        ZONE, "holiday", "explode(sequence(holiday - 2, holiday + 2)) as calendar_date"
    )
    days_off = (
        nearby_dates.filter(
            F.expr("calendar_date = holiday") | is_weekend("calendar_date")
        )
        .drop("holiday")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy(ZONE).orderBy("calendar_date"))
    run_lengths = days_off.withColumn(
        "run", F.date_sub("calendar_date", row_number)
    ).select(
        ZONE,
        "calendar_date",
        F.count("*")
        .over(Window.partitionBy(ZONE, "run"))
        .cast("int")
        .alias("run_length"),
    )
    dates = df.select(ZONE, utc_date("ts").alias("calendar_date")).distinct()
    default_days_off = F.when(is_weekend("calendar_date"), 2).otherwise(0)
    return (
        dates.join(run_lengths, [ZONE, "calendar_date"], "left")
        .select(
            ZONE,
            "calendar_date",
            F.greatest("run_length", default_days_off).alias("days_off"),
        )
        .withColumn("is_long_weekend", F.expr("days_off >= 3"))
    )
