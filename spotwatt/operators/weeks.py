"""Adding values by zone and time to rows that are too wide to shuffle cheaply.

The values travel instead, a week of them in one row, so that their keys are sent once a week rather than once an hour.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.times import WEEK, period_number
from spotwatt.operators.frames import with_columns_evaluated_once
from spotwatt.settings import ZONE

NUMBER, TIMES = "_week", "_times"

_ONE_MICROSECOND = timedelta(microseconds=1)
_FEW_COLUMNS = 2


def week_number() -> Column:
    """The number of the seven days in which a row's time lies."""
    return period_number("ts", WEEK).alias(NUMBER)


def _add_week_and_offset(rows: DataFrame, grain: timedelta) -> DataFrame:
    return rows.select(
        "*",
        week_number(),
        F.pmod(period_number("ts", grain), WEEK // grain).alias("_offset"),
    )


def pack_by_week(
    rows: DataFrame, keys: Sequence[str], grain: timedelta = _ONE_MICROSECOND
) -> DataFrame:
    """One row per key and week, with its ``TIMES`` and each other column as parallel arrays.

    A key may have only one row per ``grain`` of time.
    """
    names = [name for name in rows.columns if name not in (*keys, "ts")]
    in_order = F.sort_array(
        F.collect_list(F.struct(F.col("_offset").alias(TIMES), *names))
    ).alias("_rows")
    grouped = _add_week_and_offset(rows, grain).groupBy(*keys, NUMBER).agg(in_order)
    return grouped.select(*keys, NUMBER, *(f"_rows.{name}" for name in (TIMES, *names)))


def join_packed(
    rows: DataFrame,
    packed: DataFrame,
    times_of: Mapping[str, str],
    in_place: bool = False,
    grain: timedelta = _ONE_MICROSECOND,
) -> DataFrame:
    """Add the values that a frame, packed by zone at the same ``grain``, has at each row's time; else null.

    ``times_of`` names the arrays to read, each with the array of its times. ``in_place`` is for rows that are
    partitioned by zone already, as after a window over series that fit a task. The zone is then the only join key
    and the week a range, so the rows are neither shuffled nor sorted again.
    """
    spacings = [
        term
        for times in dict.fromkeys(times_of.values())
        for term in _start_and_step_sql(times)
    ]
    renamed = packed.selectExpr(
        *(f"{name} as _all_{name}" for name in packed.columns), *spacings
    )
    week = f"_all_{NUMBER}"
    in_week = (
        f"{NUMBER} >= {week} and {NUMBER} < {week} + 1"
        if in_place
        else f"{NUMBER} = {week}"
    )
    joined = _add_week_and_offset(rows, grain).join(
        renamed, F.expr(f"{ZONE} = _all_{ZONE} and {in_week}"), "left"
    )
    positions = {f"_at{times}": _find_time_index(times) for times in times_of.values()}
    # A generator keeps later filters from repeating the search for every column, but hides the order from later joins.
    located = (
        with_columns_evaluated_once(joined, **positions)
        if len(times_of) > _FEW_COLUMNS
        else joined.withColumns(positions)
    )
    values = [
        f"get(_all_{name}, _at{times}) as {name}" for name, times in times_of.items()
    ]
    return located.selectExpr(*(f"`{name}`" for name in rows.columns), *values)


def _start_and_step_sql(times: str) -> list[str]:
    """The first of a week's times and the step to its second.

    Taken for every row instead, they make the generated code too long for the JVM to compile, which then interprets it.
    """
    return [
        f"get({times}, 0) as _first{times}",
        f"greatest(get({times}, 1) - get({times}, 0), 1) as _step{times}",
    ]


def _find_time_index(times: str) -> Column:
    """Where a row's time stands among sorted times, or -1. Only those that aren't evenly spaced are searched."""
    guess = f"try_cast((_offset - _first{times}) div _step{times} as int)"
    listed = f"_all_{times}"
    return F.expr(
        f"if(get({listed}, {guess}) = _offset, {guess}, int(array_position({listed}, _offset)) - 1)"
    )
