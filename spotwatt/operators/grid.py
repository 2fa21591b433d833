"""Align series to regular time grids, detect gaps and fill short ones.

A series' grid starts at its first timestamp (for weekly grids, the first Sunday on or after it) and ends
at or before its last. Rows between grid timestamps are discarded, not averaged. A grid row is
incomplete if any of its values is missing, and a gap is a run of consecutive incomplete rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spotwatt.functions.numbers import floor_div
from spotwatt.functions.times import (
    DAY,
    PERIODS,
    to_microseconds,
    shift_timestamp,
    utc_date,
)
from spotwatt.operators.history import lagged_values
from spotwatt.operators.series import Series
from spotwatt.settings import FILL_METHODS, require_at_least, require_known

SLOTS_PER_BLOCK = 1_024
AUDIT_COLUMNS = ("is_kept", "observed_bits", "n_grid_rows")


def _assign_grid_slots(
    df: DataFrame, series: Series, columns: Sequence[str], resolution: str
) -> DataFrame:
    """Assign each row a ``_slot`` on the grid from ``_origin`` to ``_last_slot``. Off-grid values are set to null."""
    require_known("resolution", [resolution], PERIODS)
    step = to_microseconds(PERIODS[resolution])
    with_bounds = series.aggregate(
        df, totals={"_first": ("min", "ts"), "_last": ("max", "ts")}
    )
    start = (
        shift_timestamp("_first", DAY, 6 - F.weekday(utc_date("_first")))
        if resolution == "weekly"
        else "_first"
    )
    with_slots = with_bounds.withColumn("_origin", F.unix_micros(start)).withColumns(
        {
            "_slot": floor_div(F.expr("unix_micros(ts) - _origin"), step),
            "_last_slot": floor_div(F.expr("unix_micros(_last) - _origin"), step),
            "_on_grid": F.expr(f"(unix_micros(ts) - _origin) % {step} = 0"),
        }
    )
    value_exprs = [f"if(_on_grid, {name}, null) as {name}" for name in columns]
    flag_exprs = ["ts = _first as _is_first", "ts = _last as _is_last"]
    return with_slots.selectExpr(
        *series.keys,
        "ts",
        *value_exprs,
        "_origin",
        "_slot",
        "_last_slot",
        "_on_grid",
        *flag_exprs,
    )


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return "(" + " and ".join(f"{name} is not null" for name in columns) + ")"


def _slot_timestamp_sql(slot: str, resolution: str) -> str:
    return (
        f"timestamp_micros(_origin + ({slot}) * {to_microseconds(PERIODS[resolution])})"
    )


def fill_gaps(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    *,
    resolution: str = "hourly",
    max_gap: int = 2,
    method: str = "ffill",
    drop_unfilled: bool = False,
    audited: bool = False,
) -> DataFrame:
    """Align each series to its grid and fill gaps of at most ``max_gap`` rows. Longer gaps are not filled at all.

    ``ffill`` forward-fills a column's last non-null value. ``interpolate`` interpolates linearly to its next
    value, if there is one. ``is_imputed`` flags rows completed by filling; observed values never
    change. With ``drop_unfilled``, only complete rows are returned and no rows are generated for long gaps.
    A duplicate timestamp within a series fails the job.

    With ``audited``, dropped input rows are also returned, and every row has the ``AUDIT_COLUMNS``: whether
    the row is kept, a bitmask of the columns that were non-null before filling, and the length of the series' grid.
    """
    require_known("fill method", [method], FILL_METHODS)
    require_at_least("max_gap", 0, max_gap)
    series = series.measured(df)
    # Keep an off-grid first row until the final filter: it generates the slots before the first observation.
    observed = _assign_grid_slots(df, series, columns, resolution).filter(
        "_on_grid or _is_first"
    )
    with_neighbours = series.over_rows(
        observed,
        lambda input_df, window: input_df.withColumns(
            _neighbour_columns(window, columns, max_gap, method)
        ),
        before=max_gap,
        after=max_gap + 1,
    )
    # With no complete row in the lookahead, assume the gap runs to the grid's end. It can only be fillable if it does.
    is_fillable = f"coalesce(_complete_after, _last_slot + 1) - coalesce(_complete_before, -1) - 1 <= {max_gap}"
    slot_before_next = "coalesce(_next_slot - 1, _last_slot)"
    end_slot = (
        f"if({is_fillable}, {slot_before_next}, _slot)"
        if drop_unfilled
        else slot_before_next
    )
    duplicate_error = "raise_error(concat('a series has two rows at ', string(ts)))"
    exploded = _explode_slots(
        with_neighbours, f"if(_next_slot = _slot, {duplicate_error}, {end_slot})"
    )
    value_exprs = [
        f"coalesce(if(_at = _slot, {name}, null), if({is_fillable}, {_fill_value_sql(name, method)}, null)) as {name}"
        for name in columns
    ]
    observed_mask = " + ".join(
        f"if({name} is null, 0, {2**n})" for n, name in enumerate(columns)
    )
    filled = exploded.selectExpr(
        *series.keys,
        f"{_slot_timestamp_sql('_at', resolution)} as ts",
        *value_exprs,
        f"_at = _slot and {_all_not_null_sql(columns)} as _was_complete",
        "_at >= 0 as _on_grid",
        f"if(_at = _slot, {observed_mask}, 0) as observed_bits",
        "_last_slot + 1 as n_grid_rows",
    ).selectExpr(
        *series.keys,
        "ts",
        *columns,
        f"not _was_complete and {_all_not_null_sql(columns)} as is_imputed",
        f"_on_grid and ({not drop_unfilled} or {_all_not_null_sql(columns)}) as is_kept",
        "observed_bits",
        "n_grid_rows",
    )
    return filled if audited else filled.filter("is_kept").drop(*AUDIT_COLUMNS)


def _neighbour_columns(
    window: WindowSpec, columns: Sequence[str], max_gap: int, method: str
) -> dict[str, Column]:
    """Build the window expressions needed to fill a row and the empty slots up to the next row."""
    lookback = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lookahead = window.rowsBetween(1, max_gap + 1)
    complete_slot = F.expr(f"if({_all_not_null_sql(columns)}, _slot, null)")
    exprs = {
        "_complete_before": F.max(complete_slot).over(lookback),
        "_complete_after": F.min(complete_slot).over(lookahead),
        "_next_slot": F.min("_slot").over(lookahead),
    }
    for name in columns:
        exprs[f"_earlier_{name}"] = F.last(name, ignorenulls=True).over(lookback)
        if method == "interpolate":
            observed_slot = F.expr(f"if({name} is null, null, _slot)")
            exprs[f"_later_{name}"] = F.first(name, ignorenulls=True).over(lookahead)
            exprs[f"_earlier_slot_{name}"] = F.max(observed_slot).over(lookback)
            exprs[f"_later_slot_{name}"] = F.min(observed_slot).over(lookahead)
    return exprs


def _fill_value_sql(name: str, method: str) -> str:
    prev_value = f"_earlier_{name}"
    next_value = f"_later_{name}"
    if method == "ffill":
        return prev_value
    weight = (
        f"(_at - _earlier_slot_{name}) / (_later_slot_{name} - _earlier_slot_{name})"
    )
    return f"coalesce({prev_value} + ({next_value} - {prev_value}) * ({weight}), {prev_value})"


def _explode_slots(df: DataFrame, end_slot: str) -> DataFrame:
    """Explode each row into slots (``_at``) from ``_slot`` through ``end_slot``, in two steps to bound array size."""
    return (
        df.selectExpr("*", f"{end_slot} as _until")
        .selectExpr(
            "*", f"explode(sequence(_slot, _until, {SLOTS_PER_BLOCK}L)) as _from"
        )
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {SLOTS_PER_BLOCK - 1}, _until))) as _at",
        )
    )


def audit_counts(aliases: Sequence[str]) -> list[Column]:
    """Build aggregates over a series' audited rows: ``n_grid_rows`` and each column's observed count under its alias."""
    observed_counts = [
        F.expr(f"count_if(getbit(observed_bits, {n}) = 1) as {alias}")
        for n, alias in enumerate(aliases)
    ]
    return [F.expr("max(n_grid_rows) as n_grid_rows"), *observed_counts]


def find_gaps(
    df: DataFrame,
    series: Series,
    count_columns: Mapping[str, str],
    *,
    resolution: str = "hourly",
    max_gap: int = 2,
) -> DataFrame:
    """Return one row per gap with its first and last timestamp, its length and whether it is short enough to fill.

    ``count_columns`` maps each output name to the column whose missing values it counts within the gap. Gaps are
    derived from the surrounding complete rows and cumulative observation counts, without generating the full grid.
    """
    columns = list(count_columns.values())
    series = series.measured(df)
    with_slots = _assign_grid_slots(df, series, columns, resolution).filter(
        "_on_grid or _is_last"
    )
    with_counts = series.aggregate(
        with_slots,
        {f"_seen_{name}": ("sum", f"int({name} is not null)") for name in columns},
    )
    # A gap ends at a complete row, or just past the end of the grid.
    end_slots = f"array(if({_all_not_null_sql(columns)}, _slot, null), if(_is_last, _last_slot + 1, null))"
    boundaries = with_counts.withColumn("_end", F.explode(F.expr(end_slots))).filter(
        "_end is not null"
    )

    def add_gap_stats(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        prev_counts = {
            f"_earlier_{name}": F.lag(f"_seen_{name}", 1, 0).over(window)
            for name in columns
        }
        return input_df.withColumns(
            {
                "n_periods": F.col("_end") - F.lag("_end", 1, -1).over(window) - 1,
                **prev_counts,
            }
        )

    by_end = replace(series, order="_end")
    missing_counts = [
        f"n_periods - (_seen_{column} - _earlier_{column} - int(_end <= _last_slot)) as {name}"
        for name, column in count_columns.items()
    ]
    return (
        by_end.over_rows(boundaries, add_gap_stats, before=1)
        .filter("n_periods > 0")
        .selectExpr(
            *series.keys,
            f"{_slot_timestamp_sql('_end - n_periods', resolution)} as run_start",
            f"{_slot_timestamp_sql('_end - 1', resolution)} as run_end",
            "n_periods",
            *missing_counts,
            f"n_periods <= {max_gap} as fillable",
        )
    )


def gap_report(
    df: DataFrame, series: Series, *, resolution: str = "hourly", max_gap: int = 2
) -> DataFrame:
    """Return each series' distinct timestamp count, number of intervals too long to fill, and longest interval."""
    timestamps = df.select(*series.keys, "ts").distinct()
    step = "unix_micros(ts) - unix_micros(previous)"
    return (
        lagged_values({"previous": ("ts", 1)})
        .add_to(timestamps, series.measured(df))
        .groupBy(*series.keys)
        .agg(
            F.expr("count(*) as n_times"),
            F.expr(
                f"count_if({step} > {(max_gap + 1) * to_microseconds(PERIODS[resolution])}) as n_long_gaps"
            ),
            F.expr(f"coalesce(max({step}), 0) div 1000000 as max_step_seconds"),
        )
    )
