"""Lookback features for time series: lags, rolling statistics and smoothed differences."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from spotwatt.functions.times import HOUR, period_number, period_offset
from spotwatt.operators.series import NumberedSeries, Series
from spotwatt.settings import require_at_least

# Spark recomputes a sliding frame for every row, so wide windows are merged from smaller sub-windows (tiles).
TILE_ROWS = 24


@dataclass(frozen=True)
class RollingStats:
    """Statistics of a column over a trailing window of ``n_rows`` rows, ending at the current or previous row."""

    column: str
    statistics: tuple[str, ...]
    n_rows: int
    include_current: bool

    @property
    def reach(self) -> int:
        """Lookback in rows from the current row to the start of the window."""
        return self.n_rows - 1 if self.include_current else self.n_rows

    @property
    def name(self) -> str:
        """Name of the intermediate struct column that holds the statistics."""
        return f"_{'_'.join(self.statistics)}_{self.column}_{self.n_rows}_{self.reach}"

    def over(self, window: WindowSpec) -> Column:
        """Return the rolling statistics over ``window`` as a struct column."""
        frame = window.rowsBetween(-self.reach, 0 if self.include_current else -1)
        return F.struct(
            *(
                F.expr(f"{name}({self.column})").over(frame).alias(name)
                for name in self.statistics
            )
        )


@dataclass(frozen=True)
class History:
    """Row-based lookback feature definitions. Instances combined with ``|`` share two window passes.

    The first pass computes the ``trailing`` statistics. The second applies ``shifts``, which lag
    input columns or those statistics. ``outputs`` are SQL expressions over the results of both passes.
    """

    outputs: Mapping[str, str] = field(default_factory=dict)
    shifts: Mapping[str, tuple[str, int]] = field(default_factory=dict)
    trailing: tuple[RollingStats, ...] = ()

    def __or__(self, other: "History") -> "History":
        outputs = {**self.outputs, **other.outputs}
        shifts = {**self.shifts, **other.shifts}
        return History(outputs, shifts, self.trailing + other.trailing)

    @property
    def reach(self) -> int:
        """Maximum lookback in rows across all features."""
        lookbacks = {stats.name: stats.reach for stats in self.trailing}
        return max(
            [
                0,
                *lookbacks.values(),
                *(
                    lookbacks.get(source, 0) + offset
                    for source, offset in self.shifts.values()
                ),
            ]
        )

    def add_to(self, df: DataFrame, series: Series | NumberedSeries) -> DataFrame:
        """Add the feature columns to ``df``. A feature is null where the series has no rows at the required offset."""
        return (
            series.over_rows(df, self._compute, before=self.reach)
            if self.outputs
            else df
        )

    def _compute(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        output_exprs = [f"{expr} as {name}" for name, expr in self.outputs.items()]
        return (
            df.withColumns(
                {
                    stats.name: stats.over(window)
                    for stats in dict.fromkeys(self.trailing)
                }
            )
            .withColumns(
                {
                    name: F.lag(source, offset).over(window)
                    for name, (source, offset) in self.shifts.items()
                }
            )
            .selectExpr(*(f"`{name}`" for name in df.columns), *output_exprs)
        )


def lagged_values(shifts: Mapping[str, tuple[str, int]]) -> History:
    """Define lag features from a mapping of output name to (source column, row offset)."""
    require_at_least("a lag", 1, *(offset for _, offset in shifts.values()))
    return History({name: name for name in shifts}, shifts)


def lags(column: str, periods: Iterable[int]) -> History:
    """Define ``lag_<P>h``: the value P rows earlier, regardless of elapsed time."""
    return lagged_values(
        {f"lag_{period}h": (column, period) for period in sorted(set(periods))}
    )


def rolling(
    column: str, windows: Iterable[int], include_current: bool = True
) -> History:
    """Define ``rolling_mean_<W>h`` and ``rolling_std_<W>h`` (sample standard deviation) over up to W trailing rows."""
    windows = sorted(set(windows))
    require_at_least("a rolling window", 1, *windows)
    features = History()
    for width in windows:
        tiles = {
            offset: RollingStats(
                column,
                ("count", "avg", "var_pop"),
                min(TILE_ROWS, width - offset),
                include_current,
            )
            for offset in range(0, width, TILE_ROWS)
        }
        lagged_tiles = {
            f"{tile.name}_back_{offset}": (tile.name, offset)
            for offset, tile in tiles.items()
            if offset
        }
        mean, stddev = _merge_tile_moments([tiles[0].name, *lagged_tiles])
        outputs = {f"rolling_mean_{width}h": mean, f"rolling_std_{width}h": stddev}
        features |= History(outputs, lagged_tiles, tuple(tiles.values()))
    return features


def _merge_tile_moments(tiles: Sequence[str]) -> tuple[str, str]:
    """Build SQL for the overall mean and sample standard deviation from per-tile counts, means and variances.

    Sums are centred on the first tile's mean. Unlike running sums of squares, this avoids catastrophic
    cancellation and leaves no residual error after a spike exits the window.
    """

    def sum_over_tiles(template: str) -> str:
        terms = (
            template.format(tile=tile, offset=f"({tile}.avg - {tiles[0]}.avg)")
            for tile in tiles
        )
        return "(" + " + ".join(f"coalesce({term}, 0)" for term in terms) + ")"

    count = sum_over_tiles("{tile}.count")
    centred_sum = sum_over_tiles("{tile}.count * {offset}")
    sum_squares = sum_over_tiles(
        "{tile}.count * ({tile}.var_pop + {offset} * {offset})"
    )
    variance = f"try_divide({sum_squares} - try_divide(pow({centred_sum}, 2), {count}), {count} - 1)"
    return f"{tiles[0]}.avg + try_divide({centred_sum}, {count})", f"sqrt({variance})"


def derivatives(
    column: str,
    orders: Iterable[int],
    windows: Iterable[int],
    include_current: bool = True,
) -> History:
    """Define ``<column>_diff_<N>_w<W>``: the W-row rolling mean minus the same mean lagged by N rows."""
    orders = sorted(set(orders))
    windows = sorted(set(windows))
    require_at_least("a derivative's order and window", 1, *orders, *windows)
    features = History()
    for width in windows:
        smoothed = RollingStats(column, ("avg",), width, include_current)
        for order in orders:
            lagged_name = f"{smoothed.name}_back_{order}"
            outputs = {
                f"{column}_diff_{order}_w{width}": f"{smoothed.name}.avg - {lagged_name}.avg"
            }
            features |= History(
                outputs, {lagged_name: (smoothed.name, order)}, (smoothed,)
            )
    return features


def next_period_features(
    history_column: str, periods: Iterable[int], windows: Iterable[int]
) -> dict[str, Column]:
    """Build the next period's lag and rolling features from an array column of recent values, ordered newest first."""
    features = {
        f"lag_{period}h": F.get(history_column, period - 1)
        for period in sorted(set(periods))
    }
    for width in sorted(set(windows)):
        values = F.slice(history_column, 1, width)
        mean = F.try_divide(
            F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
        )
        moments = F.aggregate(
            values,
            F.struct(mean.alias("mean"), F.lit(0.0).alias("squares")),
            lambda acc, x: acc.withField(
                "squares", acc["squares"] + (x - acc["mean"]) ** 2
            ),
        )
        features[f"rolling_mean_{width}h"] = mean
        features[f"rolling_std_{width}h"] = F.sqrt(
            moments["squares"] / F.when(F.size(values) > 1, F.size(values) - 1)
        )
    return features


def add_values_at_offsets(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    offsets: Mapping[str, int],
    period: timedelta = HOUR,
) -> DataFrame:
    """For each named offset, add the value exactly that many periods later (earlier if negative), or null if missing.

    Only rows with the same phase within their period can match, so each block holds at most one row
    per period, regardless of the sampling frequency.
    """
    before = max(0, -min(offsets.values()))
    after = max(0, *offsets.values())

    def add_offset_columns(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {
                name: F.first(column).over(window.rangeBetween(offset, offset))
                for name, offset in offsets.items()
            }
        )

    indexed = df.withColumns(
        {"_period": period_number("ts", period), "_phase": period_offset("ts", period)}
    )
    blocks = NumberedSeries(
        (*keys, "_phase"), "_period", block_size=max(1_024, 8 * (before + after))
    )
    return blocks.over_rows(
        indexed, add_offset_columns, before=before, after=after
    ).drop("_period", "_phase")
