"""Skew-aware window operations on ordered series of any length.

A window partitioned by the series key is the cheapest plan, but it processes a whole series in one task.
Series sizes are therefore estimated first, and those that fit in one task use that plan. Longer series are
range-partitioned, which balances the partitions even if rows are skewed in time. For these:

* running aggregates are computed within each range and combined with the aggregate of all preceding ranges;
* bounded windows run over equal-sized blocks, with boundary rows replicated into adjacent blocks.

Both plans give the same result, so the size estimate only affects performance.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spotwatt.functions.numbers import floor_div
from spotwatt.runtime import create_local_df, materialise, rows_per_task

# Maximum number of long series tracked individually. Above this, every series is treated as long.
LONG_SERIES_LISTED = 1_000

# Adds columns to a DataFrame, given a window spec in series order.
WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]
# Output column name -> ("sum", "min" or "max", the SQL expression to aggregate).
Aggregates = Mapping[str, tuple[str, str]]

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Series:
    """Partitioning and ordering of series: ``keys`` identify a series, and ``order`` is unique within it.

    Key and order columns must be non-null. With no keys, all rows form a single series. Once sizes have been
    estimated, ``long_series`` holds the key hashes of the series too long for one task.
    """

    keys: tuple[str, ...]
    order: str = "ts"
    long_series: tuple[int, ...] | None = None

    def measured(self, df: DataFrame) -> "Series":
        """Detect the series that are too long for one task, unless they are already known.

        Operators call this on their own input. It is cheaper to call it up front on a table that
        has the same keys and order values or a superset of them, such as the raw feed.
        """
        if self.long_series is not None:
            return self
        return self.with_sizes(
            df.groupBy(*self.keys).agg(
                F.approx_count_distinct(self.order, 0.1).alias("size")
            )
        )

    def with_sizes(self, sizes_df: DataFrame) -> "Series":
        """Return a copy with ``long_series`` derived from each series' ``size``, which may be an upper bound."""
        long_series_df = sizes_df.filter(
            f"size > {rows_per_task(sizes_df.sparkSession)}"
        ).select(self._identity())
        return replace(
            self,
            long_series=tuple(
                row[0] for row in long_series_df.take(LONG_SERIES_LISTED + 1)
            ),
        )

    def subdivided(self, *keys: str, order: str | None = None) -> "Series":
        """Add partition keys and optionally change the order column. Size estimation is skipped if none was long."""
        return Series(
            (*self.keys, *keys),
            order or self.order,
            () if self.long_series == () else None,
        )

    def over_rows(
        self, df: DataFrame, step: WindowStep, *, before: int, after: int = 0
    ) -> DataFrame:
        """Apply a window step that reads at most ``before`` preceding and ``after`` following rows."""

        def apply_in_blocks(long_df: DataFrame) -> DataFrame:
            numbered_df = number_rows(long_df, [*self.keys, self.order], "_row")
            # Blocks are hash-partitioned, so several small blocks per task balance better than one large block.
            numbered_series = NumberedSeries(
                self.keys,
                "_row",
                max(rows_per_task(df.sparkSession) // 4, before + after, 1),
            )
            return numbered_series.over_rows(
                numbered_df, step, before=before, after=after
            ).drop("_row")

        return self.route(
            df, lambda short_df: step(short_df, self._window()), apply_in_blocks
        )

    def aggregate(
        self,
        df: DataFrame,
        running: Aggregates | None = None,
        totals: Aggregates | None = None,
    ) -> DataFrame:
        """Add per-series aggregates to each row: ``running`` up to the current row, ``totals`` over all rows."""
        running, totals = running or {}, totals or {}

        def aggregate_short_series(short_df: DataFrame) -> DataFrame:
            window = self._window()
            return short_df.withColumns(
                _window_aggregates(running, window, _CUMULATIVE_FRAME)
                | _window_aggregates(totals, window, _UNBOUNDED_FRAME)
            )

        def aggregate_long_series(long_df: DataFrame) -> DataFrame:
            result_df = self._running_by_range(long_df, running) if running else long_df
            return (
                self._with_totals(result_df, totals, long_df) if totals else result_df
            )

        return self.route(df, aggregate_short_series, aggregate_long_series)

    def route(
        self,
        df: DataFrame,
        transform_short: Callable[[DataFrame], DataFrame],
        transform_long: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``transform_short`` to the series that fit in one task and ``transform_long`` to the rest.

        Only the long series are materialised, as ``transform_long`` may scan them repeatedly. The key filter is
        pushed down through earlier steps, so across chained steps the plan for short series is unaffected.
        """
        measured_series = self.measured(df)
        if not measured_series.long_series:
            return transform_short(df)
        if len(measured_series.long_series) > LONG_SERIES_LISTED or not self.keys:
            return transform_long(materialise(df, "long-series"))
        is_long = measured_series.is_long()
        return transform_short(df.filter(~is_long)).unionByName(
            transform_long(materialise(df.filter(is_long), "long-series"))
        )

    def is_long(self) -> Column:
        """Check whether a row's series is treated as long. Sizes must already have been estimated."""
        return (
            F.lit(True)
            if len(self.long_series) > LONG_SERIES_LISTED
            else self._identity().isin(*self.long_series)
        )

    def _identity(self) -> Column:
        return F.xxhash64(F.lit(0), *self.keys)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(self.order)

    def _running_by_range(self, df: DataFrame, running: Aggregates) -> DataFrame:
        range_keys = [*self.keys, "_range"]
        n_ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = df.repartitionByRange(
            n_ranges, *self.keys, self.order
        ).withColumn("_range", F.spark_partition_id())
        materialised_df = materialise(partitioned_df, "ranges")
        preceding_aggs = {
            f"_before_{name}": (agg_func, name)
            for name, (agg_func, _) in running.items()
        }
        preceding_df = (
            materialised_df.groupBy(*range_keys)
            .agg(*_aliased_aggregates(running))
            .withColumns(
                _window_aggregates(
                    preceding_aggs,
                    Window.partitionBy(*self.keys).orderBy("_range"),
                    _PRECEDING_FRAME,
                )
            )
            .drop(*running)
        )
        combine_exprs = {
            name: F.expr(_COMBINE_TEMPLATES[agg_func].format(f"_before_{name}", name))
            for name, (agg_func, _) in running.items()
        }
        partial_df = materialised_df.join(preceding_df, range_keys).withColumns(
            _window_aggregates(running, self._window("_range"), _CUMULATIVE_FRAME)
        )
        return partial_df.withColumns(combine_exprs).select(*df.columns, *running)

    def _with_totals(
        self, df: DataFrame, totals: Aggregates, source: DataFrame
    ) -> DataFrame:
        totals_df = materialise(
            source.groupBy(*self.keys).agg(*_aliased_aggregates(totals)), "totals"
        )
        if not self.keys:
            return df.withColumns(
                {name: totals_df.select(name).scalar() for name in totals}
            )
        return df.join(totals_df, list(self.keys), "left").select(*df.columns, *totals)


@dataclass(frozen=True)
class NumberedSeries:
    """Series whose ``order`` is a unique integer, so integer division assigns rows to blocks of bounded size."""

    keys: tuple[str, ...]
    order: str
    block_size: int = 8_192

    def over_rows(
        self, df: DataFrame, step: WindowStep, *, before: int, after: int = 0
    ) -> DataFrame:
        """Apply a window step over overlapping blocks. ``before`` and ``after`` bound its frame in ``order`` units."""
        first_block, last_block = (
            floor_div(F.col(self.order) + offset, self.block_size)
            for offset in (-after, before)
        )
        replicated_df = df.withColumn(
            "_block", F.explode(F.sequence(first_block, last_block))
        )
        windowed_df = step(
            replicated_df, Window.partitionBy(*self.keys, "_block").orderBy(self.order)
        )
        return windowed_df.filter(
            F.col("_block") == floor_div(self.order, self.block_size)
        ).drop("_block")


def _aliased_aggregates(aggregates: Aggregates) -> list[Column]:
    return [
        F.expr(f"{agg_func}({expr}) as {name}")
        for name, (agg_func, expr) in aggregates.items()
    ]


def _window_aggregates(
    aggregates: Aggregates, window: WindowSpec, frame: tuple[int, int]
) -> dict[str, Column]:
    framed_window = window.rowsBetween(*frame)
    return {
        name: F.expr(f"{agg_func}({expr})").over(framed_window)
        for name, (agg_func, expr) in aggregates.items()
    }


def number_rows(
    df: DataFrame, order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a global zero-based row number, using a range-partitioned sort and per-partition row counts.

    The sorted rows are materialised because recomputing the sort could sample different range boundaries.
    """
    sorted_df = df.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    materialised_df = materialise(sorted_df, "numbered")
    partition_stats = sorted(
        materialised_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    partition_starts = accumulate((size for *_, size in partition_stats), initial=0)
    offsets = [
        (partition_id, start - first_id)
        for (partition_id, first_id, _), start in zip(
            partition_stats, partition_starts, strict=False
        )
    ]
    offsets_df = F.broadcast(
        create_local_df(df.sparkSession, "_part int, _shift bigint", offsets)
    )
    numbered_df = materialised_df.join(offsets_df, "_part").withColumn(
        name, F.expr("_id + _shift")
    )
    return numbered_df.select(*df.columns, name)
