"""Measure feature drift between a model's training snapshot and current data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.operators.frames import union_by_name
from spotwatt.operators.series import Series

N_BINS = 10
# Lower bound on bin shares, to avoid log(0) for empty bins.
MIN_BIN_SHARE = 0.0001


def compute_population_stability(
    snapshot: DataFrame, current: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Compute the population stability index over snapshot deciles, per series and column with values in both inputs."""
    keys = [*series.keys, "column_name"]
    combined = union_by_name(
        df.select(
            *series.keys, series.order, *columns, F.lit(is_reference).alias("old")
        )
        for df, is_reference in ((snapshot, True), (current, False))
    )
    series = series.measured(combined)
    bin_counts = series.route(
        combined,
        lambda df: _count_bins_by_cuts(df, series, columns),
        lambda df: _count_bins_by_rank(df, series, columns),
    )
    bins = bin_counts.withColumn(
        "n_current", F.sum("n_new").over(Window.partitionBy(*keys))
    ).filter("n_current > 0")
    expected = f"greatest(n_old / n_reference, {MIN_BIN_SHARE})"
    actual = f"greatest(n_new / n_current, {MIN_BIN_SHARE})"
    psi = F.expr(f"sum(({actual} - {expected}) * ln({actual} / {expected})) as psi")
    return bins.groupBy(*keys, "n_reference", "n_current").agg(psi)


def _count_bins_by_cuts(
    combined: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Count snapshot and current values per bin, for series that fit in a single task.

    Each series is shuffled once, as one array per column and input, then sorted and binned within its partition.
    """
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.sort_array(F.collect_list(F.when(F.col("old"), F.col(name)))).alias(
                "reference"
            ),
            F.collect_list(F.when(~F.col("old"), F.col(name))).alias("recent"),
        )
        for name in columns
    ]
    keys = [*series.keys, "column_name", "n_reference"]
    cut_ranks = {
        f"cut_{k}": f"int(({k} * n_reference + {N_BINS - 1}) div {N_BINS})"
        for k in range(1, N_BINS)
    }
    return (
        combined.groupBy(*series.keys)
        .agg(F.array(*column_structs).alias("columns"))
        .select(*series.keys, F.inline("columns"))
        .withColumn("n_reference", F.size("reference").cast("bigint"))
        .filter("n_reference > 0")
        .withColumns(
            {
                cut: F.expr(f"get(reference, {rank} - 1)")
                for cut, rank in cut_ranks.items()
            }
        )
        .select(
            *keys,
            *cut_ranks,
            F.posexplode(F.concat("reference", "recent")).alias("index", "value"),
        )
        .groupBy(
            *keys,
            F.expr(" + ".join(f"int({cut} < value)" for cut in cut_ranks)).alias("bin"),
        )
        .agg(
            F.expr("count_if(index < n_reference) as n_old"),
            F.expr("count_if(index >= n_reference) as n_new"),
        )
    )


def _count_bins_by_rank(
    combined: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Count snapshot and current values per bin, for series of any length.

    A value's decile is determined by the number of smaller snapshot values. One cumulative count over
    both inputs therefore bins every value, without computing cut points or joining them back.
    """
    keys = [*series.keys, "column_name"]
    value_counts = (
        combined.unpivot([*series.keys, "old"], list(columns), "column_name", "value")
        .filter("value is not null")
        .groupBy(*keys, "value")
        .agg(F.expr("count_if(old) as n_old"), F.expr("count_if(not old) as n_new"))
    )
    by_value = series.subdivided("column_name", order="value")
    ranked = by_value.aggregate(
        value_counts,
        running={"up_to": ("sum", "n_old")},
        totals={"n_reference": ("sum", "n_old")},
    )
    decile = F.expr(
        f"least({N_BINS - 1}, {N_BINS} * (up_to - n_old) div n_reference) as bin"
    )
    return (
        ranked.filter("n_reference > 0")
        .groupBy(*keys, "n_reference", decile)
        .agg(F.expr("sum(n_old) as n_old"), F.expr("sum(n_new) as n_new"))
    )
