"""A mergeable quantile sketch with relative accuracy, stored as rows (DDSketch: Masson, Rim and Lee, 2019).

Values are assigned to buckets with geometrically growing bounds, and a sketch is the count ``n`` of each
``bucket``. Merging sums the counts, so unlike with a sampling sketch, the result is independent of
partitioning, and sketches stored for different days or sources can be merged without additional error.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Values below this are treated as zero.
SMALLEST = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key from a column of finite, non-negative values. Nulls are skipped."""
    bucket = F.ceil(
        F.log(F.greatest(F.col(value_col) / SMALLEST, F.lit(1.0)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values for ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    of_positive: Mapping[str, float] | None = None,
) -> DataFrame:
    """Merge sketches by ``keys`` and return ``n``, ``n_positive`` and one column per named quantile.

    Each quantile is the smallest value whose cumulative frequency reaches the given probability. Quantiles in
    ``of_positive`` are computed over positive values only, and are null if there are none.
    """
    window = Window.partitionBy(*keys)
    positive_count = F.expr("if(bucket > 0, n, 0)")
    bucket_value = F.when(
        F.col("bucket") > 0,
        SMALLEST
        * 2
        * F.pow(_BUCKET_GROWTH_FACTOR, "bucket")
        / (_BUCKET_GROWTH_FACTOR + 1),
    ).otherwise(0.0)

    def quantile_candidate(counts: Column, probability: float) -> Column:
        running_total = F.sum(counts).over(window.orderBy("bucket"))
        return F.when(
            (running_total > 0)
            & (running_total >= probability * F.sum(counts).over(window)),
            bucket_value,
        )

    candidate_cols = {
        name: quantile_candidate(F.col("n"), p) for name, p in probabilities.items()
    }
    candidate_cols |= {
        name: quantile_candidate(positive_count, p)
        for name, p in (of_positive or {}).items()
    }
    totals = [F.sum("n").alias("n"), F.sum(positive_count).alias("n_positive")]
    candidates = merge(sketches, keys).withColumns(candidate_cols)
    return candidates.groupBy(*keys).agg(
        *totals, *(F.min(name).alias(name) for name in candidate_cols)
    )
