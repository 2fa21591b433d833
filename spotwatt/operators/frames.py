"""General-purpose helpers for combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_dimension(
    df: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a dimension table with one or a few rows per join key.

    There is no broadcast hint because dimensions grow with the number of series. Spark broadcasts
    a dimension below its size threshold, and otherwise splits the skewed partitions of the shuffle join.
    Skew join optimisation requires both sides to come directly from a shuffle, so a dimension
    aggregated by the join keys must be rebalanced first.
    """
    return df.join(dimension.hint("rebalance"), list(on), how)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so the optimiser can't inline them into downstream filters."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
