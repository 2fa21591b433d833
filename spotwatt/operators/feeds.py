"""Deduplicate feeds into series with one row per timestamp. Later records supersede earlier ones."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.calendar import week_start
from spotwatt.functions.numbers import finite_or_null
from spotwatt.functions.times import utc_midnight, utc_date
from spotwatt.operators.frames import union_by_name
from spotwatt.settings import PRICE, ZONE


def filter_since(df: DataFrame, start: date) -> DataFrame:
    """Return the rows on or after the given UTC date."""
    return df.filter(F.col("ts") >= utc_midnight(start))


def align_feeds(
    feeds: Mapping[str, DataFrame],
    deduped_df: DataFrame | None = None,
    keys: Sequence[str] = (ZONE,),
    whole_series: bool = False,
    few_records: bool = False,
) -> DataFrame:
    """Combine each feed's latest values into one row per key and timestamp found in any input.

    ``feeds`` maps each value column to its source feed. A non-finite latest value retracts
    the earlier ones. ``deduped_df`` supplies extra columns and is already unique by key and timestamp.
    A single aggregation over the union replaces per-feed deduplication and the outer joins.

    Use ``whole_series`` when each series fits in a single task. The latest values are then co-partitioned with
    ``deduped_df``, so its rows don't move and downstream windows need no shuffle. Also set ``few_records`` if one task
    can read all raw records of a series: they are then co-partitioned directly, which saves another shuffle.
    """
    dfs = [
        feed.select(
            *keys,
            "ts",
            finite_or_null(name).alias(name),
            F.expr(f"record_id as _record_{name}"),
        )
        for name, feed in feeds.items()
    ]
    agg_exprs = [f"max_by({name}, _record_{name}) as {name}" for name in feeds]
    if deduped_df is not None:
        if whole_series and few_records:
            dfs, deduped_df = [
                union_by_name(dfs).repartition(*keys)
            ], deduped_df.repartition(*keys)
        elif whole_series:
            dfs = [
                union_by_name(dfs)
                .groupBy(*keys, "ts")
                .agg(*map(F.expr, agg_exprs))
                .repartition(*keys)
            ]
            deduped_df, agg_exprs = deduped_df.repartition(*keys), [
                f"max({name}) as {name}" for name in feeds
            ]
        dfs.append(deduped_df)
        agg_exprs += [
            f"max({name}) as {name}"
            for name in deduped_df.columns
            if name not in (*keys, "ts")
        ]
    return union_by_name(dfs).groupBy(*keys, "ts").agg(*map(F.expr, agg_exprs))


def get_current_prices(feed: DataFrame) -> DataFrame:
    """Return the latest price per zone and timestamp, excluding retracted prices."""
    return align_feeds({PRICE: feed}).filter(f"{PRICE} is not null")


def resample_prices(prices: DataFrame, keys: Sequence[str] = (ZONE,)) -> DataFrame:
    """Count and average prices per UTC day and Monday-to-Sunday week. Weeks are rolled up from daily totals."""
    daily = prices.groupBy(*keys, utc_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.sum(PRICE).alias("total")
    )
    periods = F.stack(
        F.lit(2), F.lit("daily"), "day", F.lit("weekly"), week_start("day")
    )
    return (
        daily.select("*", periods.alias("resolution", "period_start"))
        .groupBy("resolution", *keys, "period_start")
        .agg(F.expr("sum(n) as n_prices"), F.expr("sum(total) / sum(n) as mean_price"))
    )
