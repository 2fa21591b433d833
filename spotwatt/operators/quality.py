"""Data quality reports for the raw feeds: contract checks, source consistency, fingerprints and profiling."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.digests import content_digest
from spotwatt.functions.numbers import finite_or_null
from spotwatt.functions.times import utc_midnight, utc_date, year_month
from spotwatt.operators.frames import join_dimension, union_by_name
from spotwatt.operators.guards import refuse_any
from spotwatt.settings import PRICE, ZONE

# Accuracy for percentile_approx: the inverse of the relative rank error.
QUANTILE_ACCURACY = 5_000
# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
_DISTINCT_PRECISION = 14


def check_feed_contract(
    feed_df: DataFrame, value_col: str, zones_df: DataFrame
) -> DataFrame:
    """Report missing values, duplicate and conflicting timestamps, and pass/fail flags per zone of a raw feed.

    The ingest check requires a known zone and unique timestamps; the strict check also rejects missing values.
    """
    ts_stats_df = (
        feed_df.withColumn("value", finite_or_null(value_col))
        .groupBy(ZONE, "ts")
        .agg(
            F.expr("count(*) as n"),
            F.expr("count(value) as n_finite"),
            F.expr("min(value) < max(value) as differs"),
        )
    )
    zone_stats_df = ts_stats_df.groupBy(ZONE).agg(
        F.expr("sum(n) as n_rows"),
        F.expr("sum(n - n_finite) as n_missing"),
        F.expr("sum(n - 1) as n_duplicate_ts"),
        F.expr("count_if(differs) as n_conflicting_ts"),
    )
    return zone_stats_df.join(
        zones_df.selectExpr(ZONE, "true as listed"), ZONE, "left"
    ).selectExpr(
        *zone_stats_df.columns,
        "listed is not null as known_zone",
        "known_zone and n_duplicate_ts = 0 as passes_ingest",
        "passes_ingest and n_missing = 0 as passes_strict",
    )


def source_consistency(
    zones_df: DataFrame,
    feeds: Mapping[str, DataFrame],
    payloads_df: DataFrame | None,
    strict: bool = False,
) -> DataFrame:
    """Report which datasets contain synthetic rows and which contain real rows for each known zone.

    Covers the named feeds and the weather data for each of the zone's sites. The ``verdict`` column is
    ``real``, ``synthetic``, ``empty`` or ``mixed``. If ``strict`` is set, ``mixed`` raises an error.
    """
    synthetic_expr = "data_source = 'synthetic' as synthetic"
    dataset_dfs = [
        feed_df.selectExpr(ZONE, synthetic_expr)
        .distinct()
        .withColumn("dataset", F.lit(name))
        for name, feed_df in feeds.items()
    ]
    if payloads_df is not None:
        sites_df = zones_df.selectExpr(ZONE, "explode(sites) as site")
        weather_df = join_dimension(
            sites_df,
            payloads_df.selectExpr("site", synthetic_expr).distinct(),
            ["site"],
        )
        dataset_dfs.append(
            weather_df.selectExpr(
                ZONE, "synthetic", "concat('weather/', site) as dataset"
            )
        )

    def build_dataset_list_sql(condition: str) -> str:
        return (
            f"array_join(sort_array(collect_set(if({condition}, dataset, null))), ',')"
        )

    report_df = (
        union_by_name([zones_df.selectExpr(ZONE, "true as listed"), *dataset_dfs])
        .groupBy(ZONE)
        .agg(
            F.expr("bool_or(listed) as listed"),
            F.expr(f"{build_dataset_list_sql('synthetic')} as synthetic_datasets"),
            F.expr(f"{build_dataset_list_sql('not synthetic')} as real_datasets"),
        )
        .filter("listed")
        .selectExpr(
            ZONE,
            """case when synthetic_datasets <> '' then if(real_datasets <> '', 'mixed', 'synthetic')
                    else if(real_datasets <> '', 'real', 'empty') end as verdict""",
            "synthetic_datasets",
            "real_datasets",
        )
    )
    if strict:
        refuse_any(
            report_df.filter("verdict = 'mixed'").drop("verdict"),
            "zones mix real and synthetic data",
        )
    return report_df


def compute_snapshot_fingerprints(
    price_feed_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Fingerprint the current prices and the snapshot landed before ``cutoff_date``, per zone and month."""
    record_id_before_cutoff = F.when(
        F.col("landed_at") < utc_midnight(cutoff_date), F.col("record_id")
    )
    prices_df = price_feed_df.groupBy(ZONE, "ts").agg(
        F.max_by(finite_or_null(PRICE), record_id_before_cutoff).alias("earlier"),
        F.max_by(finite_or_null(PRICE), "record_id").alias("latest"),
    )
    monthly_df = (
        prices_df.filter("earlier is not null or latest is not null")
        .groupBy(ZONE, F.trunc(utc_date("ts"), "month").alias("year_month"))
        .agg(
            F.expr("count(earlier) as n_earlier"),
            F.expr("count(latest) as n_current"),
            F.expr("bool_or(earlier is distinct from latest) as changed"),
            content_digest(["ts", "earlier"], "earlier is not null").alias(
                "fingerprint_earlier"
            ),
            content_digest(["ts", "latest"], "latest is not null").alias(
                "fingerprint_current"
            ),
        )
    )
    return monthly_df.withColumn("year_month", year_month("year_month"))


def profile_generation_feed(feed_df: DataFrame) -> DataFrame:
    """Profile the raw generation feed per zone in a single pass.

    Row counts and the time range are exact. Distinct unit and timestamp counts and MW quantiles are approximate.
    """
    readings_df = feed_df.select(
        ZONE, "unit_id", "ts", finite_or_null("mw").alias("mw")
    )
    profile_df = readings_df.groupBy(ZONE).agg(
        F.expr("count(*) as n_rows"),
        F.expr("count(mw) as n_finite"),
        F.expr("min(ts) as first_ts"),
        F.expr("max(ts) as last_ts"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(unit_id, {_DISTINCT_PRECISION})) as approx_units"
        ),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(unix_micros(ts), {_DISTINCT_PRECISION})) as approx_times"
        ),
        F.expr(
            f"percentile_approx(mw, array(0.5, 0.99), {QUANTILE_ACCURACY}) as quantiles"
        ),
    )
    return profile_df.selectExpr(
        "* except (quantiles)", "quantiles[0] as mw_p50", "quantiles[1] as mw_p99"
    )
