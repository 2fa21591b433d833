"""Queries for market feed ingestion, cleaning and data quality reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.jobs import ingest_generation, ingest_market
from spotwatt.operators import feeds, generation, grid, quality
from spotwatt.operators.frames import union_by_name
from spotwatt.operators.series import Series
from spotwatt.plans import inputs
from spotwatt.plans.inputs import DEFAULTS
from spotwatt.settings import LOAD, PRICE, ZONE
from spotwatt.sources.tables import Tables
from spotwatt.storage.workspace import Workspace

_FEEDS = ("price", "load", "generation")


def market_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market ingest job and read each zone's cleaned hourly series from the CSV output."""
    version = ingest_market.run(
        Tables(spark, data_dir), Workspace.scratch(spark), DEFAULTS
    )
    return ingest_market.read_series_csv(spark, version)


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market ingest job and read each zone's time range, counts and content hash from the manifest."""
    version = ingest_market.run(
        Tables(spark, data_dir), Workspace.scratch(spark), DEFAULTS
    )
    manifest_df = ingest_market.read_manifest(spark, version)
    return manifest_df.drop(
        "n_unfilled_rows", "source", "max_gap_periods", "fill_method", "resolution"
    )


def generation_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hourly generation by zone and energy source."""
    return ingest_generation.run(
        Tables(spark, data_dir), Workspace.scratch(spark), DEFAULTS
    )


def merge_generation_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge downloaded chunks into one series per generating unit, keeping the latest chunk per zone and hour."""
    tables = Tables(spark, data_dir)
    return generation.merge_chunks(tables["generation_feed"], tables["market_zones"])


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align price, load and generation by zone and timestamp, keeping timestamps present in any feed."""
    return ingest_market.MarketFeeds(Tables(spark, data_dir), DEFAULTS.ingest).aligned()


def source_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each zone's inputs as real, synthetic, mixed or empty. Mixed inputs must not be used for modelling."""
    return ingest_market.MarketFeeds(
        Tables(spark, data_dir), DEFAULTS.ingest
    ).verdicts()


def feed_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each zone's raw price and load feeds against the ingest data contract."""
    tables = Tables(spark, data_dir)
    tables.validate("price_feed", "load_feed", "market_zones")
    reports = {
        name: quality.check_feed_contract(
            tables[f"{name}_feed"], value_col, tables["market_zones"]
        )
        for name, value_col in (("price", PRICE), ("load", LOAD))
    }
    return union_by_name(
        report_df.selectExpr(f"'{name}' as feed", "*")
        for name, report_df in reports.items()
    )


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hashes of the current and end-of-validation price snapshots per zone and month."""
    return quality.compute_snapshot_fingerprints(
        Tables(spark, data_dir)["price_feed"], DEFAULTS.splits.val_end
    )


def approx_generation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's unit count, hours covered and typical output in one pass over the raw generation feed."""
    return quality.profile_generation_feed(Tables(spark, data_dir)["generation_feed"])


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of gaps too long to fill and the largest timestamp interval per feed and zone."""
    tables = Tables(spark, data_dir)
    timestamps_df = union_by_name(
        tables[f"{name}_feed"].select(F.lit(name).alias("feed"), ZONE, "ts")
        for name in _FEEDS
    )
    return grid.gap_report(
        feeds.filter_since(timestamps_df, DEFAULTS.ingest.start_date),
        Series(("feed", ZONE)),
    )


def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly price and load series and flag those short enough to fill."""
    df, series = inputs.read_prices_and_loads(Tables(spark, data_dir))
    return grid.find_gaps(
        df, series, {"n_price_missing": PRICE, "n_load_missing": LOAD}
    )


def fill_gaps_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex price and load to a complete hourly grid and forward-fill short gaps."""
    return grid.fill_gaps(
        *inputs.read_prices_and_loads(Tables(spark, data_dir)),
        [PRICE, LOAD],
        method="ffill",
    )


def fill_gaps_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex price and load to a complete hourly grid and linearly interpolate short gaps."""
    return grid.fill_gaps(
        *inputs.read_prices_and_loads(Tables(spark, data_dir)),
        [PRICE, LOAD],
        method="interpolate",
    )


def coarse_grid_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample prices on daily and weekly grids, filling gaps of up to two periods."""
    feed_df = feeds.filter_since(
        Tables(spark, data_dir)["price_feed"], DEFAULTS.ingest.start_date
    )
    latest_df = feeds.align_feeds({PRICE: feed_df})
    series = Series((ZONE,)).measured(feed_df)
    return union_by_name(
        grid.fill_gaps(latest_df, series, [PRICE], resolution=resolution).selectExpr(
            f"'{resolution}' as resolution", "*"
        )
        for resolution in ("daily", "weekly")
    )


def resample_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to daily and weekly means."""
    return feeds.resample_prices(
        feeds.get_current_prices(Tables(spark, data_dir)["price_feed"])
    )
