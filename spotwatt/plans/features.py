"""Queries that each add one feature group to the price series."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.functions.times import utc_midnight
from spotwatt.jobs.ingest_market import MarketFeeds
from spotwatt.jobs.refresh_features import LagTable
from spotwatt.models.multi_step import add_targets_within_split
from spotwatt.operators import calendar, covariates, history
from spotwatt.operators.feeds import get_current_prices
from spotwatt.operators.guards import warn_about
from spotwatt.plans import inputs
from spotwatt.plans.inputs import DEFAULTS
from spotwatt.settings import PRICE, ZONE
from spotwatt.sources.tables import Tables
from spotwatt.storage.workspace import Workspace

_FEATURE_SETTINGS = DEFAULTS.features


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's holidays for the years its prices cover, plus one year before and after."""
    tables = Tables(spark, data_dir)
    zones_df = tables["market_zones"]
    rules_df = tables["holiday_rules"]
    warn_about(
        calendar.find_countries_without_rules(zones_df, rules_df),
        "countries have no holiday rules",
    )
    return calendar.build_holiday_calendar(tables["price_feed"], zones_df, rules_df)


def _get_price_times(tables: Tables) -> DataFrame:
    return tables["price_feed"].select(ZONE, "ts").distinct()


def _with_calendar(tables: Tables, times: DataFrame) -> DataFrame:
    distances_df = calendar.compute_holiday_distances(
        times, tables["market_zones"], tables["holiday_rules"]
    )
    return calendar.add_calendar(times, distances_df)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, day of week, month, week, and holiday and workday flags for each price timestamp."""
    tables = Tables(spark, data_dir)
    return _with_calendar(tables, _get_price_times(tables)).select(
        ZONE, "ts", *calendar.CALENDAR_COLUMNS
    )


def local_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar features in each zone's local time, so daylight saving time doesn't shift the morning peak."""
    tables = Tables(spark, data_dir)
    calendar_df = calendar.apply_in_local_time(
        _get_price_times(tables),
        tables["market_zones"],
        partial(_with_calendar, tables),
    )
    return calendar_df.select(ZONE, "ts", *calendar.CALENDAR_COLUMNS)


def holiday_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days until the next holiday and since the last one for each price timestamp."""
    tables = Tables(spark, data_dir)
    return _with_calendar(tables, _get_price_times(tables)).select(
        ZONE, "ts", *calendar.PROXIMITY_COLUMNS
    )


def long_weekends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive non-working days that include each price date, and flag long weekends."""
    tables = Tables(spark, data_dir)
    return calendar.find_long_weekends(
        tables["price_feed"], tables["market_zones"], tables["holiday_rules"]
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add price lags of 1, 2, 3, 24, 48 and 168 rows."""
    return history.lags(PRICE, _FEATURE_SETTINGS.lag_periods).add_to(
        *inputs.prices(Tables(spark, data_dir))
    )


def lag_features_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add price lags in hours rather than rows, so lag 24 is still the same time on the previous day after a gap."""
    offsets = {f"lag_{hours}h": -hours for hours in _FEATURE_SETTINGS.lag_periods}
    return history.add_values_at_offsets(
        get_current_prices(Tables(spark, data_dir)["price_feed"]),
        [ZONE],
        PRICE,
        offsets,
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the mean and standard deviation of the price over trailing daily and weekly windows."""
    return history.rolling(PRICE, _FEATURE_SETTINGS.rolling_windows).add_to(
        *inputs.prices(Tables(spark, data_dir))
    )


def derivative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add smoothed price differences."""
    derivatives = history.derivatives(
        PRICE, _FEATURE_SETTINGS.derivative_orders, _FEATURE_SETTINGS.smooth_windows
    )
    return derivatives.add_to(*inputs.prices(Tables(spark, data_dir)))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag, rolling and derivative features from past prices only, to avoid target leakage."""
    return inputs.build_price_features(Tables(spark, data_dir))


def multi_step_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the next 24 hourly prices as targets for each forecast origin, without crossing split boundaries."""
    prices_df = get_current_prices(Tables(spark, data_dir)["price_feed"])
    return add_targets_within_split(
        prices_df, [ZONE], DEFAULTS.evaluation.horizon, DEFAULTS.splits
    )


def availability_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add load and generation lagged by one row, since current values aren't yet published at prediction time."""
    market_feeds = MarketFeeds(Tables(spark, data_dir), DEFAULTS.ingest)
    aligned_df = market_feeds.aligned().filter(f"{PRICE} is not null")
    return covariates.apply_publication_lags(
        aligned_df, market_feeds.series, _FEATURE_SETTINGS.availability_lags
    )


def load_known_at_prediction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest load value that had arrived by each price timestamp (a point-in-time join)."""
    tables = Tables(spark, data_dir)
    return covariates.add_load_as_of(
        get_current_prices(tables["price_feed"]), tables["load_feed"]
    )


def cross_border_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the flow across each of the zone's borders, lagged by one row."""
    tables = Tables(spark, data_dir)
    prices_df, series = inputs.prices(tables)
    flows_df = covariates.get_border_flows(
        tables["flow_feed"], tables["market_zones"], _FEATURE_SETTINGS.flow_borders
    )
    return covariates.add_lagged_flows(
        prices_df, flows_df, series, _FEATURE_SETTINGS.flow_lag
    )


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag table as of the end of the validation split, merge in later arrivals, and return the changes."""
    feed_df = Tables(spark, data_dir)["price_feed"]
    is_new = F.col("landed_at") >= utc_midnight(DEFAULTS.splits.val_end)
    lag_table = LagTable(Workspace.scratch(spark), _FEATURE_SETTINGS.lag_periods)
    lag_table.build(feed_df.filter(~is_new))
    return lag_table.refresh(feed_df, feed_df.filter(is_new))
