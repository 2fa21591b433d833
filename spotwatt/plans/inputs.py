"""Shared query inputs, derived from the raw tables without producing the jobs' side outputs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.jobs.ingest_market import MarketFeeds
from spotwatt.operators import feeds
from spotwatt.operators.feature_table import FeatureContext, build_features
from spotwatt.operators.frames import union_by_name
from spotwatt.operators.metrics import get_valid_predictions
from spotwatt.operators.series import Series
from spotwatt.runtime import (
    brief_folder,
    run_concurrently,
    create_scratch_folder,
    write_parquet,
)
from spotwatt.settings import (
    LOAD,
    PRICE,
    ZONE,
    FeatureSettings,
    IngestSettings,
    Settings,
)
from spotwatt.sources.tables import Tables
from spotwatt.sources.weather_payloads import extract_hourly_weather, parse_payloads
from spotwatt.storage.series_table import SeriesTable
from spotwatt.storage.workspace import Workspace

DEFAULTS = Settings()


def prices(tables: Tables) -> tuple[DataFrame, Series]:
    """Return each zone's current prices and their series metadata."""
    feed_df = tables["price_feed"]
    return feeds.get_current_prices(feed_df), Series((ZONE,)).measured(feed_df)


def read_prices_and_loads(tables: Tables) -> tuple[DataFrame, Series]:
    """Return the latest price and load per zone and timestamp since the start date, and their series metadata."""
    start_date = DEFAULTS.ingest.start_date
    raw_feeds = {
        PRICE: feeds.filter_since(tables["price_feed"], start_date),
        LOAD: feeds.filter_since(tables["load_feed"], start_date),
    }
    return feeds.align_feeds(raw_feeds), Series((ZONE,)).measured(
        union_by_name(raw_feeds.values())
    )


def build_price_features(
    tables: Tables, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Return prices with the configured lag, rolling and derivative features, using only past values to avoid leakage."""
    prices_df, series = prices(tables)
    leak_free_settings = replace(
        settings, blocks=("lag", "rolling", "derivative"), include_current=False
    )
    return build_features(prices_df, FeatureContext(), leak_free_settings, series)


def weather(tables: Tables, settings: IngestSettings = DEFAULTS.ingest) -> DataFrame:
    """Parse the weather payloads into hourly rows per site."""
    parsed_df = parse_payloads(
        tables.documents("weather_payloads"),
        settings.weather_variables,
        settings.allow_synthetic,
    )
    return extract_hourly_weather(parsed_df, settings.weather_variables).drop(
        "synthetic"
    )


class IngestResult(NamedTuple):
    """The ingest command's output, backed by scratch tables, and the per-zone series metadata."""

    clean: DataFrame
    weather: DataFrame
    series: Series


def ingested(
    tables: Tables,
    settings: IngestSettings = DEFAULTS.ingest,
    folder: str | None = None,
) -> IngestResult:
    """Materialize the cleaned series and hourly weather in ``folder``, or in a new scratch folder by default."""
    market_feeds, folder = MarketFeeds(
        tables, settings
    ), folder or create_scratch_folder(tables.spark, "ingested")

    def materialize_bucketed_series() -> DataFrame:
        df = market_feeds.cleaned(
            market_feeds.admitted(market_feeds.aligned(), market_feeds.verdicts())
        )
        series_table, _ = SeriesTable.write(
            df, f"{folder}/series", market_feeds.series, F.lit(False), F.count("*")
        )
        return series_table.read(tables.spark)

    clean_df, weather_df = run_concurrently(
        tables.spark,
        materialize_bucketed_series,
        lambda: write_parquet(
            weather(tables, settings), f"{folder}/weather", tight=True
        ),
    )
    return IngestResult(clean_df, weather_df, market_feeds.series)


def build_feature_rows(
    tables: Tables, settings: Settings = DEFAULTS, folder: str | None = None
) -> DataFrame:
    """Build the feature rows that the featurise command writes."""
    clean_df, weather_df, series = ingested(tables, settings.ingest, folder)
    context = FeatureContext(
        tables["market_zones"], tables["holiday_rules"], weather_df
    )
    return build_features(clean_df, context, settings.features, series)


@contextmanager
def brief_feature_table(
    tables: Tables, settings: Settings = DEFAULTS
) -> Iterator[DataFrame]:
    """Yield a temporary feature table. Its series and weather files are deleted on exit, so write any results first."""
    with brief_folder(tables.spark, "ingested") as folder:
        yield build_feature_rows(tables, settings, folder)


def materialize_feature_table(
    tables: Tables, workspace: Workspace, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the feature table to the workspace and read it back."""
    feature_store = workspace.features(settings)
    with brief_feature_table(tables, settings) as features_df:
        feature_store.write(features_df)
    return feature_store.open()


def read_logged_predictions(tables: Tables, *columns: str) -> DataFrame:
    """Read valid logged predictions by run, split and timestamp, including any extra ``columns``."""
    predictions_df = tables["run_predictions"].select(
        "run_id", *columns, "split", "ts", "actual", "prediction"
    )
    return get_valid_predictions(predictions_df)


def measure_prediction_series(tables: Tables, *keys: str) -> Series:
    """Compute series metadata for the logged predictions, keyed by run, split and any extra ``keys``."""
    return Series(("run_id", *keys, "split")).measured(tables["run_predictions"])
