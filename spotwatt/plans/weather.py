"""Queries that ingest weather, check its coverage and join it to prices."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.jobs import ingest_weather
from spotwatt.operators import covariates, coverage, feature_table, feeds
from spotwatt.operators.series import Series
from spotwatt.plans import inputs
from spotwatt.plans.inputs import DEFAULTS
from spotwatt.runtime import materialise
from spotwatt.settings import WEATHER_VARIABLES, ZONE
from spotwatt.sources.cache_manifest import parse_manifest_entries
from spotwatt.sources.tables import Tables
from spotwatt.sources.weather_payloads import audit_payloads, parse_payloads
from spotwatt.storage.workspace import Workspace


def weather_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the hourly weather of every site."""
    workspace = Workspace.scratch(spark)
    ingest_weather.run(Tables(spark, data_dir), workspace, DEFAULTS)
    return workspace.weather.read(WEATHER_VARIABLES)


def weather_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and time coverage of each weather payload."""
    return audit_payloads(
        parse_payloads(Tables(spark, data_dir).documents("weather_payloads"))
    )


def _check_cache_coverage(tables: Tables, variables: tuple[str, ...]) -> DataFrame:
    zones = tables["market_zones"]
    requests = coverage.build_weather_requests(
        feeds.filter_since(tables["price_feed"], DEFAULTS.ingest.start_date), zones
    )
    return coverage.check_request_coverage(
        requests, parse_manifest_entries(zones), [ZONE, "site"], variables
    )


def coverage_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather datasets to fetch again, because their manifest entry doesn't cover their zone's prices."""
    misses = _check_cache_coverage(Tables(spark, data_dir), WEATHER_VARIABLES).filter(
        "reason is not null"
    )
    return misses.select(ZONE, "site", "request_start", "request_end", "reason")


def refresh_weather_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the weather datasets that don't cover their request, and return the updated manifest."""
    return ingest_weather.refresh_cache(
        Tables(spark, data_dir), Workspace.scratch(spark), DEFAULTS
    )


def scan_covered_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather for each zone and site whose cached temperature and wind speed cover the zone's prices."""
    tables = Tables(spark, data_dir)
    coverage_results = _check_cache_coverage(
        tables, ("temperature_2m", "wind_speed_100m")
    )
    return coverage.read_covered_weather(coverage_results, inputs.weather(tables))


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price to the weather at its zone's four sites."""
    tables = Tables(spark, data_dir)
    zones = tables["market_zones"]
    weather = materialise(inputs.weather(tables), "weather")
    covariates.validate_weather(weather, zones)
    prices = feeds.get_current_prices(tables["price_feed"])
    return covariates.add_weather(
        prices, zones, weather, DEFAULTS.features.weather_sites
    )


def weather_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wind speed and its smoothed first difference for each site."""
    variables = DEFAULTS.features.weather_derivative_variables
    wind_speeds = materialise(
        inputs.weather(Tables(spark, data_dir)).select("site", "ts", *variables),
        "weather",
    )
    return feature_table.weather_derivatives(DEFAULTS.features).add_to(
        wind_speeds, Series(("site",))
    )


def weather_merge_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean rows with missing weather per zone, and flag weak correlation of wind speed with wind generation."""
    tables = Tables(spark, data_dir)
    clean_series, weather, _ = inputs.ingested(tables)
    return covariates.weather_merge_diagnostics(
        clean_series, tables["market_zones"], weather, DEFAULTS.features.weather_sites
    )
