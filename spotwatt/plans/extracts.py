"""Queries over the CSV extracts of historical prices."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.operators import currency
from spotwatt.operators.guards import report
from spotwatt.sources import price_extracts
from spotwatt.sources.tables import Tables
from spotwatt.storage.workspace import Workspace


def scan_series_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extracts as CSV, quarantine invalid files and lines, and return the valid lines with UTC timestamps."""
    tables = Tables(spark, data_dir)
    with Workspace.scratch(spark).output("price_extracts").new_version() as version:
        scan_result = price_extracts.land_and_scan(
            tables.documents("price_files"),
            tables["market_zones"],
            version.path("landed"),
        )
        report(
            scan_result.quarantine,
            version.path("quarantine"),
            "extracts and lines were quarantined",
        )
    return scan_result.prices.drop("line_number")


def csv_series_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extract against the strict time series contract and return its violation counts."""
    return price_extracts.validate_extracts(
        Tables(spark, data_dir).documents("price_files")
    )


def currency_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prices from before the currency switch to EUR, using the latest exchange rate as of each date."""
    tables = Tables(spark, data_dir)
    lines_df = price_extracts.extract_prices(
        tables.documents("price_files"), tables["market_zones"]
    )
    return currency.convert_to_eur(
        currency.get_latest_lines(lines_df), tables["fx_rates"]
    )
