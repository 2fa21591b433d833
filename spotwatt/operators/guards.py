"""Data quality checks that fail a job or log a warning. Only a few offending rows are collected to the driver."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spotwatt.errors import DataError, EmptyDataError
from spotwatt.runtime import eager_shuffle_cleanup
from spotwatt.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

MAX_EXAMPLES_SHOWN = 10


def _format_examples(df: DataFrame) -> str:
    with eager_shuffle_cleanup(df.sparkSession):
        rows = df.take(MAX_EXAMPLES_SHOWN + 1)
    examples = [
        "(" + ", ".join(f"{name}={value}" for name, value in row.asDict().items()) + ")"
        for row in rows
    ]
    return ", ".join(examples[:MAX_EXAMPLES_SHOWN]) + (
        " and more" if len(rows) > MAX_EXAMPLES_SHOWN else ""
    )


def refuse_any(offenders: DataFrame, problem: str) -> None:
    """Raise ``DataError`` with example rows if ``offenders`` is not empty."""
    if examples := _format_examples(offenders):
        raise DataError(f"{problem}: {examples}")


def warn_about(offenders: DataFrame, problem: str) -> None:
    """Log a warning with example rows if ``offenders`` is not empty."""
    if examples := _format_examples(offenders):
        log.warning("%s: %s", problem, examples)


def report(offenders: DataFrame, path: str, problem: str) -> None:
    """Write all offending rows to CSV and log a warning with examples, if any."""
    write_csv(offenders, path)
    warn_about(
        read_csv(offenders.sparkSession, path, offenders.schema),
        f"{problem}, see {path}",
    )


def require_rows(df: DataFrame, problem: str) -> None:
    """Raise ``EmptyDataError`` if the DataFrame is empty."""
    if df.isEmpty():
        raise EmptyDataError(problem)


def require_unique(df: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Raise ``DataError`` if there are duplicate keys."""
    refuse_any(
        df.groupBy(*keys).count().filter("count > 1"),
        f"{dataset_name} has repeated keys",
    )


def require_columns(
    actual_schema: StructType, expected_schema: StructType, dataset_name: str
) -> None:
    """Raise ``DataError`` if an expected column is missing or has the wrong type."""
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'absent')}"
        for column in expected_schema
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise DataError(f"{dataset_name}: {'; '.join(mismatches)}")
