"""Shared test helpers."""

import json
import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotwatt.runtime import create_local_df
from spotwatt.settings import WEATHER_VARIABLES
from spotwatt.sources.tables import SCHEMAS, Tables

NAN, INF = math.nan, math.inf
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def hour(offset: float, start: datetime = NEW_YEAR) -> datetime:
    """Return the timestamp ``offset`` hours after ``start`` (default: 2024-01-01 UTC)."""
    return start + timedelta(hours=offset)


def utc(*parts: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime(*parts, tzinfo=UTC)


def make_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's declared schema; omitted columns are null."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return create_local_df(
        spark, schema, [[row.get(name) for name in schema.names] for row in rows]
    )


def make_hourly_series(
    spark: SparkSession, name: str = "price_eur_mwh", **zones: list
) -> DataFrame:
    """Create a DataFrame of hourly series starting at 2024-01-01 UTC, with one zone per keyword argument."""
    rows = [
        (zone, hour(n), value)
        for zone, values in zones.items()
        for n, value in enumerate(values)
    ]
    return create_local_df(
        spark, f"bidding_zone string, ts timestamp, {name} double", rows
    )


def make_feed_row(
    record_id: int,
    ts: datetime,
    zone: str = "A",
    landed_at: datetime | None = None,
    **values,
) -> dict:
    """Build a row for a feed table."""
    base_row = {
        "record_id": record_id,
        "bidding_zone": zone,
        "ts": ts,
        "landed_at": landed_at or ts,
    }
    return {**base_row, "data_source": "exchange", **values}


def make_zone_row(code: str = "A", **values) -> dict:
    """Build a ``market_zones`` row."""
    return {
        "bidding_zone": code,
        "country": "AA",
        "time_zone": "Europe/Vienna",
        **values,
    }


def make_generation_row(
    ts: datetime,
    label: str | None,
    mw: float | None,
    unit: int = 1,
    zone: str = "A",
    **values,
) -> dict:
    """Build a ``generation_feed`` row."""
    base_row = {
        "bidding_zone": zone,
        "unit_id": unit,
        "ts": ts,
        "psr_type": label,
        "mw": mw,
        "chunk_year": ts.year,
    }
    return {
        **base_row,
        "measure_kind": "generation",
        "chunk_seq": 1,
        "data_source": "exchange",
        **values,
    }


def make_weather_payload(
    payload_id: int, hours: Sequence[int], site: str = "north", **overrides
) -> dict:
    """Build a synthetic weather response for the given hours of 2024. Values are ``payload_id`` unless overridden."""
    defaults = dict.fromkeys(WEATHER_VARIABLES, [payload_id] * len(hours))
    body = json.dumps(
        {
            "hourly": {
                "time": [f"{hour(n):%Y-%m-%dT%H:%M}" for n in hours],
                **defaults,
                **overrides,
            }
        }
    )
    return {
        "payload_id": payload_id,
        "site": site,
        "data_source": "archive",
        "fetched_at": NEW_YEAR,
        "body": body,
    }


def make_model_run(
    run_id: str,
    start_hour: int = 0,
    zone: str = "A",
    weights: dict | None = None,
    **values,
) -> dict:
    """Build a row for a promoted training run, with a linear model if weights are given."""
    base_row = {
        "run_id": run_id,
        "bidding_zone": zone,
        "start_time": hour(start_hour),
        "promoted": True,
        "intercept": 1.0,
    }
    weight_structs = (
        None
        if weights is None
        else [{"feature": name, "weight": weight} for name, weight in weights.items()]
    )
    return {**base_row, "weights": weight_structs, **values}


def make_request(request_id: int, *feature_rows, zone: str | None = "A") -> dict:
    """Build a synthetic prediction request."""
    body = json.dumps({"features": feature_rows})
    return {
        "request_id": request_id,
        "bidding_zone": zone,
        "received_at": NEW_YEAR,
        "body": body,
    }


def collect_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by the given columns."""
    rows = df.toArrow().to_pylist()
    for row in rows:
        row.update(
            {
                name: value.astimezone(UTC)
                for name, value in row.items()
                if isinstance(value, datetime)
            }
        )
    return sorted(
        rows, key=lambda row: [(row[name] is None, row[name]) for name in order_by]
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values()) for row in collect_dicts(selected_df, *selected_df.columns)
    ]


def column(df: DataFrame, name: str, order_by: str = "ts") -> list:
    """Collect the values of one column, sorted by the ``order_by`` column."""
    return [row[name] for row in collect_dicts(df, order_by)]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, including exchanges."""
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_files(df: DataFrame) -> list[Path]:
    """Return the files read by the DataFrame's first scan after partition pruning."""
    scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    partitions = scan.inputRDD().filePartitions()
    return [
        Path(file.toPath().toUri().getPath())
        for n in range(partitions.size())
        for file in partitions.apply(n).files()
    ]


def write_table_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the table's declared schema; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


def create_input_tables(
    spark: SparkSession, data_dir: Path, **rows_by_table: list[dict]
) -> Tables:
    """Write the given rows as input tables in ``data_dir``; all other tables are written empty."""
    for name in SCHEMAS:
        write_table_file(
            data_dir / f"{name}.parquet", name, rows_by_table.get(name, [])
        )
    return Tables(spark, str(data_dir))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("set timezone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding differences."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    expected = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        if actual[field.name].equals(expected[field.name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[field.name].to_pylist(), expected[field.name].to_pylist())
        ):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_match = (
                math.isclose(actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-7)
                if both_floats
                else actual_value == expected_value
            )
            assert (
                is_match
            ), f"{field.name} is {actual_value!r}, expected {expected_value!r}, in {actual.slice(index, 1).to_pylist()}"
