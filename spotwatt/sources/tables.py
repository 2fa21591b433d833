"""Source Parquet tables and their declared schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spotwatt.errors import StorageError
from spotwatt.operators.guards import require_columns
from spotwatt.runtime import (
    run_concurrently,
    configure_shuffle_partitions,
    spread,
    apply_session_defaults,
)
from spotwatt.storage.files import HadoopFiles

SCHEMAS = {
    "market_zones": """bidding_zone string, country string, time_zone string, sites array<string>,
        neighbours array<string>, cache_manifest string""",
    "price_feed": """record_id bigint, bidding_zone string, ts timestamp, price_eur_mwh double,
        data_source string, landed_at timestamp""",
    "load_feed": """record_id bigint, bidding_zone string, ts timestamp, load_mw double,
        data_source string, landed_at timestamp""",
    "flow_feed": """record_id bigint, bidding_zone string, ts timestamp, flow_mw double,
        neighbour string, landed_at timestamp""",
    "generation_feed": """bidding_zone string, unit_id bigint, ts timestamp, psr_type string, measure_kind string,
        mw double, chunk_year int, chunk_seq int, data_source string""",
    "weather_payloads": "payload_id bigint, site string, data_source string, fetched_at timestamp, body string",
    "price_files": "file_id bigint, zone_label string, csv_text string",
    "scoring_requests": "request_id bigint, bidding_zone string, received_at timestamp, body string",
    "model_runs": """run_id string, bidding_zone string, start_time timestamp, promoted boolean,
        tags array<struct<k: string, v: string>>, params array<struct<k: string, v: string>>,
        run_metrics array<struct<k: string, split: string, v: double>>,
        intercept double, weights array<struct<feature: string, weight: double>>""",
    "run_predictions": """run_id string, bidding_zone string, split string, ts timestamp,
        actual double, prediction double""",
    "holiday_rules": "country string, holiday_name string, rule_month int, rule_day int, easter_offset int",
    "fx_rates": "currency string, rate_date date, units_per_eur double",
}


class Tables:
    """Reads source tables from a directory, each stored as ``<name>.parquet`` (a single file or a directory)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_session_defaults(spark)
        self.folder = str(folder).rstrip("/")
        configure_shuffle_partitions(
            spark, sum(size for size, *_ in self.stamp(*SCHEMAS).values())
        )

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def documents(self, name: str) -> DataFrame:
        """Read a table with one JSON or CSV document per row, partitioned across cores for parallel parsing."""
        return spread(self[name])

    def validate(self, *names: str) -> None:
        """Raise on a missing table, a missing column (which would otherwise read as null) or a type mismatch."""
        fs = HadoopFiles(self.spark, self.folder)

        def validate_table(name: str) -> None:
            if not fs.exists(self.path(name)):
                raise StorageError(f"there is no table at {self.path(name)}")
            require_columns(
                self.spark.read.parquet(self.path(name)).schema,
                StructType.fromDDL(SCHEMAS[name]),
                name,
            )

        run_concurrently(self.spark, *(partial(validate_table, name) for name in names))

    def stamp(self, *names: str) -> dict[str, list[int]]:
        """Return a cheap fingerprint of each existing table, keyed by path, that changes when new files arrive."""
        fs = HadoopFiles(self.spark, self.folder)
        return {
            path: fs.stamp(path) for path in map(self.path, names) if fs.exists(path)
        }
