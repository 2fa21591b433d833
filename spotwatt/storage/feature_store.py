"""Storage for the feature table: its data, column specs and manifest."""

import json
import logging
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotwatt.errors import DataError, EmptyDataError, StorageError
from spotwatt.functions.times import utc_midnight, utc_date, year_month
from spotwatt.operators.catalog import (
    get_column_specs,
    get_feature_names,
    require_same_columns,
    get_target_name,
)
from spotwatt.operators.guards import require_columns
from spotwatt.operators.selection import in_split
from spotwatt.runtime import write_parquet
from spotwatt.settings import ZONE, Settings, digest
from spotwatt.storage.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

ROWS = "rows"
SCHEMA = "schema.json"
MANIFEST = "manifest.json"
MONTH = "year_month"


def feature_settings_hash(settings: Settings) -> str:
    """Hash the settings that determine the feature table. Model feature selection is not included."""
    return digest(
        settings.ingest,
        settings.features,
        settings.forecast.target,
        settings.forecast.time_column,
    )


class FeatureStore:
    """Reads and writes the feature table for the configured resolution.

    The time column is stored under its configured name, but is always ``ts`` within the library.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        self._spark = spark
        self._settings = settings
        self.versions = VersionedFolder(
            spark, f"{root}/features_{settings.ingest.resolution}"
        )

    def write(self, df: DataFrame, **facts: Any) -> Version:
        """Write a new version of the feature table. It must be non-empty and have a spec for every column.

        With ``partition_features``, the output is partitioned by UTC month, which requires a shuffle. Otherwise each
        file is sorted by month, so reading one split opens all files but skips other months using Parquet statistics.
        """
        require_same_columns(df.columns, [spec.name for spec in get_column_specs(df)])
        time_column = self._settings.forecast.time_column
        partition_by_month = self._settings.storage.partition_features
        facts |= {"target": get_target_name(df), "time_column": time_column}
        if not partition_by_month:
            sorted_df = df.sortWithinPartitions(F.trunc(utc_date("ts"), "month"))
        elif MONTH in df.columns:
            raise DataError(
                f"a feature table with a column {MONTH} of its own can't be partitioned by month"
            )
        else:
            with_month_df = df.withColumn(MONTH, year_month(utc_date("ts")))
            sorted_df = with_month_df.hint("rebalance", MONTH).sortWithinPartitions(
                MONTH, ZONE, "ts"
            )
        observation = Observation()
        observed_df = sorted_df.observe(
            observation, F.count("*").alias("n_rows")
        ).withColumnRenamed("ts", time_column)
        with self.versions.new_version(
            settings_hash=feature_settings_hash(self._settings), **facts
        ) as version:
            written_df = write_parquet(
                observed_df,
                version.path(ROWS),
                [MONTH] if partition_by_month else [],
                tight=True,
            )
            if not observation.get["n_rows"]:
                raise EmptyDataError("the feature table has no rows")
            if partition_by_month:
                version.facts["reach"] = _get_lookback_months(written_df)
            manifest = {
                "resolution": self._settings.ingest.resolution,
                **observation.get,
                "n_columns": len(df.columns),
                "n_features": len(get_feature_names(df)),
                **version.facts,
            }
            schema = df.withColumnRenamed("ts", time_column).schema
            self.versions.files.write_text(
                version.path(SCHEMA), json.dumps(schema.jsonValue(), indent=1)
            )
            self.versions.files.write_text(
                version.path(MANIFEST), json.dumps(manifest, indent=1)
            )
            version.facts["settings"] = self._settings.to_toml()
        return version

    def open(
        self, split: str | None = None, with_previous_rows: bool = False
    ) -> DataFrame:
        """Read the current feature table with its column specs, or a single split with month partitions pruned.

        ``with_previous_rows`` extends the split with earlier rows, including each zone's last row before the split,
        regardless of age. Missing files and schema mismatches raise an error. A corrupt manifest, a different
        target or changed feature settings only log a warning, since the data is still usable.
        """
        version = self.versions.current()
        fs = self.versions.files
        missing_artifacts = [
            name
            for name in (ROWS, SCHEMA, MANIFEST)
            if not fs.exists(version.path(name))
        ]
        if missing_artifacts:
            raise StorageError(
                f"the feature table at {version.path('')} lacks {', '.join(missing_artifacts)}"
            )
        declared_schema = StructType.fromJson(
            json.loads(fs.read_text(version.path(SCHEMA)))
        )
        lookback_months = version.facts.get("reach")
        expected_schema = (
            StructType(list(declared_schema)).add(MONTH, "string")
            if lookback_months
            else declared_schema
        )
        stored_schema = self._spark.read.parquet(version.path(ROWS)).schema
        require_same_columns(stored_schema.names, expected_schema.names)
        require_columns(stored_schema, declared_schema, "the feature table")
        self._warn_if_stale(fs.read_text(version.path(MANIFEST)))
        df = self._spark.read.schema(expected_schema).parquet(version.path(ROWS))
        if get_target_name(df) != self._settings.forecast.target:
            log.warning(
                "the feature table was built for another target, %s; run featurise again",
                get_target_name(df),
            )
        if split and lookback_months:
            df = df.filter(
                self._in_months_of(split, lookback_months if with_previous_rows else {})
            )
        df = df.select(*declared_schema.names).withColumnRenamed(
            version.facts["time_column"], "ts"
        )
        if split and with_previous_rows:
            return df if lookback_months else self._from_previous_rows(df, split)
        return df.filter(in_split(split, self._settings.splits)) if split else df

    def built_with(self) -> Settings:
        """Return the settings used to write the current table."""
        return Settings.from_toml(self.versions.current().facts["settings"])

    def _from_previous_rows(self, df: DataFrame, split: str) -> DataFrame:
        """Filter to a split plus enough lookback to include the last preceding row of every zone in it."""
        start, _ = self._settings.splits.period(split)
        is_in_split = in_split(split, self._settings.splits)
        if start is None:
            return df.filter(is_in_split)
        is_before_split = F.col("ts") < utc_midnight(start)
        previous_micros = F.max(F.when(is_before_split, F.unix_micros("ts"))).alias(
            "previous"
        )
        zones_df = df.groupBy(ZONE).agg(
            previous_micros, F.bool_or(is_in_split).alias("is_wanted")
        )
        earliest_micros = zones_df.filter("is_wanted").agg(F.min("previous")).first()[0]
        if earliest_micros is None:
            return df.filter(is_in_split)
        return df.filter(
            is_in_split
            | (
                is_before_split
                & (F.col("ts") >= F.timestamp_micros(F.lit(earliest_micros)))
            )
        )

    def _in_months_of(self, split: str, lookback_months: dict[str, str]) -> Column:
        start, end = self._settings.splits.period(split)
        end_filter = (
            F.lit(True)
            if end is None
            else F.col(MONTH) <= (end - timedelta(days=1)).isoformat()[:7]
        )
        if start is None:
            return end_filter
        start_month = start.isoformat()[:7]
        return end_filter & (
            F.col(MONTH)
            >= min(
                [
                    start_month,
                    *(
                        lookback
                        for month, lookback in lookback_months.items()
                        if month >= start_month
                    ),
                ]
            )
        )

    def _warn_if_stale(self, manifest_json: str) -> None:
        try:
            stored_hash = json.loads(manifest_json)["settings_hash"]
        except (ValueError, KeyError, TypeError):
            log.warning(
                "the feature table's manifest is corrupt, so it can't be checked for staleness"
            )
            return
        if stored_hash != feature_settings_hash(self._settings):
            log.warning(
                "the feature settings have changed since the table was built; run featurise again"
            )


def _get_lookback_months(df: DataFrame) -> dict[str, str]:
    """Map each month to the earliest month needed to find the preceding row for each of its zones.

    The result has one entry per calendar month, so it is safe to collect to the driver.
    """
    previous_month = F.lag(MONTH).over(Window.partitionBy(ZONE).orderBy(MONTH))
    months_df = (
        df.select(ZONE, MONTH)
        .distinct()
        .withColumn("earliest", F.coalesce(previous_month, MONTH))
    )
    return dict(months_df.groupBy(MONTH).agg(F.min("earliest")).collect())
