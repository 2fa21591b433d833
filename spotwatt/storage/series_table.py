"""Time series stored as a bucketed, sorted table, so downstream window functions can avoid a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotwatt.operators.series import Series
from spotwatt.runtime import (
    create_local_df,
    microsecond_timestamps,
    get_parquet_codec,
    eager_shuffle_cleanup,
)
from spotwatt.storage.files import HadoopFiles

PART = "part"
SHORT = "short"
LONG = "long"
SET_ASIDE = "set_aside"


@dataclass(frozen=True)
class SeriesTable:
    """A Parquet table with three partitions: short series, long series, and excluded rows retained for auditing.

    Each bucket is read by a single task, so only series that fit in one task use a bucketed scan. Long series are
    read as plain, splittable files. Spark only gets bucketing metadata from a catalog, so the table is registered in
    the session catalog while it is written or opened. This needs no metastore and leaves no entries behind in one.
    """

    path: str
    schema: StructType
    series: Series
    n_buckets: int

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        series: Series,
        is_excluded: Column,
        *metrics: Column,
    ) -> tuple["SeriesTable", dict[str, Any]]:
        """Write profiled series to a new directory. Return the table and the named metrics observed during the write.

        The bucket count equals the shuffle partition count, and both use the same hash. The output of a window is
        therefore already partitioned correctly, and each short-series bucket gets one file without another shuffle.
        """
        spark = df.sparkSession
        observation = Observation()
        partitions = spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        table = cls(
            path,
            df.schema,
            series,
            int(partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        )
        part = (
            F.when(is_excluded, SET_ASIDE).when(series.is_long(), LONG).otherwise(SHORT)
        )
        writer = (
            df.observe(observation, *metrics)
            .withColumn(PART, part)
            .write.format("parquet")
            .partitionBy(PART)
        )
        bucketed = writer.bucketBy(table.n_buckets, *series.keys).sortBy(
            *series.keys, series.order
        )
        with _temporary_table_name(spark) as name, microsecond_timestamps(
            spark
        ), eager_shuffle_cleanup(spark):
            bucketed.saveAsTable(
                name,
                path=HadoopFiles(spark, path).absolute(path),
                compression=get_parquet_codec(spark),
            )
        return table, observation.get

    @classmethod
    def described(cls, path: str, layout: dict[str, Any]) -> "SeriesTable":
        """Reconstruct the table at ``path`` from the metadata returned by ``layout``."""
        series = Series(
            tuple(layout["keys"]), layout["order"], tuple(layout["long_series"])
        )
        return cls(
            path, StructType.fromJson(layout["schema"]), series, layout["n_buckets"]
        )

    def layout(self) -> dict[str, Any]:
        """Return the JSON-serialisable metadata needed to open the table in another session."""
        keys = list(self.series.keys)
        long_series = list(self.series.long_series)
        series_metadata = {
            "keys": keys,
            "order": self.series.order,
            "long_series": long_series,
        }
        return {
            "schema": self.schema.jsonValue(),
            "n_buckets": self.n_buckets,
            **series_metadata,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the short and long partitions. Use the result with ``series``, which is already profiled."""
        files = HadoopFiles(spark, self.path)
        df = create_local_df(spark, self.schema)
        short_path, long_path = (
            files.absolute(f"{self.path}/{PART}={part}") for part in (SHORT, LONG)
        )
        if files.exists(short_path):
            keys = ", ".join(self.series.keys)
            with _temporary_table_name(spark) as name:
                bucket_spec = f"clustered by ({keys}) sorted by ({keys}, {self.series.order}) into {self.n_buckets} buckets"
                location = short_path.replace("\\", "\\\\").replace("'", "\\'")
                columns = self.schema.toNullable().toDDL()
                spark.sql(
                    f"create table {name} ({columns}) using parquet {bucket_spec} location '{location}'"
                )
                df = spark.table(name)
        if not files.exists(long_path):
            return df
        # The filter is redundant, but lets Spark prune this side of the union when only short series are queried.
        return df.union(
            spark.read.schema(self.schema)
            .parquet(long_path)
            .filter(self.series.is_long())
        )

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including excluded ones, with the ``part`` partition column."""
        return spark.read.schema(
            StructType(list(self.schema)).add(PART, "string")
        ).parquet(self.path)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit. Its files and DataFrames remain valid."""
    name = f"spark_catalog.default.spotwatt_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")
