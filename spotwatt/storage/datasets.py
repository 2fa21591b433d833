"""Covariates stored as one dataset per zone or site, each with an entry in a manifest."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.functions.digests import content_digest
from spotwatt.runtime import (
    create_local_df,
    microsecond_timestamps,
    get_parquet_codec,
    eager_shuffle_cleanup,
    write_parquet,
)
from spotwatt.settings import StorageSettings
from spotwatt.storage.versions import Version, VersionedFolder

BUCKET = "bucket"

_MANIFEST_ENTRY_SCHEMA = """source string, first_ts timestamp, last_ts timestamp, row_count bigint, variables array<string>,
    non_null_rows map<string, bigint>, content_hash string, stored_in string"""


class DatasetStore:
    """A copy-on-write store that overwrites individual datasets and scans only current rows on read.

    A directory per dataset would create millions of small files, so datasets are partitioned by a hash bucket of
    their first key. A write rewrites the affected partitions, copying their unchanged datasets forward. Its commit
    marker maps each partition to a version, so the update is atomic and doesn't affect existing readers.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self._spark = spark
        self._key_schema = ", ".join(f"{key} string" for key in keys)
        self.keys = list(keys)
        self.versions = VersionedFolder(spark, root)

    def manifest(self) -> DataFrame:
        """Return each dataset's source, time range, row counts, variables, content hash and originating version."""
        schema = f"{self._key_schema}, {_MANIFEST_ENTRY_SCHEMA}"
        version = self.versions.latest()
        if version is None:
            return create_local_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(version.path("manifest"))

    def read(
        self, variables: Sequence[str], key_filter_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows with the given variables.

        ``key_filter_df`` restricts the result to the given values of the first key and prunes other partitions.
        """
        metadata = self.versions.current().facts
        df = self._scan(metadata["partitions"], variables)
        if key_filter_df is not None:
            bucket_filter = F.col(BUCKET).isin(
                self._buckets_of(key_filter_df, metadata["n_buckets"])
            )
            df = df.filter(bucket_filter).join(key_filter_df, self.keys[0], "left_semi")
        return df.select(*self.keys, "ts", *variables)

    def replace(
        self,
        df: DataFrame,
        variables: Sequence[str],
        datasets_df: DataFrame | None = None,
        *,
        storage: StorageSettings = StorageSettings(),
        **facts: Any,
    ) -> None:
        """Overwrite each dataset present in ``df``, which must include a ``synthetic`` column.

        Datasets listed in ``datasets_df`` with no rows in ``df`` are truncated. All others keep their rows,
        variables and manifest entries. If the number of buckets has changed, every partition is rewritten.
        """
        previous = self.versions.latest()
        n_buckets = storage.dataset_buckets
        with self.versions.new_version(n_buckets=n_buckets, **facts) as version:
            self._write(df.select(*self.keys, "ts", *variables, "synthetic"), version)
            written_df = self._scan(
                self._own_partitions(version), variables, "synthetic boolean"
            )
            entries_df = self._describe(written_df, variables)
            if datasets_df is not None:
                entries_df = entries_df.join(
                    datasets_df.select(*self.keys), self.keys, "full"
                ).fillna({"row_count": 0})
            entries_df = entries_df.withColumn("stored_in", F.lit(version.name))
            if previous:
                entries_df = entries_df.unionByName(
                    self.manifest().join(entries_df, self.keys, "left_anti")
                )
            manifest_df = write_parquet(
                entries_df, version.path("manifest"), tight=True
            )
            unchanged_partitions = (
                self._carry_over(previous, version, manifest_df) if previous else {}
            )
            version.facts["partitions"] = unchanged_partitions | self._own_partitions(
                version
            )
            version.facts["variables"] = sorted(
                {*variables, *(previous.facts["variables"] if previous else ())}
            )

    def _carry_over(
        self, previous: Version, version: Version, manifest_df: DataFrame
    ) -> dict[str, str]:
        """Copy unchanged datasets from superseded partitions to the new version; return the unaffected partitions."""
        replaced_df = manifest_df.filter(F.col("stored_in") == version.name)
        previous_partitions = previous.facts["partitions"]
        superseded = previous_partitions
        if previous.facts["n_buckets"] == version.facts["n_buckets"]:
            affected_buckets = set(
                map(str, self._buckets_of(replaced_df, version.facts["n_buckets"]))
            )
            superseded = {
                bucket: version_name
                for bucket, version_name in previous_partitions.items()
                if bucket in affected_buckets
            }
        if superseded:
            unchanged_df = self._scan(superseded, previous.facts["variables"]).join(
                replaced_df, self.keys, "left_anti"
            )
            self._write(unchanged_df, version)
        return {
            bucket: version_name
            for bucket, version_name in previous_partitions.items()
            if bucket not in superseded
        }

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(n_buckets)).cast("int")

    def _buckets_of(self, datasets_df: DataFrame, n_buckets: int) -> list[int]:
        return datasets_df.agg(F.collect_set(self._bucket(n_buckets))).first()[0]

    def _write(self, df: DataFrame, version: Version) -> None:
        """Append to an unpublished version. Rebalancing gives small buckets one file each and splits skewed ones."""
        rebalanced_df = df.withColumn(
            BUCKET, self._bucket(version.facts["n_buckets"])
        ).hint("rebalance", BUCKET)
        sorted_df = rebalanced_df.sortWithinPartitions(BUCKET, *self.keys, "ts")
        with microsecond_timestamps(self._spark), eager_shuffle_cleanup(self._spark):
            sorted_df.write.parquet(
                version.path("rows"), "append", BUCKET, get_parquet_codec(self._spark)
            )

    def _own_partitions(self, version: Version) -> dict[str, str]:
        dir_name_parts = (
            name.partition("=")
            for name in self.versions.files.names(version.path("rows"))
        )
        return {
            bucket: version.name
            for column, _, bucket in dir_name_parts
            if column == BUCKET
        }

    def _scan(
        self,
        partitions: Mapping[str, str],
        variables: Sequence[str],
        *extra_fields: str,
    ) -> DataFrame:
        """Read partitions from multiple versions in one scan; by default Spark would treat them as separate tables."""
        value_fields = [f"{name} double" for name in variables]
        schema = ", ".join(
            [
                self._key_schema,
                "ts timestamp",
                *value_fields,
                *extra_fields,
                f"{BUCKET} int",
            ]
        )
        if not partitions:
            return create_local_df(self._spark, schema)
        paths = [
            f"{self.versions.root}/{version_name}/rows/{BUCKET}={bucket}"
            for bucket, version_name in partitions.items()
        ]
        options = {"basePath": self.versions.root, "ignoreInvalidPartitionPaths": True}
        return self._spark.read.schema(schema).options(**options).parquet(*paths)

    def _describe(self, df: DataFrame, variables: Sequence[str]) -> DataFrame:
        non_null_counts = ", ".join(f"'{name}', count({name})" for name in variables)
        return df.groupBy(*self.keys).agg(
            F.expr("if(bool_or(synthetic), 'synthetic', 'real') as source"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("row_count"),
            F.lit(list(variables)).alias("variables"),
            F.expr(f"map({non_null_counts}) as non_null_rows"),
            content_digest(["ts", *variables]).alias("content_hash"),
        )
