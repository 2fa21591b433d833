"""Base classes and helpers for streaming jobs: file stream sources and checkpointed execution."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spotwatt.operators.frames import union_by_name
from spotwatt.runtime import (
    briefly_materialised,
    run_concurrently,
    microsecond_timestamps,
    create_scratch_folder,
    write_parquet,
)
from spotwatt.settings import ZONE, Settings
from spotwatt.sources.tables import SCHEMAS, Tables
from spotwatt.storage.keyed_table import KeyedTable
from spotwatt.storage.workspace import Workspace

REPLAY_BATCHES = 3
# Leading key columns of the daily aggregate tables and their underlying fact tables.
DAY_KEYS = ["delivery_date", ZONE]
DAY_SCHEMA = f"{ZONE} string, delivery_date date"


def read_stream(
    spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _replay_as_stream(tables: Tables, table: str) -> DataFrame:
    """Stream a table in several micro-batches, using a repartitioned copy if it has too few files."""
    df, path = tables[table], tables.path(table)
    n_files = len(df.inputFiles())
    if n_files < REPLAY_BATCHES:
        path = f"{create_scratch_folder(tables.spark, 'replay')}/{table}"
        n_files = REPLAY_BATCHES * max(df.rdd.getNumPartitions(), 1)
        write_parquet(df.repartition(n_files, df.columns[0]), path)
    return read_stream(tables.spark, table, path, math.ceil(n_files / REPLAY_BATCHES))


class Stream(ABC):
    """Base class for a stream that writes to its own workspace directory and resumes from its checkpoint."""

    # The job's directory name and the input tables it reads as streams.
    name: str
    sources: tuple[str, ...]

    def __init__(self, workspace: Workspace, settings: Settings):
        self.spark = workspace.spark
        self.settings = settings
        self.root = f"{workspace.root}/{self.name}"

    @abstractmethod
    def writer(self, streams: Sequence[DataFrame]) -> DataStreamWriter:
        """Build the stream writer from the input streams, one per source."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last micro-batch."""

    def start(
        self, streams: Sequence[DataFrame], interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on one stream per source, triggered every ``interval`` (e.g. "1 minute") or available-now."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with microsecond_timestamps(self.spark):
            return (
                self.writer(streams)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.root}/checkpoint")
            )

    def catch_up(self, streams: Sequence[DataFrame]) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(streams).awaitTermination()
        return self.read()

    def replay(self, tables: Tables) -> DataFrame:
        """Backfill the job's tables from archived data in several micro-batches and return the stored result."""
        return self.catch_up(
            run_concurrently(
                self.spark,
                *(partial(_replay_as_stream, tables, name) for name in self.sources),
            )
        )


class StreamJob(Stream):
    """Merges each micro-batch into stored tables. It uses no state store, so late rows are never dropped."""

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch. Must be idempotent, because the batch is retried after a failure."""

    def combined(self, streams: Sequence[DataFrame]) -> DataFrame:
        """Union all input streams, tagging each row with the name of its ``source``."""
        return union_by_name(
            df.withColumn("source", F.lit(name))
            for name, df in zip(self.sources, streams, strict=True)
        )

    def writer(self, streams: Sequence[DataFrame]) -> DataStreamWriter:
        return self.combined(streams).writeStream.foreachBatch(
            lambda batch_df, _: self.process(batch_df)
        )

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        merge_rules: Mapping[str, str] | None = None,
        compact_every: int | None = None,
    ) -> KeyedTable:
        path = f"{self.root}/{name}"
        max_versions = self.settings.serving.kept_versions
        return KeyedTable(
            self.spark,
            path,
            schema,
            keys,
            merge_rules,
            keep=max_versions,
            compact_every=compact_every,
        )


def latest_record_merge_rules(id_col: str, *columns: str) -> dict[str, str]:
    """Build merge rules that take ``columns`` from the record with the highest ID, regardless of arrival order."""
    return {
        id_col: f"max({id_col})",
        **{name: f"max_by({name}, {id_col})" for name in columns},
    }


@contextmanager
def days_touched(rows: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a filter, valid within the block, that restricts a table to the zones and delivery dates in ``rows``.

    The dates have low cardinality and are pushed down to the scan. The (date, zone) pairs are materialised so
    Spark can tell when they are small enough to broadcast, which avoids shuffling the table.
    """
    with briefly_materialised(rows.select(*DAY_KEYS).distinct(), "days") as days_df:
        dates = [
            f"date'{day}'"
            for day in days_df.agg(F.collect_set("delivery_date")).first()[0]
        ]
        date_predicate = f"delivery_date in ({', '.join(dates)})" if dates else "false"
        yield lambda df: df.filter(date_predicate).join(days_df, DAY_KEYS, "left_semi")
