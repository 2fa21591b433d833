"""DataFrame utilities shared by the document operators."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotwatt.llm.expressions import nested_literal
from spotwatt.runtime import (
    create_scratch_folder,
    apply_session_defaults,
    write_parquet,
)
from spotwatt.storage.files import HadoopFiles

# Number of exact duplicate rows that share a salt, and so are positioned or sampled together.
SALT_GROUP_ROWS = 4

_SERIAL_BLOCK_BITS = 16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_pending_cleanup: ContextVar[list[str]] = ContextVar("scratch folders to release")


class AliasedFrame:
    """Temporarily aliases a caller's columns to avoid name collisions with an operator's intermediate columns.

    In ``rows``, only ``doc_id``, ``text`` and any ``used_columns`` keep their original names.
    """

    def __init__(self, docs: DataFrame, *used_columns: str):
        apply_session_defaults(docs.sparkSession)
        unaliased = {"doc_id", "text", *used_columns}
        self._names = {
            name if name in unaliased else f"_carried{i}": name
            for i, name in enumerate(docs.columns)
        }
        self.rows = docs.toDF(*self._names)

    def column(self, name: str) -> Column:
        """Look up a column of ``rows`` by its original name."""
        return F.col(
            next(alias for alias, original in self._names.items() if original == name)
        )

    def restore(self, df: DataFrame, *names: str, **computed: Column) -> DataFrame:
        """Restore the original columns and append the named and computed results, replacing any of the same name."""
        results = {name: F.col(name) for name in names} | computed
        retained = {
            alias: original
            for alias, original in self._names.items()
            if original.lower() not in results
        }
        return df.select(
            *retained, *(value.alias(name) for name, value in results.items())
        ).toDF(*retained.values(), *results)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame as a scratch table in the shared folder, kept until it is released or Spark stops."""
    folder = create_scratch_folder(df.sparkSession, label)
    _pending_cleanup.get([]).append(folder)
    return write_and_reload(df, f"{folder}/rows")


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new folder and read it back. Upstream shuffle files are cleaned up immediately."""
    conf = apply_session_defaults(df.sparkSession).conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return write_parquet(df, path)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_parquet(df, path)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created with ``stored`` inside the block.

    Operator results read from these tables, so they must be written before the block exits.
    """
    folders: list[str] = []
    token = _pending_cleanup.set(folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in folders:
            HadoopFiles(spark, folder).remove(folder)


def constant_frame(
    spark: SparkSession, schema: str, records: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame from a few model records, with a ``schema`` such as ``"name: string, weight: double"``."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(list(records), f"array<struct<{schema}>>"))
    )


def hash_sample(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows with the smallest 64-bit hashes, regardless of row order or partitioning.

    A pre-filter drops most other rows, so the data collected from tasks doesn't grow with the task count.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )


def compute_block_offsets(df: DataFrame, group_col: str, weight: Column) -> DataFrame:
    """Sum a weight per ``block`` of each group as ``block_total``, and over its preceding blocks as ``block_start``.

    This is the upper level of a two-level prefix sum, which avoids sending a whole group to one task.
    """
    blocks = df.groupBy(group_col, "block").agg(F.sum(weight).alias("block_total"))
    running_total = F.sum("block_total").over(
        Window.partitionBy(group_col).orderBy("block")
    )
    return blocks.withColumn("block_start", running_total - F.col("block_total"))


def salt_duplicates(
    df: DataFrame, columns: Mapping[str, Column], label: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with its positioning or sampling ``columns`` added, and a materialised table of just those.

    A content hash can't separate duplicate rows, so rows that match on all ``columns`` are split into groups of
    ``SALT_GROUP_ROWS``. The column expressions can use the group number, ``lot``, as a salt. It is null for the
    first group, so hashes ignore it. Only duplicates that span multiple groups are materialised as full rows.
    """
    unsalted = df.withColumn("lot", F.lit(None).cast("bigint")).withColumns(columns)
    projected = stored(unsalted.select(*columns), label)
    row_hash = F.xxhash64(*columns).alias("identity")
    hot_keys = stored(
        projected.groupBy(row_hash).count().filter(F.col("count") > SALT_GROUP_ROWS),
        "repeated",
    )
    if hot_keys.isEmpty():
        return unsalted, projected
    duplicates = _with_occurrence_index(
        unsalted.select("*", row_hash).join(hot_keys, "identity", "left_semi")
    )
    salted = duplicates.withColumn(
        "lot", F.expr(f"nullif(occurrence div {SALT_GROUP_ROWS}, 0)")
    ).withColumns(columns)

    def replace_with_salted(target_df: DataFrame) -> DataFrame:
        unaffected = target_df.select("*", row_hash).join(hot_keys, "identity", "anti")
        return unaffected.select(*target_df.columns).unionByName(
            salted.select(*target_df.columns)
        )

    return replace_with_salted(unsalted), stored(replace_with_salted(projected), label)


def _with_occurrence_index(df: DataFrame) -> DataFrame:
    """Number the rows of each ``identity`` from 0. Row ids are materialised because they are non-deterministic."""
    with_ids = stored(
        df.withColumn("serial", F.monotonically_increasing_id()), "copies"
    )
    blocks = with_ids.withColumn("block", F.shiftright("serial", _SERIAL_BLOCK_BITS))
    offsets = stored(compute_block_offsets(blocks, "identity", F.lit(1)), "copy-blocks")
    row_number = F.row_number().over(
        Window.partitionBy("identity", "block").orderBy("serial")
    )
    return blocks.join(offsets, ["identity", "block"]).withColumn(
        "occurrence", F.col("block_start") + row_number - 1
    )
