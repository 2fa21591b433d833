"""Spark session utilities for jobs: configuration, scratch storage and concurrent actions."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotwatt.errors import SettingsError
from spotwatt.storage.files import HadoopFiles

ROWS_PER_TASK = "spark.spotwatt.rowsPerTask"
SESSION_DEFAULTS = {
    # Split skewed partitions in a shuffle join even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Series compress to a few bytes per row, so Spark's default minimums of 1 and 4 MB would leave most cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "256k",
    # For the same reason, Spark's default 64 and 128 MB partitions would hold many millions of rows and spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "8m",
    # Above this many rows, each window partition allocates its own spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "32768",
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# Bytes of input files per initial shuffle partition.
BYTES_PER_PARTITION = 8 * 2**20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Tracks the initial partition count last set by this library, to distinguish it from a user-supplied value.
_SIZED_PARTITIONS_KEY = "spark.spotwatt.sizedPartitions"

_conf_overrides_lock = threading.Lock()
_active_conf_overrides: list[tuple[SparkSession, str]] = []


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the session defaults without overriding values that are already set."""
    defaults = dict(SESSION_DEFAULTS)
    if _is_local(spark):
        # In local mode, the file overhead of Spark's 200 shuffle partitions outweighs the load-balancing benefit.
        defaults["spark.sql.shuffle.partitions"] = str(
            3 * spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count with the input size, unless the user has set it.

    Spark coalesces small partitions but can't split those of a window or an aggregate. With a fixed partition count,
    each task's memory would grow with the input.
    """
    if spark.conf.get(_INITIAL_PARTITIONS_KEY, None) not in (
        None,
        spark.conf.get(_SIZED_PARTITIONS_KEY, None),
    ):
        return
    target_partitions = math.ceil(input_bytes / BYTES_PER_PARTITION)
    for key in (_SIZED_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY):
        if target_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set(key, str(target_partitions))
        else:
            spark.conf.unset(key)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit above which a series is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "200000"))


def get_task_count(spark: SparkSession, n_rows: int, fewest_rows: int) -> int:
    """Return the number of tasks to partition a training set into.

    Sampling and averaging depend on the partitioning, so the count is based on the rows and never on the cluster.
    It grows with the square root of the row count, then linearly once tasks would exceed the per-task row limit.
    """
    return max(
        math.ceil(math.sqrt(n_rows / fewest_rows)),
        math.ceil(n_rows / rows_per_task(spark)),
    )


def is_large_training_set(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a training set is large enough to benefit from a compact representation."""
    return n_rows > rows_per_task(spark) // 4


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = f"{tempfile.gettempdir()}/spotwatt-{uuid.uuid4().hex}"
    HadoopFiles(spark, folder).make_temporary_folder(folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/spotwatt-{label}-{uuid.uuid4().hex}"
    )
    HadoopFiles(spark, folder).make_temporary_folder(folder)
    return folder


def create_local_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[Sequence[Any]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session-wide config key until the last context using it exits, unless the user has already set it."""
    with _conf_overrides_lock:
        should_override = (spark, key) in _active_conf_overrides or spark.conf.get(
            key, None
        ) is None
        if should_override:
            _active_conf_overrides.append((spark, key))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            if should_override:
                _active_conf_overrides.remove((spark, key))
                if (spark, key) not in _active_conf_overrides:
                    spark.conf.unset(key)


def microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet timestamps as TIMESTAMP_MICROS within the context.

    Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    The setting is session-wide, so it is changed only during this library's writes to avoid affecting the caller's.
    """
    return _temporary_conf(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete a write's shuffle files as soon as it finishes, since they can't be reused.

    Otherwise they remain until the driver runs garbage collection, and a job needs disk for all its steps at once.
    This is enabled only temporarily, because a DataFrame that is collected twice would have to recompute its shuffles.
    """
    return _temporary_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or Zstandard. Snappy has no entropy coding, so it compresses numbers poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), tight: bool = False
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back.

    Set ``tight`` for large numeric tables to compress them with the codec from ``get_parquet_codec``.
    """
    codec = get_parquet_codec(rows.sparkSession) if tight else None
    with microsecond_timestamps(rows.sparkSession), eager_shuffle_cleanup(
        rows.sparkSession
    ):
        rows.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=codec
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame as a scratch table so it can be reused without recomputation.

    Unlike a cache, a scratch table survives executor loss, lets each reader prune columns and
    gives the optimiser accurate size statistics for choosing broadcast joins.
    """
    return write_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows", tight=True
    )


@contextmanager
def brief_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it on exit."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        HadoopFiles(spark, folder).remove(folder)


@contextmanager
def briefly_materialised(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield a scratch table and delete it on exit. Intended for repeated work in long-running applications."""
    with brief_folder(rows.sparkSession, label) as folder:
        yield write_parquet(rows, f"{folder}/rows", tight=True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving its partitioning, for use in iterative algorithms."""
    folder = get_shared_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    with eager_shuffle_cleanup(rows.sparkSession):
        # A DataFrame captures the cleanup setting at creation, so create a new one here.
        return rows.select("*").checkpoint()


def drop_checkpoint(rows: DataFrame) -> None:
    """Delete the files that ``checkpointed`` wrote for this DataFrame. Call only once they are no longer in use."""
    folder = rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    HadoopFiles(rows.sparkSession, folder).remove(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to memory and disk, and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores to parallelise expensive parsing; return large scans unchanged.

    A small scan has about one split per core, but its few row groups leave most of those empty.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < 2 * cores else rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
