"""Readers for a corpus's input tables, plus conventions shared by its queries and pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.runtime import apply_session_defaults
from spotwatt.storage.files import HadoopFiles

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Weights assigned to sources round-robin, and the number of shards in the corpus.
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 16

_TABLES = ("documents", "benchmark", "labels")
_SMALL_FILE_BYTES = 64 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a folder."""
    return apply_session_defaults(spark).read.parquet(_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table. A single small file is repartitioned, as it would otherwise use only one core."""
    docs = read_table(spark, folder, "documents")
    path = _path(folder, "documents")
    n_bytes, n_files, _ = HadoopFiles(spark, path).stamp(path)
    is_small = n_files == 1 and n_bytes <= _SMALL_FILE_BYTES
    return docs.repartition(spark.sparkContext.defaultParallelism) if is_small else docs


def get_table_metadata(spark: SparkSession, folder: str) -> list[tuple[str, list[int]]]:
    """Return the path, size and modification time of each table in a folder, used to detect new data."""
    files = HadoopFiles(spark, folder)
    paths = [_path(folder, name) for name in _TABLES]
    return [
        (files.absolute(path), files.stamp(path))
        for path in paths
        if files.exists(path)
    ]


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"
