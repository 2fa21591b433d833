"""Run Python functions on executors using size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_OUTPUT_BATCH_ROWS = 8_192


def with_computed_columns(
    df: DataFrame, func: Callable[..., tuple], output_ddl: str, *inputs: Column | str
) -> DataFrame:
    """Apply a function to each row's input columns and append the results as new columns.

    The results are expanded with a generator expression, because filtering on a plain UDF result would make
    Spark evaluate the UDF twice.
    """
    schema = _prepare_arrow_batches(df, output_ddl)
    arrow_type = to_arrow_type(schema)

    def compute(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return df.select("*", F.inline(F.array(F.arrow_udf(compute, schema)(*inputs))))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Stream each partition through a function that consumes and produces row tuples."""
    schema = _prepare_arrow_batches(df, output_ddl)
    arrow_type = to_arrow_type(schema)

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Any, ...]]:
        for batch in batches:
            yield from zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(func(iter_rows(batches)), _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(map_partition, schema)


def _prepare_arrow_batches(df: DataFrame, output_ddl: str) -> StructType:
    """Lower the session's Arrow batch size unless it is already configured, and return the parsed output schema.

    Spark's default 64 MB batches use several times as much memory once converted to Python objects.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, "4m")
    return StructType.fromDDL(output_ddl)
