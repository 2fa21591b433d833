"""CSV I/O with headers: a format that round-trips in any session, plus readers for externally produced files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spotwatt.errors import StorageError
from spotwatt.runtime import eager_shuffle_cleanup

CORRUPT_LINE = "_corrupt_line"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, with UTC timestamps at microsecond precision."""
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.options(
            **_CSV_OPTIONS, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files whose header matches the given schema, failing on any malformed record.

    Timestamp offsets are respected, and timestamps without one are read as UTC. Strings may contain newlines, so
    files are not splittable and each is read by a single task. This suits part files written by Spark.
    """
    strict_options = {"mode": "FAILFAST", "enforceSchema": False, "multiLine": True}
    # Empty fields are null regardless of nullValue. A sentinel that never occurs preserves quoted empty strings.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, nullValue="\0")
        .csv(path)
    )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file, or of one file in a directory."""
    try:
        return spark.read.options(**_CSV_OPTIONS).csv(path).columns
    except AnalysisException as error:
        raise StorageError(f"there is no CSV file at {path}") from error


def scan_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with one record per line, so that large files can be split across tasks.

    ``_file`` holds each row's source path. ``CORRUPT_LINE`` holds the raw line for malformed records and is null
    otherwise. Spark only validates the columns it reads, so materialise all columns before selecting a subset.
    The read fails if a header doesn't match the schema.
    """
    permissive_options = {
        "mode": "PERMISSIVE",
        "enforceSchema": False,
        "columnNameOfCorruptRecord": CORRUPT_LINE,
    }
    reader = spark.read.schema(f"{schema}, {CORRUPT_LINE} string").options(
        **_CSV_OPTIONS, **permissive_options
    )
    return reader.csv(path, positiveInf="inf", negativeInf="-inf").selectExpr(
        "*", "_metadata.file_path as _file"
    )
