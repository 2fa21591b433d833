"""Import time series from CSV files of any size, quarantining malformed lines."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotwatt.errors import DataError, EmptyDataError, SettingsError
from spotwatt.functions.numbers import finite_or_null
from spotwatt.functions.times import parse_any_time
from spotwatt.operators.frames import with_columns_evaluated_once
from spotwatt.operators.guards import warn_about
from spotwatt.runtime import write_parquet
from spotwatt.settings import ZONE, Settings
from spotwatt.sources.csv_files import CORRUPT_LINE, read_csv_header, scan_csv
from spotwatt.storage.versions import Version
from spotwatt.storage.workspace import Workspace

OUTPUT = "imported_series"


def run(
    path: str,
    workspace: Workspace,
    settings: Settings,
    *,
    zone: str | None = None,
    max_bad_share: float = 0.01,
) -> Version:
    """Import time series from a CSV file or directory in a single distributed pass.

    The header must include the configured time and target columns, plus ``bidding_zone`` unless ``zone`` sets it for
    all lines. ``is_imputed`` is boolean and all other columns are numeric; NaN and infinite values become null.
    Timestamps without an offset are UTC, and zones are trimmed and upper-cased.

    Invalid lines are quarantined as ``unreadable`` (wrong field count or a non-numeric value), ``bad_time`` or
    ``no_zone``. If their fraction exceeds ``max_bad_share``, or no line is valid, the import fails and the
    previous version stays current. Line counts are recorded in the version's ``facts`` metadata.
    """
    spark = workspace.spark
    time_column = settings.forecast.time_column
    header = _validate_header(read_csv_header(spark, path), settings, zone)
    types = {ZONE: "string", time_column: "string", "is_imputed": "boolean"}
    raw_df = scan_csv(
        spark, path, ", ".join(f"{name} {types.get(name, 'double')}" for name in header)
    )

    zone_code = F.nullif(
        F.upper(F.trim(F.col(ZONE) if zone is None else F.lit(zone))), F.lit("")
    )
    reject_reason = F.expr(
        f"""case when {CORRUPT_LINE} is not null then 'unreadable' when _time is null then 'bad_time'
        when _zone is null then 'no_zone' end"""
    )
    value_cols = [
        name if name in types else finite_or_null(name).alias(name)
        for name in header
        if name not in (ZONE, time_column)
    ]
    validated_df = with_columns_evaluated_once(
        raw_df, _time=parse_any_time(F.trim(time_column)), _zone=zone_code
    ).select(
        F.col("_zone").alias(ZONE),
        F.col("_time").alias(time_column),
        *value_cols,
        F.when(reject_reason.isNotNull(), F.col("_file")).alias("_file"),
        F.when(
            reject_reason.isNotNull(),
            F.coalesce(CORRUPT_LINE, F.to_csv(F.struct(*header))),
        ).alias("_line"),
        F.coalesce(reject_reason, F.lit("ok")).alias("verdict"),
    )
    observation = Observation()
    observed_df = validated_df.observe(
        observation,
        F.expr("count(*) as n_lines"),
        F.expr("count_if(verdict <> 'ok') as n_bad"),
    )
    with workspace.output(OUTPUT).new_version(
        source=path, schema=validated_df.schema.jsonValue()
    ) as version:
        write_parquet(observed_df, version.path("lines"), ["verdict"])
        version.facts.update(observation.get)
        n_lines = version.facts["n_lines"]
        n_bad = version.facts["n_bad"]
        if n_bad:
            warn_about(
                read_quarantine(workspace, version),
                f"{n_bad} lines were set aside at {version.path('lines')}",
            )
        if n_bad == n_lines:
            raise EmptyDataError(f"{path} has no readable line")
        if n_bad > max_bad_share * n_lines:
            raise DataError(f"{n_bad} of the {n_lines} lines in {path} can't be read")
    return version


def read_series(workspace: Workspace, version: Version | None = None) -> DataFrame:
    """Read the valid rows of an import, defaulting to the latest version."""
    return (
        _read_lines(workspace, version)
        .filter("verdict = 'ok'")
        .drop("_file", "_line", "verdict")
    )


def read_quarantine(workspace: Workspace, version: Version | None = None) -> DataFrame:
    """Read the ``file``, ``line`` and ``reason`` of each line quarantined by an import."""
    quarantined_df = _read_lines(workspace, version).filter("verdict <> 'ok'")
    return quarantined_df.selectExpr(
        "_file as file", "_line as line", "verdict as reason"
    )


def _read_lines(workspace: Workspace, version: Version | None) -> DataFrame:
    version = version or workspace.output(OUTPUT).current()
    return workspace.spark.read.schema(
        StructType.fromJson(version.facts["schema"])
    ).parquet(version.path("lines"))


def _validate_header(
    header: list[str], settings: Settings, zone: str | None
) -> list[str]:
    if not all(
        name.isascii() and name.isidentifier() and name[0] != "_" and name != "verdict"
        for name in header
    ):
        raise DataError(
            f"the header needs plain column names other than verdict, got {', '.join(header)}"
        )
    missing = [
        name
        for name in (settings.forecast.time_column, settings.forecast.target)
        if name not in header
    ]
    if missing:
        raise DataError(
            f"the header lacks {' and '.join(missing)}; [forecast] in the settings names those columns"
        )
    if (ZONE in header) == (zone is not None):
        raise SettingsError(
            f"the zone must come either from a column {ZONE} or from the option, and from only one"
        )
    return header
