"""Parsing and validation of historical price CSV extracts, delivered as one string per file."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.numbers import parse_number
from spotwatt.functions.times import parse_extract_time
from spotwatt.operators.frames import with_columns_evaluated_once, union_by_name
from spotwatt.operators.guards import refuse_any
from spotwatt.settings import ZONE

HEADER = "timestamp,price,currency"
VIOLATION_COUNT_COLUMNS = (
    "n_invalid",
    "n_null_price",
    "n_duplicate_ts",
    "n_out_of_order",
)

_N_FIELDS = len(HEADER.split(","))
# Extracts never quote fields, so disable quoting by using a Unicode noncharacter as the quote character.
_NO_QUOTE = "\uffff"
_LANDED_SCHEMA = "file_id bigint, line_number int, n_fields int, timestamp string, price string, currency string"


@dataclass(frozen=True)
class ScanResult:
    """Valid price records from a set of extracts, and quarantined lines and files with their rejection reasons."""

    prices: DataFrame
    quarantine: DataFrame


def _with_lines(files_df: DataFrame) -> DataFrame:
    """Add ``header_ok`` and the data ``lines``, which are empty if the header is invalid."""
    header_ok = F.coalesce(
        F.col("csv_text").rlike(rf"^{HEADER}\r?(\n|\z)"), F.lit(False)
    )
    lines = F.split("csv_text", r"\r?\n|\r\z")
    data_lines = F.when(
        header_ok, F.filter(lines, lambda _, index: index > 0)
    ).otherwise(F.array())
    return files_df.withColumns({"header_ok": header_ok, "lines": data_lines})


def _with_zone(files_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add the zone from the normalised label, and ``known_zone``: true if it is in ``zones_df``, otherwise null."""
    normalised_df = files_df.withColumn(ZONE, F.upper(F.trim("zone_label")))
    return normalised_df.join(
        zones_df.select(ZONE, F.lit(True).alias("known_zone")), ZONE, "left"
    )


def _explode_lines(files_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    lines_df = _with_lines(files_df).selectExpr(
        *passthrough_columns, "posexplode(lines) as (position, line)"
    )
    return lines_df.filter("line <> ''").selectExpr(
        *passthrough_columns, "position + 2 as line_number", "line"
    )


def _values(
    n_fields: Column, timestamp: Column, price: Column, currency: Column
) -> Column:
    """Parse a line's fields into a struct. ``ts`` is null if and only if the line is invalid."""
    return F.struct(
        F.when(n_fields == _N_FIELDS, parse_extract_time(F.trim(timestamp))).alias(
            "ts"
        ),
        parse_number(price).alias("price"),
        F.nullif(F.upper(F.trim(currency)), F.lit("")).alias("currency"),
    )


def _split_values(fields: Column) -> Column:
    return _values(
        F.size(fields), *(F.get(fields, index) for index in range(_N_FIELDS))
    )


def extract_prices(files_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return one row per valid line of each file with a valid header and a known zone, without staging to disk."""
    lines_df = _explode_lines(
        _with_zone(files_df, zones_df).filter("known_zone"), "file_id", ZONE
    )
    parsed_df = with_columns_evaluated_once(
        lines_df.withColumn("fields", F.split("line", ",")),
        values=_split_values(F.col("fields")),
    )
    return parsed_df.select("file_id", ZONE, "line_number", "values.*").filter(
        "ts is not null"
    )


def land_and_scan(
    files_df: DataFrame, zones_df: DataFrame, landing_path: str
) -> ScanResult:
    """Write the extracts as CSV to a new landing directory and read them back with an explicit schema.

    Each task writes a single file for all of its extracts, since millions of small files would overload
    the file system. Each line is prefixed with its file ID, line number and field count.
    """
    prefixed_line = F.concat_ws(
        ",", "file_id", "line_number", F.size(F.split("line", ",")), "line"
    )
    _explode_lines(files_df, "file_id").select(prefixed_line).write.text(landing_path)

    reader = files_df.sparkSession.read.schema(_LANDED_SCHEMA).options(
        quote=_NO_QUOTE, lineSep="\n"
    )
    fields = [F.col(name) for name in ("n_fields", *HEADER.split(","))]
    checked_files_df = _with_lines(_with_zone(files_df, zones_df))
    known_zone_df = checked_files_df.filter("known_zone").select("file_id", ZONE)
    lines_df = with_columns_evaluated_once(
        reader.csv(landing_path).join(known_zone_df, "file_id"), values=_values(*fields)
    )

    invalid_lines_df = lines_df.filter("values.ts is null").selectExpr(
        "file_id",
        f"if(n_fields = {_N_FIELDS}, 'bad_time', 'field_count') as reason",
        "line_number",
        *HEADER.split(","),
    )
    rejected_files_df = checked_files_df.selectExpr(
        "file_id",
        """case when csv_text is null then 'no_text' when not header_ok then 'wrong_header'
                when known_zone is null then 'unknown_zone' end as reason""",
    ).filter("reason is not null")
    return ScanResult(
        prices=lines_df.select("file_id", ZONE, "line_number", "values.*").filter(
            "ts is not null"
        ),
        quarantine=union_by_name([invalid_lines_df, rejected_files_df]),
    )


def validate_extracts(files_df: DataFrame, strict: bool = False) -> DataFrame:
    """Check each file for a valid header, no missing values, and unique, increasing timestamps.

    Each file is a single row, so validation needs no shuffle. If ``strict`` is set and any file fails,
    raise an error listing the violated rules.
    """
    data_lines = F.expr(
        "transform(filter(lines, line -> line <> ''), line -> split(line, ','))"
    )
    parsed_df = with_columns_evaluated_once(
        _with_lines(files_df), parsed=F.transform(data_lines, _split_values)
    )
    with_times_df = with_columns_evaluated_once(
        parsed_df, times=F.expr("filter(parsed.ts, ts -> ts is not null)")
    )
    report_df = with_times_df.selectExpr(
        "file_id",
        "header_ok",
        "bigint(size(parsed)) as n_lines",
        "bigint(size(parsed) - size(times)) as n_invalid",
        "bigint(size(filter(parsed, line -> line.ts is not null and line.price is null))) as n_null_price",
        "bigint(size(times) - size(array_distinct(times))) as n_duplicate_ts",
        "bigint(size(filter(times, (ts, i) -> ts < get(times, i - 1)))) as n_out_of_order",
    ).withColumn(
        "passed", F.expr(f"header_ok and {' + '.join(VIOLATION_COUNT_COLUMNS)} = 0")
    )
    if strict:
        rule_exprs = [
            "if(header_ok, null, 'header')",
            *(
                f"if({name} > 0, '{name[2:]}', null)"
                for name in VIOLATION_COUNT_COLUMNS
            ),
        ]
        failed_df = report_df.filter("not passed").selectExpr(
            "file_id", f"concat_ws(' ', {', '.join(rule_exprs)}) as broken"
        )
        refuse_any(failed_df, "extracts break the series rules")
    return report_df
