"""Tests for CSV extracts, weather responses and cache manifests. All inputs are synthetic, most deliberately invalid."""

import json
from datetime import date

import pytest

from spotwatt.errors import DataError, StorageError
from spotwatt.operators import coverage, currency
from spotwatt.runtime import create_local_df
from spotwatt.settings import WEATHER_VARIABLES, ZONE
from spotwatt.sources import price_extracts, weather_payloads
from spotwatt.sources.cache_manifest import parse_manifest_entries
from spotwatt.sources.csv_files import read_csv, write_csv
from spotwatt.sources.tables import Tables
from tests.support import (
    NAN,
    make_table_df,
    hour,
    make_zone_row,
    make_weather_payload,
    make_hourly_series,
    collect_tuples,
    utc,
)

HEADER = "timestamp,price,currency"


@pytest.fixture(scope="module")
def extracts(spark):
    dirty_lines = [
        "2019-10-27 02:00:00+02:00,10.5,pln",
        "",
        " 2019-10-27T02:00:00+01:00 , n/a ,",
        "2019-10-27 00:00:00,11,PLN",
        '"2019-10-27 03:00:00",1,PLN',
        "2019-10-27 04:00:00,1,PLN,revised",
        "2019-10-27 05:00:00,1",
    ]
    files = [
        (" a ", "\r\n".join([HEADER, *dirty_lines])),
        ("A", HEADER + "\n"),
        ("A", "date;value\n2019-10-27 00:00:00,1,PLN"),
        ("A", None),
        ("nowhere", f"{HEADER}\n2019-10-27 00:00:00,1,EUR"),
    ]
    rows = [
        {"file_id": n, "zone_label": label, "csv_text": text}
        for n, (label, text) in enumerate(files, 1)
    ]
    return make_table_df(spark, "price_files", rows)


def test_scan_returns_valid_lines_and_quarantines_invalid_ones(
    spark, extracts, tmp_path
):
    zones = make_table_df(spark, "market_zones", [make_zone_row()])
    scan = price_extracts.land_and_scan(extracts, zones, str(tmp_path / "landed"))
    assert collect_tuples(scan.prices) == [
        (1, "A", 2, utc(2019, 10, 27, 0), 10.5, "PLN"),
        (1, "A", 4, utc(2019, 10, 27, 1), None, None),
        (1, "A", 5, utc(2019, 10, 27, 0), 11.0, "PLN"),
    ]
    assert collect_tuples(
        price_extracts.extract_prices(extracts, zones)
    ) == collect_tuples(scan.prices)
    assert collect_tuples(scan.quarantine, "file_id", "line_number", "reason") == [
        (1, 6, "bad_time"),
        (1, 7, "field_count"),
        (1, 8, "field_count"),
        (3, None, "wrong_header"),
        (4, None, "no_text"),
        (5, None, "unknown_zone"),
    ]


def test_extracts_are_validated_against_series_rules(extracts):
    assert collect_tuples(price_extracts.validate_extracts(extracts)) == [
        (1, True, 6, 3, 1, 1, 1, False),
        (2, True, 0, 0, 0, 0, 0, True),
        (3, False, 0, 0, 0, 0, 0, False),
        (4, False, 0, 0, 0, 0, 0, False),
        (5, True, 1, 0, 0, 0, 0, True),
    ]
    with pytest.raises(
        DataError,
        match="file_id=1, broken=invalid null_price duplicate_ts out_of_order",
    ):
        price_extracts.validate_extracts(extracts, strict=True)


def test_conversion_uses_latest_valid_rate_as_of_price_date(spark):
    rates = [
        ("PLN", date(2019, 1, day), rate)
        for day, rate in [(2, 4.0), (2, 4.0), (4, 0.0), (5, NAN), (7, 5.0)]
    ]
    prices = [(utc(2019, 1, day, 23), 20.0, "PLN") for day in (1, 2, 6, 30)]
    prices += [
        (utc(2019, 2, day), 20.0, code)
        for day, code in enumerate(["EUR", "CZK", None], 1)
    ]
    converted = currency.convert_to_eur(
        create_local_df(spark, "ts timestamp, price double, currency string", prices),
        create_local_df(
            spark, "currency string, rate_date date, units_per_eur double", rates
        ),
    )
    assert [
        row[1:] for row in collect_tuples(converted, "ts", "rate_date", "price_eur_mwh")
    ] == [
        (None, None),
        (date(2019, 1, 2), 5.0),
        (date(2019, 1, 2), 5.0),
        (date(2019, 1, 7), 4.0),
        (None, 20.0),
        (None, None),
        (None, None),
    ]


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    names = [" padded ", 'quo"ted, too', "two\nlines", "Süd", "back\\slash", "#1", ""]
    rows = [
        (name, utc(2024, 3, 10, 2, 30, 0, n), [0.1 + 0.2, None, -1e-300][n % 3])
        for n, name in enumerate(names)
    ]
    df = create_local_df(spark, "zone string, ts timestamp, value double", rows)
    write_csv(df, str(tmp_path / "csv"))
    assert collect_tuples(read_csv(spark, str(tmp_path / "csv"), df.schema)) == sorted(
        rows
    )


def test_csv_timestamps_without_offset_are_read_as_utc(spark, tmp_path):
    (tmp_path / "times.csv").write_text(
        "ts\n2024-01-01 00:00:00\n2024-01-01T02:00:00+01:00\n"
    )
    assert collect_tuples(
        read_csv(spark, str(tmp_path / "times.csv"), "ts timestamp")
    ) == [(hour(0),), (hour(1),)]


def test_audit_reports_first_rejection_reason_per_payload(spark):
    valid = make_weather_payload(
        1, [1, 0], temperature_2m=["2.5", True, 7], cloud_cover=[None]
    )
    rows = [
        valid,
        valid,
        make_weather_payload(2, []),
        {**make_weather_payload(3, [0]), "data_source": "synthetic", "body": None},
        *(
            {**make_weather_payload(4 + n, [0]), "body": body}
            for n, body in enumerate([None, valid["body"][:-1], "[1]", "<html>"])
        ),
        {**make_weather_payload(8, [0]), "body": '{"hourly": 3}'},
        make_weather_payload(9, [0], precipitation="none"),
        make_weather_payload(10, [0, 0], time=["2024-02-30T00:00", None]),
        make_weather_payload(11, [0, 1, 0]),
    ]
    audit = collect_tuples(
        weather_payloads.audit_payloads(
            weather_payloads.parse_payloads(
                make_table_df(spark, "weather_payloads", rows)
            )
        )
    )
    assert audit[:2] == [
        (1, "north", "ok", 2, hour(0), hour(1), 3),
        (2, "north", "ok", 0, None, None, 0),
    ]
    rejection_reasons = [
        "synthetic",
        *["malformed"] * 4,
        *["missing_data"] * 2,
        "bad_time",
        "duplicate_time",
    ]
    assert [row[2:] for row in audit[2:]] == [
        (status, None, None, None, None) for status in rejection_reasons
    ]


def test_latest_valid_payload_overwrites_entire_row(spark):
    rows = [
        make_weather_payload(1, [0, 1]),
        make_weather_payload(2, [1, 2], temperature_2m=["n/a"]),
        make_weather_payload(3, [0, 0]),
    ]
    weather = weather_payloads.extract_hourly_weather(
        weather_payloads.parse_payloads(make_table_df(spark, "weather_payloads", rows))
    )
    assert collect_tuples(weather, "ts", "temperature_2m", "cloud_cover") == [
        (hour(0), 1.0, 1.0),
        (hour(1), None, 2.0),
        (hour(2), None, 2.0),
    ]


@pytest.fixture(scope="module")
def verdicts(spark):
    valid_entry = {
        "date_range": ["2024-01-01T01:00:00+01:00", "2024-01-01T02:00:00Z"],
        "variables": WEATHER_VARIABLES,
    }
    entries = {
        "co.vered": {**valid_entry, "row_count": 3},
        "naive": {
            **valid_entry,
            "date_range": ["2024-01-01T00:00:00", "2024-01-02T00:00:00"],
            "row_count": "3",
        },
        "no list": {**valid_entry, "variables": "all", "row_count": 2.5},
        "no object": 7,
        "made up": {**valid_entry, "source": "synthetic"},
        "short": {
            **valid_entry,
            "date_range": ["2024-01-01T00:00:00Z", "2024-01-01T02:00:00+01:00"],
        },
        "thin": {**valid_entry, "variables": WEATHER_VARIABLES[1:]},
    }
    zones = [
        make_zone_row(
            "A",
            sites=[*entries, "unrecorded", "thin", None],
            cache_manifest=json.dumps(entries),
        ),
        make_zone_row("B", sites=["co.vered"], cache_manifest=json.dumps(entries)[:-1]),
        make_zone_row("no prices", sites=["thin"]),
    ]
    zones = make_table_df(spark, "market_zones", zones)
    requests = coverage.build_weather_requests(
        make_hourly_series(spark, A=[None] * 3, B=[1.0]), zones
    )
    return coverage.check_request_coverage(
        requests, parse_manifest_entries(zones), [ZONE, "site"], WEATHER_VARIABLES
    )


def test_request_coverage_is_checked_against_manifest_entry(verdicts):
    assert collect_tuples(verdicts, ZONE, "site", "reason", "row_count") == [
        ("A", "co.vered", None, 3),
        ("A", "made up", "synthetic", None),
        ("A", "naive", "malformed", None),
        ("A", "no list", "malformed", None),
        ("A", "no object", "malformed", None),
        ("A", "short", "range", None),
        ("A", "thin", "variables", None),
        ("A", "unrecorded", "absent", None),
        ("B", "co.vered", "absent", None),
    ]


def test_reads_weather_only_for_covered_requests(spark, verdicts, caplog):
    rows = [(site, hour(n)) for site in ("co.vered", "short") for n in range(-1, 4)]
    weather = create_local_df(spark, "site string, ts timestamp", rows)
    assert collect_tuples(coverage.read_covered_weather(verdicts, weather)) == [
        ("A", "co.vered", hour(n)) for n in range(3)
    ]
    assert "site=short, reason=range" in caplog.text
    with pytest.raises(DataError, match="doesn't cover"):
        coverage.read_covered_weather(verdicts, weather, strict=True)


def test_tables_are_validated_against_declared_schema(spark, tmp_path):
    spark.sql("select 'PLN' as currency, '4.2' as units_per_eur").write.parquet(
        str(tmp_path / "fx_rates.parquet")
    )
    with pytest.raises(
        DataError,
        match="rate_date should be date but is absent; units_per_eur should be double",
    ):
        Tables(spark, str(tmp_path)).validate("fx_rates")
    with pytest.raises(StorageError, match="no table"):
        Tables(spark, str(tmp_path)).validate("price_feed")


def test_consecutive_hours_for_a_site_share_a_partition(spark, session_setting):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parsed = weather_payloads.parse_payloads(
        make_table_df(spark, "weather_payloads", [make_weather_payload(1, range(48))])
    )
    partition_ids = weather_payloads.extract_hourly_weather(parsed).selectExpr(
        "spark_partition_id() as task"
    )
    assert collect_tuples(partition_ids.groupBy("task").count(), "count") == [(48,)]
