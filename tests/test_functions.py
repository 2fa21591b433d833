import random
from datetime import date

from dateutil.easter import easter
from pyspark.sql import functions as F

from spotwatt.functions import times
from spotwatt.functions.calendar import easter_sunday, try_make_date
from spotwatt.functions.digests import content_digest
from spotwatt.functions.json_values import json_number, parse_strict_json
from spotwatt.functions.numbers import (
    finite_or_null,
    floor_div,
    parse_number,
    deterministic_sum,
)
from spotwatt.runtime import create_local_df
from tests.support import INF, NAN, column, utc


def evaluate_expression(spark, expression, data_type, values):
    df = create_local_df(spark, f"n int, x {data_type}", list(enumerate(values)))
    return column(df.select("n", expression.alias("result")), "result", "n")


def assert_maps(spark, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, "string", cases)))
        == cases
    )


def test_non_finite_values_become_null(spark):
    assert (
        evaluate_expression(
            spark, finite_or_null("x"), "double", [-1.5, 0.0, NAN, INF, -INF, None]
        )
        == [-1.5, 0.0] + [None] * 4
    )


def test_parse_number(spark):
    invalid_cases = dict.fromkeys(
        ["", "-", "n/a", "NaN", "Infinity", "1e999", "12f", "0x1p3", "1,5", None]
    )
    assert_maps(
        spark,
        parse_number("x"),
        {"12": 12.0, " -0.5 ": -0.5, ".5": 0.5, "1E2": 100.0, **invalid_cases},
    )


def test_floor_div_is_exact_and_rounds_down(spark):
    values = [-8, -7, -1, 0, 6, 7, 2**62 + 1]
    assert evaluate_expression(spark, floor_div("x", 7), "bigint", values) == [
        value // 7 for value in values
    ]


def test_deterministic_sum_is_order_independent(spark):
    values = [round(random.Random(seed).uniform(0, 900), 1) for seed in range(60)]
    rows = [
        (seed, value)
        for seed in range(20)
        for value in random.Random(seed).sample(values, len(values))
    ]
    sums_df = (
        create_local_df(spark, "n int, x double", rows)
        .groupBy("n")
        .agg(deterministic_sum("x").alias("total"))
    )
    assert set(column(sums_df, "total", "n")) == {sum(values)}


def test_date_and_hour_functions_use_utc(spark):
    timestamps = [utc(2024, 3, 10, 0, 30), utc(1969, 12, 31, 23, 59)]
    assert evaluate_expression(spark, times.utc_date("x"), "timestamp", timestamps) == [
        date(2024, 3, 10),
        date(1969, 12, 31),
    ]
    assert evaluate_expression(spark, times.utc_hour("x"), "timestamp", timestamps) == [
        0,
        23,
    ]
    assert evaluate_expression(
        spark, times.shift_timestamp("x", times.DAY), "timestamp", timestamps[:1]
    ) == [utc(2024, 3, 11, 0, 30)]


def test_parse_utc_minute(spark):
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29T00:00",
            "2024-01-01T24:00",
            "2024-1-1T00:00",
            "2024-01-01T00:00\n",
            "soon",
        ]
    )
    assert_maps(
        spark,
        times.parse_utc_minute("x"),
        {"2024-02-29T23:45": utc(2024, 2, 29, 23, 45), **invalid_cases},
    )


def test_parse_extract_time(spark):
    cases = {
        "2019-10-27 02:00:00": utc(2019, 10, 27, 2),
        "2019-10-27T02:00:00Z": utc(2019, 10, 27, 2),
        "2019-10-27 02:00:00+02:00": utc(2019, 10, 27, 0),
        "2019-10-27 02:00:00-01:30": utc(2019, 10, 27, 3, 30),
        **dict.fromkeys(
            [
                "2019-11-31 00:00:00",
                "2019-10-27 02:00",
                "2019-10-27",
                "2019-10-27 02:00:00 CET",
            ]
        ),
    }
    assert_maps(spark, times.parse_extract_time("x"), cases)


def test_parse_zoned_time_requires_utc_offset(spark):
    cases = {
        "2024-01-01T01:00:00+01:00": utc(2024, 1, 1),
        "2024-01-01T01:00+0100": utc(2024, 1, 1),
        "2024-01-01 01:00+01:00": utc(2024, 1, 1),
        "2024-01-01T00:00:00.25Z": utc(2024, 1, 1, 0, 0, 0, 250000),
        **dict.fromkeys(
            ["2024-01-01T00:00:00", "2024-13-01T00:00:00Z", "2024-01-01Z", "1704067200"]
        ),
    }
    assert_maps(spark, times.parse_zoned_time("x"), cases)


def test_easter_sunday_matches_dateutil(spark):
    years = range(1583, 4100)
    assert evaluate_expression(spark, easter_sunday("x"), "int", years) == [
        easter(year) for year in years
    ]


def test_try_make_date_returns_null_for_invalid_dates(spark):
    assert evaluate_expression(
        spark, try_make_date("x", "2", "29"), "int", [2024, 2100, None]
    ) == [date(2024, 2, 29), None, None]


def test_parse_strict_json(spark):
    # Synthetic documents, most of them intentionally malformed.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 1',
        '{"a": 01}',
        "",
        None,
    ]
    malformed += [
        '{"a": 1},"x":1',
        '{"a": 1}}]',
        '{"a": 1}] junk',
        '{"a": 1},"seal"]',
        '1,"document":{"a": 1}',
        "1,2",
    ]
    cases = {
        '{"a": 1}': True,
        ' {"a": 1, "a": 2}\n': True,
        **dict.fromkeys(malformed, False),
    }
    assert_maps(spark, parse_strict_json("x").isNotNull(), cases)


def test_json_numbers(spark):
    invalid_cases = dict.fromkeys(['"1"', "null", "[1]", "{}", "1e999"])
    assert_maps(
        spark,
        json_number(F.parse_json("x")),
        {"-2.5": -2.5, "true": None, **invalid_cases},
    )
    assert_maps(
        spark,
        json_number(F.parse_json("x"), booleans=True),
        {"true": 1.0, "false": 0.0, **invalid_cases},
    )


def test_digest_depends_only_on_content(spark):
    groups = {
        "original": [(1.0, None), (2.0, 3.0)],
        "reordered": [(2.0, 3.0), (1.0, None)],
        "null moved": [(None, 1.0), (2.0, 3.0)],
        "row twice more": [(1.0, None), (2.0, 3.0), (2.0, 3.0), (2.0, 3.0)],
        "values swapped": [(2.0, None), (1.0, 3.0)],
    }
    df = create_local_df(
        spark,
        "name string, a double, b double",
        [(name, *row) for name, rows in groups.items() for row in rows],
    )
    digests = dict(df.groupBy("name").agg(content_digest(["a", "b"])).collect())
    assert digests.pop("reordered") == digests["original"]
    assert len(set(digests.values())) == len(digests)
    assert df.agg(content_digest(["a"], "false")).first()[0] is None
