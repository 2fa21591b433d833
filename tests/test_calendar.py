from datetime import date

import pytest

from spotwatt.operators import calendar
from spotwatt.runtime import create_local_df
from spotwatt.settings import ZONE
from spotwatt.sources.holidays import polish_holiday_rules
from tests.support import make_table_df, make_zone_row, collect_tuples, utc


@pytest.fixture(scope="module")
def zones(spark):
    return make_table_df(
        spark,
        "market_zones",
        [make_zone_row("A"), make_zone_row("B", country="no rules")],
    )


@pytest.fixture(scope="module")
def rules(spark):
    fixed_dates = [
        (1, 1),
        (1, 1),
        (2, 29),
        (4, 1),
        (5, 1),
        (5, 3),
        (6, 31),
        (7, None),
        (None, None),
    ]
    rows = [
        {"country": "AA", "rule_month": month, "rule_day": day}
        for month, day in fixed_dates
    ]
    easter_monday = {
        "country": "AA",
        "rule_month": 9,
        "rule_day": 9,
        "easter_offset": 1,
    }
    return make_table_df(spark, "holiday_rules", [*rows, easter_monday])


def times(spark, *timestamps, zones=("A",)):
    return create_local_df(
        spark,
        f"{ZONE} string, ts timestamp",
        [(zone, ts) for zone in zones for ts in timestamps],
    )


def test_holiday_calendar_covers_data_years_plus_one_on_each_side(spark, zones, rules):
    holidays_df = calendar.build_holiday_calendar(
        times(spark, utc(2024, 1, 1), zones="ABZ"), zones, rules
    )
    fixed_dates = {
        date(year, *day)
        for year in (2023, 2024, 2025)
        for day in [(1, 1), (4, 1), (5, 1), (5, 3)]
    }
    variable_dates = {
        date(2024, 2, 29),
        date(2023, 4, 10),
        date(2024, 4, 1),
        date(2025, 4, 21),
    }
    assert collect_tuples(holidays_df) == [
        ("A", day) for day in sorted(fixed_dates | variable_dates)
    ]
    assert collect_tuples(calendar.find_countries_without_rules(zones, rules)) == [
        ("no rules",)
    ]


def test_calendar_columns_and_holiday_distances(spark, zones, rules):
    df = times(
        spark,
        utc(2024, 4, 28, 23, 30),
        utc(2024, 5, 1),
        utc(2024, 12, 30, 12),
        zones="AB",
    )
    calendar_df = calendar.add_calendar(
        df, calendar.compute_holiday_distances(df, zones, rules)
    )
    actual = collect_tuples(
        calendar_df, ZONE, "ts", *calendar.CALENDAR_COLUMNS, *calendar.PROXIMITY_COLUMNS
    )
    assert [row[2:] for row in actual] == [
        (23, 6, 4, 17, False, False, 3, 27),
        (0, 2, 5, 18, True, False, 0, 0),
        (12, 0, 12, 1, False, True, 2, 241),
        (23, 6, 4, 17, False, False, None, None),
        (0, 2, 5, 18, False, True, None, None),
        (12, 0, 12, 1, False, True, None, None),
    ]


def test_long_weekends_count_days_missing_from_input(spark, zones, rules):
    days_off = {
        (2023, 12, 30): 3,
        (2024, 3, 2): 2,
        (2024, 5, 1): 1,
        (2024, 5, 2): 0,
        (2024, 5, 5): 3,
        (2024, 8, 4): 2,
    }
    result_df = calendar.find_long_weekends(
        times(spark, *(utc(*day) for day in days_off)), zones, rules
    )
    assert collect_tuples(result_df) == [
        ("A", date(*day), length, length >= 3) for day, length in days_off.items()
    ]


def test_polish_holidays_2024(spark, zones):
    holidays_df = calendar.build_holiday_calendar(
        times(spark, utc(2024, 1, 1)), zones, polish_holiday_rules(spark, "AA")
    )
    days = " ".join(
        f"{day:%m-%d}" for _, day in collect_tuples(holidays_df) if day.year == 2024
    )
    assert (
        days
        == "01-01 01-06 03-31 04-01 05-01 05-03 05-19 05-30 08-15 11-01 11-11 12-25 12-26"
    )
