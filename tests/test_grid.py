import random
from itertools import groupby

import pytest
from pyspark.errors import SparkRuntimeException

from spotwatt.errors import SettingsError
from spotwatt.operators import grid
from spotwatt.operators.series import Series
from spotwatt.runtime import ROWS_PER_TASK, create_local_df, materialise
from spotwatt.settings import ZONE
from tests.support import hour, collect_tuples, utc

ZONES = Series((ZONE,))


def make_series_df(spark, rows):
    return create_local_df(
        spark, f"{ZONE} string, ts timestamp, a double, b double", rows
    )


@pytest.fixture(scope="module")
def ragged():
    """Generate 60 series with missing rows, nulls and half-hour timestamps, including at the series boundaries."""
    rng = random.Random(3)

    def random_value():
        return None if rng.random() < 0.2 else float(rng.randint(-9, 99))

    offsets = [n / 2 for n in range(80)]
    return [
        (f"zone {zone:02}", hour(offset), random_value(), random_value())
        for zone in range(60)
        for offset in offsets[: rng.randint(1, 80)]
        if rng.random() < (0.85 if offset.is_integer() else 0.05)
    ]


def build_reference_grid(rows):
    """Yield each zone, its hourly grid as (timestamp, values) pairs, and its gaps as lists of grid indices."""
    for zone, group in groupby(rows, key=lambda row: row[0]):
        values_by_ts = {ts: values for _, ts, *values in group}
        first, last = min(values_by_ts), max(values_by_ts)
        timestamps = [
            hour(n, first)
            for n in range(int((last - first).total_seconds() // 3600) + 1)
        ]
        slots = [(ts, values_by_ts.get(ts, [None, None])) for ts in timestamps]
        runs = groupby(range(len(slots)), key=lambda n: None in slots[n][1])
        yield zone, slots, [list(run) for incomplete, run in runs if incomplete]


def fill_gaps_reference(rows, max_gap, method):
    for zone, slots, gaps in build_reference_grid(rows):
        fillable = {n for gap in gaps if len(gap) <= max_gap for n in gap}
        for n, (ts, raw_values) in enumerate(slots):
            values = list(raw_values)
            for col in (0, 1):
                known = [
                    (i, row[col])
                    for i, (_, row) in enumerate(slots)
                    if row[col] is not None
                ]
                earlier = [point for point in known if point[0] < n]
                later = [point for point in known if point[0] > n]
                if values[col] is None and n in fillable and earlier:
                    start, values[col] = earlier[-1]
                    if method == "interpolate" and later:
                        values[col] += (later[0][1] - values[col]) * (
                            (n - start) / (later[0][0] - start)
                        )
            yield zone, ts, *values, None in raw_values and None not in values


@pytest.mark.parametrize(
    ("max_gap", "method"), [(2, "ffill"), (3, "interpolate"), (0, "ffill")]
)
def test_fill_gaps_matches_brute_force(spark, ragged, either_way, max_gap, method):
    filled_df = grid.fill_gaps(
        make_series_df(spark, ragged), ZONES, ["a", "b"], max_gap=max_gap, method=method
    )
    assert collect_tuples(filled_df) == list(
        fill_gaps_reference(ragged, max_gap, method)
    )


def test_drop_unfilled_keeps_only_complete_rows(spark, ragged):
    complete_df = grid.fill_gaps(
        make_series_df(spark, ragged), ZONES, ["a", "b"], drop_unfilled=True
    )
    assert collect_tuples(complete_df) == [
        row for row in fill_gaps_reference(ragged, 2, "ffill") if None not in row
    ]


def test_find_gaps_matches_brute_force(spark, ragged, either_way):
    expected = [
        (zone, slots[gap[0]][0], slots[gap[-1]][0], len(gap))
        + tuple(sum(slots[n][1][col] is None for n in gap) for col in (0, 1))
        + (len(gap) <= 2,)
        for zone, slots, gaps in build_reference_grid(ragged)
        for gap in gaps
    ]
    assert (
        collect_tuples(
            grid.find_gaps(
                make_series_df(spark, ragged), ZONES, {"no_a": "a", "no_b": "b"}
            )
        )
        == expected
    )


def test_multi_year_gap_expands_to_full_grid(spark):
    filled_df = grid.fill_gaps(
        make_series_df(
            spark, [("A", hour(0), 1.0, 1.0), ("A", hour(30_000), 2.0, 2.0)]
        ),
        ZONES,
        ["a"],
    )
    assert collect_tuples(
        filled_df.selectExpr(
            "count(*) as n", "count(distinct ts) as m", "count(a) as k"
        )
    ) == [(30_001, 30_001, 2)]


def test_weekly_grid_samples_sundays_at_time_of_day_of_first_row(spark):
    values_by_day = {3: 1.0, 14: 2.0, 15: 9.0, 28: 3.0}
    rows = [
        ("A", utc(2024, 1, day, 5), value, None) for day, value in values_by_day.items()
    ] + [("B", hour(0), 1.0, None)]
    weekly_df = grid.fill_gaps(
        make_series_df(spark, rows), ZONES, ["a"], resolution="weekly"
    )
    assert collect_tuples(weekly_df) == [
        ("A", utc(2024, 1, 7, 5), None, False),
        ("A", utc(2024, 1, 14, 5), 2.0, False),
        ("A", utc(2024, 1, 21, 5), 2.0, True),
        ("A", utc(2024, 1, 28, 5), 3.0, False),
    ]


def test_gap_report_counts_three_missing_hours_but_not_two(spark):
    hours_by_zone = {"A": [0, 0, 3, 7, 7.5], "B": [0], "C": [0, 1, 1000.25]}
    df = make_series_df(
        spark,
        [
            (zone, hour(offset), None, None)
            for zone, hours in hours_by_zone.items()
            for offset in hours
        ],
    )
    assert collect_tuples(grid.gap_report(df, ZONES)) == [
        ("A", 4, 1, 4 * 3600),
        ("B", 1, 0, 0),
        ("C", 3, 1, 3_597_300),
    ]


def test_fill_gaps_rejects_unknown_method(spark):
    with pytest.raises(SettingsError, match="unknown fill method"):
        grid.fill_gaps(make_series_df(spark, []), ZONES, ["a"], method="spline")


def test_only_long_series_are_materialised(spark, session_setting, monkeypatch):
    session_setting(ROWS_PER_TASK, "30")
    materialised_zones = set()

    def materialise_spy(df, label):
        materialised_df = materialise(df, label)
        materialised_zones.update(
            collect_tuples(materialised_df.select(ZONE).distinct())
        )
        return materialised_df

    monkeypatch.setattr("spotwatt.operators.series.materialise", materialise_spy)
    rows = [
        (zone, hour(n), 1.0, 1.0)
        for zone, size in (("long", 90), ("short", 9))
        for n in range(size)
        if n != 4
    ]
    gaps_df = grid.find_gaps(make_series_df(spark, rows), ZONES, {"n_a": "a"})
    assert collect_tuples(gaps_df, ZONE, "run_start") == [
        ("long", hour(4)),
        ("short", hour(4)),
    ]
    assert materialised_zones == {("long",)}


def test_fill_gaps_raises_on_duplicate_timestamp(spark):
    with pytest.raises(SparkRuntimeException, match="two rows at"):
        grid.fill_gaps(
            make_series_df(spark, [("A", hour(0), 1.0, 1.0)] * 2),
            ZONES,
            ["a"],
            drop_unfilled=True,
        ).collect()
