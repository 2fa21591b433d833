"""Check that order-dependent operations return the same rows whether or not a series is split into chunks."""

import random
import statistics
from itertools import accumulate

import pytest

from spotwatt.errors import SettingsError
from spotwatt.operators import history
from spotwatt.operators import series as series_module
from spotwatt.operators.series import NumberedSeries, Series, number_rows
from spotwatt.runtime import ROWS_PER_TASK, create_local_df
from spotwatt.settings import PRICE, ZONE
from tests.support import (
    column,
    hour,
    collect_dicts,
    make_hourly_series,
    collect_tuples,
)

ZONES = Series((ZONE,))


@pytest.fixture(scope="module")
def irregular():
    """Generate a long series with bursts and large gaps, a short series and a single-row series."""
    rng = random.Random(1)
    row_counts = {"long": 120, "short": 4, "single": 1}
    return {
        zone: [
            (hour(offset), rng.uniform(-50, 200))
            for offset in accumulate(rng.choices([0.01, 1, 1, 900], k=n))
        ]
        for zone, n in row_counts.items()
    }


def make_series_df(spark, series_by_zone):
    rows = [(zone, *row) for zone, series in series_by_zone.items() for row in series]
    return create_local_df(
        spark,
        f"{ZONE} string, ts timestamp, {PRICE} double",
        random.Random(2).sample(rows, len(rows)),
    )


def test_only_series_above_row_threshold_are_marked_long(
    spark, irregular, session_setting
):
    df = make_series_df(spark, irregular)
    assert ZONES.measured(df).long_series == ()
    session_setting(ROWS_PER_TASK, "50")
    assert len(ZONES.measured(df).long_series) == 1


def test_running_aggregates_and_totals(spark, irregular, either_way):
    result_df = ZONES.aggregate(
        make_series_df(spark, irregular),
        running={"n": ("sum", "1"), "peak": ("max", PRICE)},
        totals={"size": ("sum", "1"), "lowest": ("min", PRICE)},
    )
    expected = [
        (
            zone,
            ts,
            n + 1,
            max(price for _, price in rows[: n + 1]),
            len(rows),
            min(price for _, price in rows),
        )
        for zone, rows in sorted(irregular.items())
        for n, (ts, _) in enumerate(rows)
    ]
    assert (
        collect_tuples(result_df, ZONE, "ts", "n", "peak", "size", "lowest") == expected
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_history_matches_brute_force(spark, irregular, either_way, include_current):
    features = (
        history.lags(PRICE, [1, 30])
        | history.rolling(PRICE, [3, 55], include_current)
        | history.derivatives(PRICE, [2], [4], include_current)
    )
    actual = collect_dicts(
        features.add_to(make_series_df(spark, irregular), ZONES), ZONE, "ts"
    )

    def get_window(prices, n, width):
        end = max(n + include_current, 0)
        return prices[max(end - width, 0) : end]

    expected = []
    for _, rows in sorted(irregular.items()):
        prices = [price for _, price in rows]
        for n in range(len(prices)):
            row = {
                f"lag_{lag}h": prices[n - lag] if n >= lag else None for lag in (1, 30)
            }
            for width in (3, 55):
                window = get_window(prices, n, width)
                row[f"rolling_mean_{width}h"] = (
                    statistics.fmean(window) if window else None
                )
                row[f"rolling_std_{width}h"] = (
                    statistics.stdev(window) if len(window) > 1 else None
                )
            current = get_window(prices, n, 4)
            lagged = get_window(prices, n - 2, 4)
            row[f"{PRICE}_diff_2_w4"] = (
                statistics.fmean(current) - statistics.fmean(lagged) if lagged else None
            )
            expected.append(pytest.approx(row))
    assert [
        {name: row[name] for name in features.outputs} for row in actual
    ] == expected


def test_all_series_are_chunked_when_too_many_are_long(
    spark, session_setting, monkeypatch
):
    monkeypatch.setattr(series_module, "LONG_SERIES_LISTED", 1)
    session_setting(ROWS_PER_TASK, "2")
    prices_df = make_hourly_series(
        spark, **dict.fromkeys("ABCD", [1.0, 2.0, 3.0, 4.0, 5.0])
    )
    lagged_df = history.lags(PRICE, [3]).add_to(prices_df, ZONES)
    assert [row["lag_3h"] for row in collect_dicts(lagged_df, ZONE, "ts")] == [
        None,
        None,
        None,
        1.0,
        2.0,
    ] * 4


def test_series_works_without_partition_keys(spark, either_way):
    prices_df = make_hourly_series(spark, A=[float(n) for n in range(40)]).drop(ZONE)
    assert column(history.lags(PRICE, [9]).add_to(prices_df, Series(())), "lag_9h") == [
        None
    ] * 9 + list(range(31))
    aggregated_df = Series(()).aggregate(
        prices_df, running={"n": ("sum", "1")}, totals={"last": ("max", "ts")}
    )
    assert collect_tuples(aggregated_df, "ts", "n", "last") == [
        (hour(n), n + 1, hour(39)) for n in range(40)
    ]


def test_numbered_rows_form_one_series_across_blocks(spark, irregular):
    numbered_df = number_rows(make_series_df(spark, irregular), [ZONE, "ts"])
    lagged_df = history.lags(PRICE, [10]).add_to(
        numbered_df, NumberedSeries((), "position", block_size=4)
    )
    prices = [price for _, rows in sorted(irregular.items()) for _, price in rows]
    assert collect_tuples(lagged_df, "position", PRICE, "lag_10h") == list(
        zip(range(len(prices)), prices, [None] * 10 + prices)
    )


def test_rolling_std_returns_to_zero_after_outlier_leaves_window(spark):
    rolling_df = history.rolling(PRICE, [48]).add_to(
        make_hourly_series(spark, A=[1e12] + [33.3] * 60), ZONES
    )
    assert column(rolling_df, "rolling_std_48h")[48:] == pytest.approx(
        [0] * 13, abs=1e-12
    )


def test_second_order_derivative_is_a_lag_two_difference(spark):
    diffs_df = history.derivatives(PRICE, [2], [1]).add_to(
        make_hourly_series(spark, A=[1.0, 2.0, 4.0, 8.0, 16.0]), ZONES
    )
    assert column(diffs_df, f"{PRICE}_diff_2_w1") == [None, None, 3, 6, 12]


def test_rejects_zero_lag():
    with pytest.raises(SettingsError, match="at least 1"):
        history.lags(PRICE, [0])


def test_offsets_match_exact_timestamps_only(spark):
    hours = [*range(0, 3000, 5), 2.5, 7.5, 1000.25]
    prices_df = make_series_df(
        spark, {"A": [(hour(n), float(n)) for n in hours], "B": [(hour(5), -1.0)]}
    )
    result_df = history.add_values_at_offsets(
        prices_df, [ZONE], PRICE, {"before": -170, "after": 5}
    ).filter(f"{ZONE} = 'A'")
    expected = [
        (n, n - 170 if n - 170 in hours else None, n + 5 if n + 5 in hours else None)
        for n in sorted(hours)
    ]
    assert collect_tuples(result_df, PRICE, "before", "after") == expected
