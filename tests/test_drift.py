"""Tests that drift metrics match whether a series fits in one task or is split across tasks."""

import numpy as np

from spotwatt.operators.drift import compute_population_stability
from spotwatt.operators.series import Series
from spotwatt.runtime import ROWS_PER_TASK
from spotwatt.settings import ZONE
from tests.support import INF, NAN, assert_same_rows, physical_plan, make_hourly_series


def test_short_series_are_shuffled_once_and_binned_like_long_series(
    spark, session_setting
):
    rng = np.random.default_rng(3)
    edge_values = [None, NAN, INF, -0.0, 0.0]
    snapshot_df, current_df = (
        make_hourly_series(
            spark,
            "x",
            A=[*rng.normal(shift, 3, 40).round().tolist(), *edge_values],
            B=edge_values[shift:],
            **extra_series
        ).selectExpr("*", "-x as y")
        for shift, extra_series in ((0, {"C": [1.0], "D": [None]}), (2, {"D": [1.0]}))
    )
    unsplit_df = compute_population_stability(
        snapshot_df, current_df, Series((ZONE,)), ["x", "y"]
    )
    assert physical_plan(unsplit_df).count("Exchange") == 1 and unsplit_df.count() == 4
    session_setting(ROWS_PER_TASK, "3")
    assert_same_rows(
        unsplit_df.toArrow(),
        compute_population_stability(
            snapshot_df, current_df, Series((ZONE,)), ["x", "y"]
        ).toArrow(),
    )
