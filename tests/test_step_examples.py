"""Tests for building multi-step forecast examples."""

from spotwatt.models.multi_step import build_step_examples
from spotwatt.operators.series import Series
from spotwatt.runtime import ROWS_PER_TASK, create_local_df
from spotwatt.settings import PRICE, ZONE, Splits
from tests.support import assert_same_rows, hour, physical_plan, collect_tuples


def test_sorts_once_before_windows_and_aligns_labels_by_timestamp(
    spark, session_setting, monkeypatch
):
    # Each price equals its hour offset, so a label identifies its source row.
    offsets = [*range(172), 172.5, 174, 174.5, 175]
    prices = create_local_df(
        spark,
        f"{ZONE} string, ts timestamp, {PRICE} double",
        [("A", hour(n), n) for n in offsets],
    )
    monkeypatch.setattr("spotwatt.models.multi_step.materialise", lambda df, label: df)
    examples = build_step_examples(prices, Series((ZONE,)), 3, Splits())
    plan = physical_plan(examples)
    assert plan.count("Sort [") == 1 and "Window" not in plan.split("Sort [")[1]
    expected = [
        (t, step, t + step)
        for t in offsets[168:]
        for step in (1, 2, 3)
        if t + step in offsets
    ]
    assert collect_tuples(examples, "latest", "horizon_step", "actual") == expected
    session_setting(ROWS_PER_TASK, "50")
    blockwise_examples = build_step_examples(prices, Series((ZONE,)), 3, Splits())
    assert_same_rows(examples.toArrow(), blockwise_examples.toArrow())
