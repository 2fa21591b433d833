"""Tests for market ingest shuffles, intermediate writes and detection of zones too large for one task."""

import pytest

from spotwatt.errors import EmptyDataError
from spotwatt.jobs import ingest_market
from spotwatt.runtime import ROWS_PER_TASK
from spotwatt.settings import IngestSettings, Settings
from tests.support import (
    make_feed_row,
    hour,
    create_input_tables,
    make_zone_row,
    physical_plan,
    make_generation_row,
    collect_tuples,
)


def test_short_series_are_aligned_to_grid_without_intermediate_write(
    tables, workspace, written_plans
):
    ingest_market.run(tables, workspace, Settings())
    (alignment_plan,) = [
        plan for plan in written_plans if "max_by(price_eur_mwh" in plan
    ]
    assert "_origin" in alignment_plan


def test_rejects_feeds_only_when_no_row_has_a_known_zone(spark, workspace, tmp_path):
    unknown_zone_inputs = {
        "market_zones": [make_zone_row()],
        "price_feed": [make_feed_row(1, hour(0), "X", price_eur_mwh=1.0)],
    }
    with pytest.raises(EmptyDataError):
        ingest_market.run(
            create_input_tables(spark, tmp_path / "none", **unknown_zone_inputs),
            workspace,
            Settings(),
        )
    tables = create_input_tables(
        spark,
        tmp_path / "some",
        **unknown_zone_inputs,
        generation_feed=[make_generation_row(hour(0), "Wind", 1.0)]
    )
    assert ingest_market.run(tables, workspace, Settings()).facts["row_count"] == 0


def make_market_feeds(spark, folder, generation_rows):
    tables = create_input_tables(
        spark, folder, market_zones=[make_zone_row()], generation_feed=generation_rows
    )
    return ingest_market.MarketFeeds(tables, IngestSettings())


def test_generation_sum_adds_shuffle_only_when_zone_has_too_many_units(
    spark, tmp_path, session_setting
):
    session_setting(ROWS_PER_TASK, "5")
    single_unit_df, many_units_df = (
        make_market_feeds(
            spark,
            tmp_path / str(step),
            [make_generation_row(hour(0), "Wind", 1.0, n * step) for n in range(200)],
        ).aligned()
        for step in (0, 1)
    )
    single_unit_shuffles, many_units_shuffles = (
        physical_plan(df).count("Exchange hashpartitioning")
        for df in (single_unit_df, many_units_df)
    )
    assert single_unit_shuffles == many_units_shuffles - 1
    assert (
        collect_tuples(single_unit_df, "wind_mw"),
        collect_tuples(many_units_df, "wind_mw"),
    ) == ([(1.0,)], [(200.0,)])


@pytest.mark.parametrize(
    ("hours", "is_long"),
    [
        ([0, 1] * 30, False),
        ([0.25, 900] * 30, False),
        (range(60), True),
        ([n / 60 for n in range(60)], True),
    ],
)
def test_long_series_are_detected_by_distinct_timestamp_count(
    spark, tmp_path, session_setting, written_plans, hours, is_long
):
    session_setting(ROWS_PER_TASK, "20")
    feeds = make_market_feeds(
        spark,
        tmp_path,
        [make_generation_row(hour(offset), "Wind", 1.0) for offset in hours],
    )
    assert bool(feeds.series.long_series) == is_long
    assert not [plan for plan in written_plans if "approx_count_distinct" in plan]


def test_price_deduplication_adds_shuffle_only_when_zone_has_too_many_records(
    spark, tmp_path, session_setting
):
    def make_aligned_df(n_records):
        revisions = [
            make_feed_row(n, hour(0), price_eur_mwh=float(n)) for n in range(n_records)
        ]
        tables = create_input_tables(
            spark,
            tmp_path / str(n_records),
            market_zones=[make_zone_row()],
            price_feed=revisions,
        )
        return ingest_market.MarketFeeds(tables, IngestSettings()).aligned()

    session_setting(ROWS_PER_TASK, "5")
    small_df = make_aligned_df(3)
    large_df = make_aligned_df(200)
    small_zone_shuffles, large_zone_shuffles = (
        physical_plan(df).count("Exchange hashpartitioning")
        for df in (small_df, large_df)
    )
    assert small_zone_shuffles == large_zone_shuffles - 1
    assert (
        collect_tuples(small_df, "price_eur_mwh"),
        collect_tuples(large_df, "price_eur_mwh"),
    ) == ([(2.0,)], [(199.0,)])
