"""Tests for storing the cleaned series as a bucketed table and for the metrics observed during the write."""

import re
from pathlib import Path

import pytest

from spotwatt.functions.digests import content_digest
from spotwatt.jobs import ingest_market
from spotwatt.operators.feature_table import FeatureContext, build_features
from spotwatt.runtime import ROWS_PER_TASK
from spotwatt.settings import ZONE, FeatureSettings, IngestSettings, Settings
from tests.small_market import make_small_market
from tests.support import (
    assert_same_rows,
    make_feed_row,
    hour,
    create_input_tables,
    make_zone_row,
    physical_plan,
    make_hourly_series,
    collect_tuples,
)

PRICES_ONLY = Settings(ingest=IngestSettings(include_load=False, generation_sources=()))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Create the small market input tables with an extra zone S whose series is much shorter than the others."""
    market = make_small_market()
    market["market_zones"].append(make_zone_row("S"))
    market["price_feed"] += [
        make_feed_row(n, hour(n), "S", price_eur_mwh=float(n)) for n in range(30)
    ]
    return create_input_tables(spark, tmp_path_factory.mktemp("uneven"), **market)


def get_window_to_scan_subplan(plan):
    """Return the plan text between the bucketed scan and the nearest Window operator above it."""
    return re.split(r"\bWindow \[", plan[: plan.index("Bucketed: true")])[-1]


@pytest.mark.parametrize("rows_per_task", [200_000, 100])
def test_windows_read_bucketed_series_without_shuffle(
    spark, tables, workspace, session_setting, rows_per_task
):
    session_setting(ROWS_PER_TASK, str(rows_per_task))
    version = ingest_market.run(tables, workspace, PRICES_ONLY)
    series_table = ingest_market.series_table(version)
    short_zones = (
        series_table.read_all(spark).filter("part = 'short'").select(ZONE).distinct()
    )
    assert collect_tuples(short_zones) == [
        (zone,) for zone in ("S" if rows_per_task == 100 else "ABNS")
    ]
    buckets = [
        path.name.split("_")[-1]
        for path in Path(version.path("series/part=short")).glob("*.parquet")
    ]
    assert len(buckets) == len(set(buckets))

    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    weather = make_hourly_series(
        spark, "cloud_cover", north=[1.0] * 9
    ).withColumnRenamed(ZONE, "site")
    context = FeatureContext(tables["market_zones"], tables["holiday_rules"], weather)
    features = build_features(
        ingest_market.read_series(spark, version),
        context,
        FeatureSettings(),
        series_table.series,
    )
    plan = physical_plan(features)
    assert "Exchange" in plan and "Exchange" not in get_window_to_scan_subplan(plan)
    csv_features = build_features(
        ingest_market.read_series_csv(spark, version), context, FeatureSettings()
    )
    assert_same_rows(features.toArrow(), csv_features.toArrow())
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("spotwatt")
    ]


def test_counts_and_hash_are_observed_on_write_and_grid_is_built_once(
    spark, tables, workspace, written_plans
):
    version = ingest_market.run(tables, workspace, PRICES_ONLY)
    (grid_plan,) = [plan for plan in written_plans if "_origin" in plan]
    series = ingest_market.read_series(spark, version)
    expected = (
        series.agg(content_digest(series.columns)).first()[0],
        3 * 285 + 30,
        3 * 2,
    )
    assert "CollectMetrics" in grid_plan
    assert (
        tuple(
            version.facts[name]
            for name in ("content_hash", "row_count", "n_imputed_rows")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, (288, 0, 0, 283)),
        ({"drop_long_gaps": False}, (288, 288, 288, 283)),
        ({"resolution": "weekly"}, (1, 0, 0, 1)),
    ],
)
def test_manifest_includes_zone_without_complete_rows(
    spark, tables, workspace, options, expected
):
    settings = Settings(
        ingest=IngestSettings(zones=("N",), generation_sources=(), **options)
    )
    version = ingest_market.run(tables, workspace, settings)
    manifest = ingest_market.read_manifest(spark, version)
    assert collect_tuples(
        manifest, "n_grid_rows", "row_count", "n_unfilled_rows", "n_price"
    ) == [expected]
    assert (
        ingest_market.read_series(spark, version).count()
        == version.facts["row_count"]
        == expected[1]
    )
