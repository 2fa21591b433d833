"""Tests for batch job reruns, restarts and input validation."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from spotwatt.errors import EmptyDataError
from spotwatt.jobs import ingest_market
from spotwatt.jobs.refresh_features import LagTable
from spotwatt.operators import history
from spotwatt.operators.feeds import get_current_prices
from spotwatt.operators.series import Series
from spotwatt.plans import ingest, ingest_sql
from spotwatt.settings import PRICE, ZONE, IngestSettings, Settings
from tests.small_market import HOURS, make_small_market
from tests.support import (
    NAN,
    assert_same_rows,
    make_feed_row,
    connect_duckdb,
    make_table_df,
    hour,
    create_input_tables,
    collect_tuples,
)

WIND_ONLY = Settings(ingest=IngestSettings(generation_sources=("wind",)))


def test_ingest_rerun_replaces_series_and_hashes_only_content(
    spark, tables, workspace, tmp_path
):
    first_version = ingest_market.run(tables, workspace, WIND_ONLY)
    rows_by_table = {name: rows[::-1] for name, rows in make_small_market().items()}
    rows_by_table["price_feed"].append(
        make_feed_row(999, hour(5), "B", price_eur_mwh=0.0)
    )
    second_version = ingest_market.run(
        create_input_tables(spark, tmp_path, **rows_by_table), workspace, WIND_ONLY
    )
    assert workspace.output(ingest_market.OUTPUT).current() == second_version
    assert ingest_market.read_series(spark, second_version).count() == 2 * 285
    before, after = (
        dict(
            collect_tuples(ingest_market.read_manifest(spark, v), ZONE, "content_hash")
        )
        for v in (first_version, second_version)
    )
    assert (
        before["A"] == after["A"] and before["B"] != after["B"] and after["N"] is None
    )


def test_ingest_settings_control_zones_columns_and_resolution(spark, tables, workspace):
    ingest_settings = IngestSettings(
        zones=(" n ",),
        resolution="daily",
        include_load=False,
        generation_sources=(),
        flag_imputed=False,
    )
    series_df = ingest_market.read_series(
        spark, ingest_market.run(tables, workspace, Settings(ingest=ingest_settings))
    )
    assert series_df.columns == [ZONE, "ts", PRICE]
    assert collect_tuples(series_df, ZONE, "ts") == [
        ("N", hour(n)) for n in HOURS[::24]
    ]


def test_ingest_fails_on_empty_input_before_writing(tables, workspace):
    with pytest.raises(EmptyDataError):
        ingest_market.run(
            tables,
            workspace,
            Settings(ingest=IngestSettings(start_date=date(2030, 1, 1))),
        )
    assert not Path(workspace.root).exists()


def test_sample_data_manifest_matches_reference_sql(spark, sample_data):
    expected = (
        connect_duckdb(sample_data)
        .sql(ingest_sql.MANIFEST_WITHOUT_HASH)
        .to_arrow_table()
    )
    assert_same_rows(
        ingest.ingest_manifest(spark, sample_data).drop("content_hash").toArrow(),
        expected,
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(spark, workspace):
    old_rows = [
        make_feed_row(n, hour(n), zone, price_eur_mwh=float(n))
        for zone in "AB"
        for n in range(6)
    ]
    new_rows = [
        make_feed_row(10 + n, hour(offset), price_eur_mwh=price)
        for n, (offset, price) in enumerate([(0, 0.0), (2, NAN), (6, 6.0)])
    ]
    table = LagTable(workspace, [1])
    feed_df = make_table_df(spark, "price_feed", old_rows + new_rows)
    table.build(make_table_df(spark, "price_feed", old_rows))
    changes_df = table.refresh(feed_df, make_table_df(spark, "price_feed", new_rows))
    assert collect_tuples(changes_df) == [
        ("A", hour(2), "deleted", None, None),
        ("A", hour(3), "updated", 3, 1),
        ("A", hour(6), "inserted", 6, 5),
    ]
    rebuilt_rows = collect_tuples(
        history.lags(PRICE, [1]).add_to(get_current_prices(feed_df), Series((ZONE,)))
    )
    assert collect_tuples(table.read()) == rebuilt_rows
    table.apply(changes_df)
    assert collect_tuples(table.read()) == rebuilt_rows
