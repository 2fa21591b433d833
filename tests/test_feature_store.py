import re
from dataclasses import replace
from pathlib import Path

import pytest

from spotwatt.errors import DataError, EmptyDataError, StorageError
from spotwatt.operators.catalog import get_column_specs
from spotwatt.operators.feature_table import FeatureContext, build_features
from spotwatt.operators.selection import lag_leaky_features, in_split
from spotwatt.runtime import create_local_df
from spotwatt.settings import (
    PRICE,
    ZONE,
    FeatureSettings,
    FeatureSelection,
    Settings,
    Splits,
    StorageSettings,
)
from tests.support import (
    hour,
    physical_plan,
    scanned_files,
    make_hourly_series,
    collect_tuples,
)

LAGS_ONLY = Settings(features=FeatureSettings(blocks=("lag",)))


@pytest.fixture(scope="module")
def table(spark):
    return build_features(
        make_hourly_series(spark, A=[1.0, 2.0, 3.0]),
        FeatureContext(),
        LAGS_ONLY.features,
    )


@pytest.fixture
def version(workspace, table):
    return workspace.features(LAGS_ONLY).write(table)


def test_round_trip(workspace, table, version, caplog):
    loaded_df = workspace.features(
        replace(LAGS_ONLY, selection=FeatureSelection(columns=("lag_1h",)))
    ).open()
    assert "features_hourly" in version.root and not caplog.text
    assert (collect_tuples(loaded_df), get_column_specs(loaded_df)) == (
        collect_tuples(table),
        get_column_specs(table),
    )


def test_write_rejects_empty_table(workspace, table):
    with pytest.raises(EmptyDataError):
        workspace.features(LAGS_ONLY).write(table.filter("false"))
    assert workspace.features(LAGS_ONLY).versions.latest() is None


@pytest.mark.parametrize("part", ["schema.json", "manifest.json"])
def test_open_raises_on_missing_metadata_file(workspace, version, part):
    Path(version.path(part)).unlink()
    with pytest.raises(StorageError, match=f"lacks {part}"):
        workspace.features(LAGS_ONLY).open()


@pytest.mark.parametrize(
    "columns",
    [
        ["*", "1 as stray"],
        ["* except (lag_1h)"],
        ["* except (lag_1h)", "'x' as lag_1h"],
    ],
)
def test_open_raises_on_schema_mismatch(workspace, table, version, columns):
    table.selectExpr(*columns).write.mode("overwrite").parquet(version.path("rows"))
    with pytest.raises(DataError, match="stray|lag_1h"):
        workspace.features(LAGS_ONLY).open()


def test_changed_settings_and_corrupt_manifest_only_warn(workspace, version, caplog):
    assert (
        workspace.features(Settings()).open().count() == 3
        and "settings have changed" in caplog.text
    )
    # The manifest is corrupted on purpose.
    Path(version.path(".manifest.json.crc")).unlink(missing_ok=True)
    Path(version.path("manifest.json")).write_text("{")
    assert (
        workspace.features(LAGS_ONLY).open().count() == 3 and "corrupt" in caplog.text
    )


@pytest.fixture
def by_month(spark, workspace):
    """Return a feature store partitioned by month and the DataFrame written to it.

    Zone A has a row every ten days of 2024. Zone B has a gap from March to July, and zone C ends in January.
    """
    days_by_zone = {"A": range(0, 360, 10), "B": [70, 200], "C": [3]}
    rows = [
        (zone, hour(24 * day), float(day))
        for zone, days in days_by_zone.items()
        for day in days
    ]
    prices_df = create_local_df(
        spark, f"{ZONE} string, ts timestamp, {PRICE} double", rows
    )
    feature_settings = FeatureSettings(blocks=("rolling",), rolling_windows=(2,))
    store = workspace.features(
        Settings(
            features=feature_settings, storage=StorageSettings(partition_features=True)
        )
    )
    features_df = build_features(prices_df, FeatureContext(), feature_settings)
    store.write(features_df)
    return store, features_df


def test_open_split_prunes_month_partitions(by_month):
    store, features_df = by_month
    assert (collect_tuples(store.open()), get_column_specs(store.open())) == (
        collect_tuples(features_df),
        get_column_specs(features_df),
    )
    for split, months in (("train", []), ("val", range(1, 7)), ("test", range(6, 13))):
        split_df = store.open(split)
        assert collect_tuples(split_df) == collect_tuples(
            features_df.filter(in_split(split, Splits()))
        )
        assert {path.parent.name for path in scanned_files(split_df)} == {
            f"year_month=2024-{month:02}" for month in months
        }
    assert re.search(
        r"PartitionFilters: \[[^]]*year_month#\d+ >= 2024-06", physical_plan(split_df)
    )


def test_open_split_can_include_previous_row_per_zone(by_month):
    store, features_df = by_month
    extended_df = store.open("test", with_previous_rows=True)
    is_test = in_split("test", Splits())
    assert collect_tuples(
        lag_leaky_features(extended_df).filter(is_test)
    ) == collect_tuples(lag_leaky_features(features_df).filter(is_test))
    assert (
        min(path.parent.name for path in scanned_files(extended_df))
        == "year_month=2024-03"
    )
