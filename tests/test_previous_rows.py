"""Tests for reading a split with its lookback rows from a feature table that is not partitioned by month."""

import pytest

from spotwatt.operators.feature_table import FeatureContext, build_features
from spotwatt.operators.selection import lag_leaky_features, in_split
from spotwatt.runtime import create_local_df
from spotwatt.settings import PRICE, ZONE, FeatureSettings, Settings
from tests.support import hour, collect_tuples

SETTINGS = Settings(features=FeatureSettings(blocks=("rolling",), rolling_windows=(2,)))
# Zone B has no validation rows, C appears only in the training split and D only in the test split.
HOURS = {
    "A": [-300, -200, -100, 0, 1, 6_000, 6_001],
    "B": [-400, -150, 6_000],
    "C": [-500],
    "D": [6_002],
}


@pytest.mark.parametrize(
    ("split", "read"),
    [
        ("train", [-500, -400, -300, -200, -150, -100]),
        ("val", [-100, 0, 1]),
        ("test", [-150, -100, 0, 1, 6_000, 6_001, 6_002]),
    ],
)
def test_split_reads_only_the_lookback_its_zones_require(spark, workspace, split, read):
    rows = [
        (zone, hour(n), float(n))
        for zone, zone_hours in HOURS.items()
        for n in zone_hours
    ]
    prices_df = create_local_df(
        spark, f"{ZONE} string, ts timestamp, {PRICE} double", rows
    )
    store = workspace.features(SETTINGS)
    split_filter = in_split(split, SETTINGS.splits)
    store.write(build_features(prices_df, FeatureContext(), SETTINGS.features))
    with_lookback_df = store.open(split, with_previous_rows=True)
    assert sorted({row[PRICE] for row in with_lookback_df.collect()}) == read
    assert collect_tuples(
        lag_leaky_features(with_lookback_df).filter(split_filter)
    ) == collect_tuples(lag_leaky_features(store.open()).filter(split_filter))
