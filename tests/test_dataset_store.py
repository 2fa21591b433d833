"""Tests for the weather and generation store, which replaces and prunes partitions by the key's hash bucket."""

import random

import pyarrow.parquet as pq

from spotwatt.runtime import create_local_df
from spotwatt.settings import StorageSettings
from tests.support import (
    hour,
    physical_plan,
    collect_dicts,
    scanned_files,
    collect_tuples,
)

FOUR_BUCKETS = StorageSettings(dataset_buckets=4)
SITES = [f"site{n}" for n in range(12)]


def weather(spark, values_by_site, variable="x"):
    rows = [
        (site, hour(n), value, False)
        for site, values in values_by_site.items()
        for n, value in enumerate(values)
    ]
    return create_local_df(
        spark, f"site string, ts timestamp, {variable} double, synthetic boolean", rows
    )


def make_sites_df(spark, *names):
    return create_local_df(spark, "site string", [(name,) for name in names])


def test_read_scans_only_current_rows_after_partial_refreshes(spark, workspace):
    store = workspace.weather
    current_values = {site: [0.0] * 3 for site in SITES}
    rng = random.Random(4)
    store.replace(weather(spark, current_values), ["x"], storage=FOUR_BUCKETS)
    site0_manifest = collect_dicts(store.manifest().filter("site = 'site0'"))
    for iteration in range(1, 21):
        updates = {
            site: [float(iteration)] * rng.randint(1, 4)
            for site in rng.sample(SITES[1:], 2)
        }
        store.replace(weather(spark, updates), ["x"], storage=FOUR_BUCKETS)
        current_values |= updates
    df = store.read(["x"])
    assert collect_tuples(df) == collect_tuples(
        weather(spark, current_values).drop("synthetic")
    ) and "Join" not in physical_plan(df)
    assert (
        sum(pq.read_metadata(path).num_rows for path in scanned_files(df)) == df.count()
    )
    assert collect_dicts(store.manifest().filter("site = 'site0'")) == site0_manifest


def test_single_dataset_read_and_write_touch_one_partition(spark, workspace):
    store = workspace.weather
    store.replace(
        weather(spark, dict.fromkeys(SITES, [0.0])), ["x"], storage=FOUR_BUCKETS
    )
    previous_df = store.read(["x"])
    store.replace(weather(spark, {"site3": [1.0]}), ["x"], storage=FOUR_BUCKETS)
    site_df = store.read(["x"], make_sites_df(spark, "site3"))
    (partition,) = {path.parent for path in scanned_files(site_df)}
    assert collect_tuples(site_df) == [("site3", hour(0), 1.0)]
    assert {
        path.parent
        for path in {*scanned_files(store.read(["x"]))} - {*scanned_files(previous_df)}
    } == {partition}
    assert collect_tuples(previous_df, "x") == [(0.0,)] * len(SITES)


def test_rebucketing_preserves_untouched_datasets_and_clears_empty_ones(
    spark, workspace
):
    store = workspace.weather
    store.replace(weather(spark, {}), ["x"])
    assert store.read(["x"]).isEmpty()
    store.replace(weather(spark, {"a": [1.0], "b": [2.0], "c": [3.0]}), ["x"])
    one_bucket = StorageSettings(dataset_buckets=1)
    store.replace(
        weather(spark, {"b": [4.0]}, "y"),
        ["y"],
        make_sites_df(spark, "b", "c"),
        storage=one_bucket,
    )
    assert collect_tuples(store.read(["x", "y"]), "site", "x", "y") == [
        ("a", 1, None),
        ("b", None, 4),
    ]
    assert collect_tuples(store.read(["x"], make_sites_df(spark, "a")), "x") == [(1,)]
    assert collect_tuples(store.manifest(), "site", "row_count") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]
