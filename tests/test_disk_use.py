"""Tests that completed job steps leave only their output on disk."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spotwatt import runtime
from spotwatt.operators.feature_table import FeatureContext, build_features
from spotwatt.operators.guards import require_unique
from spotwatt.operators.series import Series
from spotwatt.settings import PRICE, ZONE, FeatureSettings, Settings
from spotwatt.sources.csv_files import read_csv, write_csv
from spotwatt.storage.series_table import SeriesTable
from tests.support import make_hourly_series, collect_tuples


@pytest.fixture
def shuffled(spark):
    return make_hourly_series(spark, A=[1.0, 2.0], B=[3.0]).repartition(ZONE)


@pytest.fixture
def shuffle_files_left(spark):
    """Return a function that lists the test's remaining shuffle files, waiting up to 5 seconds for Spark's cleanup."""
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def get_remaining_files():
        deadline = time.monotonic() + 5
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.1)
        return list_shuffle_files() - initial_files

    initial_files = list_shuffle_files()
    return get_remaining_files


def test_write_parquet_cleans_up_only_its_own_shuffle_files(
    shuffled, shuffle_files_left, tmp_path
):
    stored_df = runtime.write_parquet(shuffled, str(tmp_path / "rows"))
    assert not shuffle_files_left()
    caller_df = stored_df.repartition(ZONE)
    assert len(caller_df.collect()) == 3 and shuffle_files_left()
    assert collect_tuples(caller_df) == collect_tuples(shuffled)


def test_series_table_write_cleans_up_shuffle_files(
    spark, shuffled, shuffle_files_left, tmp_path
):
    short_series = Series((ZONE,), long_series=())
    table, _ = SeriesTable.write(
        shuffled, str(tmp_path / "series"), short_series, F.lit(False), F.count("*")
    )
    assert not shuffle_files_left()
    assert collect_tuples(table.read(spark)) == collect_tuples(shuffled)


def test_dataset_replace_cleans_up_shuffle_files(
    workspace, shuffled, shuffle_files_left
):
    workspace.generation.replace(
        shuffled.withColumn("synthetic", F.lit(False)), [PRICE]
    )
    assert not shuffle_files_left()
    assert collect_tuples(workspace.generation.read([PRICE])) == collect_tuples(
        shuffled
    )


def test_checkpoint_cleans_up_upstream_shuffle_files(shuffled, shuffle_files_left):
    checkpointed_df = runtime.checkpointed(shuffled)
    assert not shuffle_files_left()
    assert collect_tuples(checkpointed_df) == collect_tuples(shuffled)
    runtime.drop_checkpoint(checkpointed_df)


def test_write_csv_cleans_up_shuffle_files(
    spark, shuffled, shuffle_files_left, tmp_path
):
    write_csv(shuffled, str(tmp_path / "report"))
    assert not shuffle_files_left()
    assert collect_tuples(
        read_csv(spark, str(tmp_path / "report"), shuffled.schema)
    ) == collect_tuples(shuffled)


@pytest.mark.parametrize(("chosen", "expected"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_tables_use_zstd_unless_session_sets_codec(
    workspace, shuffled, session_setting, tmp_path, chosen, expected
):
    if chosen:
        session_setting("spark.sql.parquet.compression.codec", chosen)
    workspace.features(Settings()).write(
        build_features(shuffled, FeatureContext(), FeatureSettings(blocks=("lag",)))
    )
    SeriesTable.write(
        shuffled,
        str(tmp_path / "series"),
        Series((ZONE,), long_series=()),
        F.lit(False),
        F.count("*"),
    )
    workspace.generation.replace(
        shuffled.withColumn("synthetic", F.lit(False)), [PRICE]
    )
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {expected}


def test_duplicate_key_check_cleans_up_shuffle_files(shuffled, shuffle_files_left):
    require_unique(shuffled, [ZONE, "ts"], "the series")
    assert not shuffle_files_left()
