"""Tests for streaming jobs. Each job is restarted after every batch and processes its last batch twice."""

import random
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spotwatt.plans import streams_sql
from spotwatt.runtime import get_shared_folder
from spotwatt.settings import FeatureSettings, ServingSettings, Settings
from spotwatt.streaming.base import read_stream
from spotwatt.streaming.feeds import AlignedFeeds, PriceStore
from spotwatt.streaming.load_monitors import GapAlerts, PublicationLag
from spotwatt.streaming.online_features import OnlineFeatures
from spotwatt.streaming.serving import RequestScoring, ServedAccuracy
from tests.support import (
    NAN,
    assert_same_rows,
    make_feed_row,
    connect_duckdb,
    make_table_df,
    hour,
    write_table_file,
    create_input_tables,
    make_model_run,
    make_request,
    collect_tuples,
)

N_BATCHES = 3
RUNS = [make_model_run("a", weights={"hour": 2.0})]


def shuffled_feed(value_col, n_rows, seed):
    """Generate out-of-order feed rows with duplicates, corrections, retractions and long gaps."""
    rng = random.Random(seed)
    rows = []
    for record_id in range(n_rows):
        hour_offset = rng.randint(0, 400)
        value = rng.choice([NAN, None, *[rng.uniform(-20, 200)] * 8])
        landed_at = hour(hour_offset + rng.choice([-0.5, 1, 1.01, 300]))
        rows.append(
            make_feed_row(
                record_id,
                hour(hour_offset),
                rng.choice("AAAB"),
                landed_at,
                **{value_col: value},
            )
        )
    return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))


def shuffled_requests():
    def make_record(n):
        return {"hour": n % 26, "timestamp": hour(n * 7 % 90).isoformat()}

    rows = [
        make_request(
            n, make_record(n), make_record(n + 1), {"hour": 1}, zone="AAAB"[n % 4]
        )
        for n in range(30)
    ]
    return rows + rows[1:9]


FEEDS = {
    "price_feed": shuffled_feed("price_eur_mwh", 900, 14),
    "load_feed": shuffled_feed("load_mw", 400, 15),
    "scoring_requests": shuffled_requests(),
}


EXPECTED = {
    PriceStore: streams_sql.STORED_PRICES,
    AlignedFeeds: streams_sql.ALIGNED_FEEDS,
    GapAlerts: streams_sql.GAP_ALERTS,
    PublicationLag: streams_sql.PUBLICATION_LAG,
    OnlineFeatures: streams_sql.NEXT_HOUR_FEATURES,
    RequestScoring: streams_sql.SERVED_PREDICTIONS,
    ServedAccuracy: streams_sql.SERVED_ACCURACY,
}


@pytest.mark.parametrize("kind", EXPECTED)
def test_jobs_are_idempotent_across_restarts_and_replayed_batches(
    spark, workspace, tmp_path, kind
):
    workspace.registry.add(make_table_df(spark, "model_runs", RUNS))
    for n in range(N_BATCHES):
        for table in kind.sources:
            write_table_file(
                tmp_path / table / f"{n}.parquet", table, FEEDS[table][n::N_BATCHES]
            )
        job = kind(workspace, Settings())
        job.catch_up(
            [read_stream(spark, table, str(tmp_path / table)) for table in kind.sources]
        )
    job.process(
        job.combined(
            [
                make_table_df(spark, table, FEEDS[table][n::N_BATCHES])
                for table in kind.sources
            ]
        )
    )

    input_tables = create_input_tables(
        spark, tmp_path / "all", model_runs=RUNS, **FEEDS
    )
    expected = connect_duckdb(input_tables.folder).sql(EXPECTED[kind]).to_arrow_table()
    assert expected.num_rows > 1
    assert_same_rows(job.read().toArrow(), expected)


def test_recovers_from_batch_failure_after_write(spark, workspace, tmp_path):
    class FailingPublicationLag(PublicationLag):
        def process(self, batch):
            super().process(batch)
            raise OSError("made-up loss of the cluster")

    write_table_file(
        tmp_path / "feed" / "0.parquet",
        "load_feed",
        [make_feed_row(1, hour(0), landed_at=hour(2), load_mw=1.0)],
    )
    stream = read_stream(spark, "load_feed", str(tmp_path / "feed"))
    with pytest.raises(StreamingQueryException):
        FailingPublicationLag(workspace, Settings()).catch_up([stream])
    assert collect_tuples(PublicationLag(workspace, Settings()).catch_up([stream])) == [
        ("A", date(2024, 1, 1), 1, 1, 120, 120)
    ]


def test_late_rows_split_and_close_an_alert(spark, workspace):
    alerts = GapAlerts(workspace, Settings())
    steps = {
        (0, 10): [(0, 10)],
        (5,): [(0, 5), (5, 10)],
        (2, 30): [(5, 10), (10, 30)],
        (8,): [(10, 30)],
    }
    for batch_hours, expected_gaps in steps.items():
        alerts.process(
            make_table_df(
                spark,
                "load_feed",
                [make_feed_row(n, hour(n), load_mw=1.0) for n in batch_hours],
            )
        )
        assert collect_tuples(alerts.read(), "last_seen_ts", "resumed_ts") == [
            (hour(start), hour(end)) for start, end in expected_gaps
        ]


def test_online_state_does_not_grow_with_history(spark, workspace):
    features = OnlineFeatures(
        workspace,
        Settings(features=FeatureSettings(lag_periods=(1, 3), rolling_windows=(2,))),
    )
    features.process(
        make_table_df(
            spark,
            "price_feed",
            [make_feed_row(n, hour(n), price_eur_mwh=float(n)) for n in range(50)],
        )
    )
    assert features.recent_prices().count() == 3
    assert collect_tuples(features.read()) == [
        ("A", hour(50), 49, 47, 48.5, pytest.approx(0.5**0.5))
    ]


def test_state_stays_bounded_and_batches_write_only_updated_zones(spark, workspace):
    feature_settings = FeatureSettings(lag_periods=(1, 3), rolling_windows=(2,))
    job = OnlineFeatures(
        workspace,
        Settings(features=feature_settings, serving=ServingSettings(kept_versions=2)),
    )
    job.process(
        make_table_df(
            spark,
            "price_feed",
            [make_feed_row(0, hour(0), f"Z{n}", price_eur_mwh=0.0) for n in range(50)],
        )
    )
    root, rows_written = Path(job.root, "zones"), []
    for n in range(2, 24):
        job.process(
            make_table_df(
                spark,
                "price_feed",
                [make_feed_row(n, hour(n), "Z0", price_eur_mwh=float(n))],
            )
        )
        row_counts = {
            folder.name.split("-")[0]: pq.read_table(folder / "rows").num_rows
            for folder in root.glob("v*")
        }
        assert (
            len(list(root.glob("_versions/*.json"))) == 2
            and len(row_counts) <= 8
            and sum(row_counts.values()) <= 2 * 50 + 6
        )
        rows_written.append(row_counts[f"v{n}"])
    # Only the 4th and 16th upserts compact the first upsert's rows into their own output.
    assert [n for n, n_rows in enumerate(rows_written, 2) if n_rows > 1] == [4, 16]
    assert collect_tuples(job.read(), "lag_1h", "lag_3h") == [(0, None)] * 49 + [
        (23, 21)
    ]


def test_stream_removes_temp_files_and_preserves_previous_run_data(spark, workspace):
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)
    settings = Settings(serving=ServingSettings(kept_versions=2))
    initial_paths = set(scratch_dir.iterdir())
    for n_batches in (1, 5):
        job = PublicationLag(workspace, settings)
        for n in range(n_batches):
            job.process(
                make_table_df(
                    spark, "load_feed", [make_feed_row(n, hour(n), load_mw=1.0)]
                )
            )
    assert set(scratch_dir.iterdir()) == initial_paths
    assert sorted(folder.name[:2] for folder in Path(job.root, "days").glob("v*")) == [
        "v1",
        "v4",
        "v5",
        "v6",
    ]
    assert collect_tuples(job.read(), "n_times") == [(5,)]


def test_replay_delivers_all_rows_in_multiple_batches(spark, workspace, tmp_path):
    batch_sizes = []

    class CountingPriceStore(PriceStore):
        def process(self, batch):
            batch_sizes.append(batch.count())

    CountingPriceStore(workspace, Settings()).replay(
        create_input_tables(spark, tmp_path / "all", **FEEDS)
    )
    assert (
        len(batch_sizes) == 3
        and all(batch_sizes)
        and sum(batch_sizes) == len(FEEDS["price_feed"])
    )
