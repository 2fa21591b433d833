"""Tests that task sizes stay bounded as the input tables grow."""

from spotwatt import runtime
from spotwatt.sources.tables import Tables
from tests.support import make_feed_row, hour, write_table_file, physical_plan


def test_shuffle_partitions_scale_with_input_unless_set_in_session(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    feed_path = tmp_path / "price_feed.parquet"
    write_table_file(
        feed_path,
        "price_feed",
        [make_feed_row(n, hour(n), price_eur_mwh=float(n)) for n in range(500)],
    )

    def get_plan(n_partitions):
        monkeypatch.setattr(
            runtime,
            "BYTES_PER_PARTITION",
            feed_path.stat().st_size / (n_partitions - 0.5),
        )
        return physical_plan(Tables(session, tmp_path)["price_feed"].distinct())

    assert ", 40)" in get_plan(40) and ", 400)" in get_plan(400)
    assert ", 8)" in get_plan(2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "11")
    assert ", 11)" in get_plan(400)
