"""Tests for feed alignment, the generation mix and data quality reports on raw input."""

from datetime import date

import pytest

from spotwatt.errors import DataError, SettingsError
from spotwatt.operators import feeds, generation, quality
from spotwatt.plans import ingest
from spotwatt.settings import LOAD, PRICE
from tests.support import (
    INF,
    NAN,
    make_feed_row,
    connect_duckdb,
    make_table_df,
    hour,
    make_zone_row,
    make_weather_payload,
    physical_plan,
    make_generation_row,
    collect_dicts,
    collect_tuples,
    utc,
)


@pytest.fixture(scope="module")
def zones(spark):
    rows = [
        make_zone_row("A", sites=["north"]),
        make_zone_row("B", time_zone="Mars/Olympus"),
        make_zone_row("C"),
    ]
    return make_table_df(spark, "market_zones", rows)


def test_align_feeds_keeps_latest_record_even_if_non_finite(spark):
    prices = [
        (2, 0, 20.0),
        (1, 0, 10.0),
        (2, 0, 20.0),
        (3, 1, 5.0),
        (4, 1, NAN),
        (5, 2.5, INF),
    ]
    raw_feeds = {
        PRICE: make_table_df(
            spark,
            "price_feed",
            [
                make_feed_row(n, hour(offset), price_eur_mwh=price)
                for n, offset, price in prices
            ],
        ),
        LOAD: make_table_df(
            spark,
            "load_feed",
            [
                make_feed_row(1, hour(0), load_mw=7.0),
                make_feed_row(2, hour(3), load_mw=8.0),
            ],
        ),
    }
    assert collect_tuples(feeds.align_feeds(raw_feeds), "ts", PRICE, LOAD) == [
        (hour(0), 20.0, 7.0),
        (hour(1), None, None),
        (hour(2.5), None, None),
        (hour(3), None, 8.0),
    ]


def test_chunks_are_clipped_to_their_local_year(spark, zones):
    rows = [
        make_generation_row(hour(offset), "Wind", 1.0, chunk_year=year)
        for offset in (-2, -1, 0)
        for year in (2023, 2024)
    ]
    rows += [
        make_generation_row(hour(4000), "Wind", 1.0, zone=zone)
        for zone in ("B", "unlisted")
    ]
    rows += [
        make_generation_row(hour(4000), "Wind", 1.0, chunk_year=year)
        for year in (2023, 2**31 - 1)
    ]
    clipped_df = generation.clip_to_chunk_year(
        make_table_df(spark, "generation_feed", rows), zones
    )
    assert collect_tuples(clipped_df, "ts", "chunk_year") == [
        (hour(-2), 2023),
        (hour(-1), 2023),
        (hour(-1), 2024),
        (hour(0), 2024),
    ]


def test_merge_chunks_keeps_only_latest_chunk_per_hour(spark, zones):
    rows = [
        make_generation_row(hour(offset), "Wind", 1.0, unit)
        for offset in (0, 1)
        for unit in (1, 2)
    ]
    rows += [make_generation_row(hour(1), " WIND ", NAN, 2, chunk_seq=2)] * 2
    merged_df = generation.merge_chunks(
        make_table_df(spark, "generation_feed", rows), zones
    )
    assert collect_tuples(merged_df, "ts", "unit_id", "psr_type", "mw") == [
        (hour(0), 1, "Wind", 1.0),
        (hour(0), 2, "Wind", 1.0),
        (hour(1), 2, " WIND ", None),
    ]


def test_generation_mix_sums_each_unit_once_per_matching_source(spark, zones):
    wind_units = [-9, -1, 0, 7, 8, 15, 2**62]
    rows = [
        make_generation_row(hour(0), "Onshore WIND", 10.0, unit)
        for unit in wind_units * 2
    ]
    rows += [
        make_generation_row(hour(0), "Coal-derived gas", 3.0, 1),
        make_generation_row(hour(0), "Brown coal / lignite", 4.0, 2),
        make_generation_row(hour(0), None, 100.0, 3),
        make_generation_row(
            hour(0), "Pumped hydro", 50.0, 1, measure_kind="consumption"
        ),
        make_generation_row(hour(1), "Gas", NAN, 1),
        make_generation_row(hour(2), "Solar", 9.0, 1),
        make_generation_row(
            hour(2), "Battery", 1.0, 1, measure_kind="consumption", chunk_seq=2
        ),
    ]
    sources = ["wind", "coal", "gas", "hydro", "solar"]
    mix_df = generation.compute_generation_mix(
        make_table_df(spark, "generation_feed", rows), zones, sources
    )
    assert collect_tuples(mix_df) == [
        ("A", hour(0), 70.0, 7.0, 3.0, None, None, False),
        ("A", hour(1), 0.0, 0.0, 0.0, None, None, False),
    ]


def test_generation_mix_rejects_unknown_source(spark, zones):
    with pytest.raises(SettingsError, match="unknown generation source: tidal"):
        generation.compute_generation_mix(
            make_table_df(spark, "generation_feed", []), zones, ["tidal"]
        )


def test_feed_contract_check_counts_every_raw_row(spark, zones):
    prices = [
        ("A", 0, 1.0),
        ("A", 0, 2.0),
        ("A", 1, 3.0),
        ("A", 1, NAN),
        ("B", 0, None),
        ("C", 0, -900.0),
        ("Z", 0, 1.0),
    ]
    feed_df = make_table_df(
        spark,
        "price_feed",
        [
            make_feed_row(1, hour(offset), zone, price_eur_mwh=price)
            for zone, offset, price in prices
        ],
    )
    assert collect_tuples(quality.check_feed_contract(feed_df, PRICE, zones)) == [
        ("A", 4, 1, 2, 1, True, False, False),
        ("B", 1, 1, 0, 0, True, True, False),
        ("C", 1, 0, 0, 0, True, True, True),
        ("Z", 1, 0, 0, 0, False, False, False),
    ]


def test_real_zone_with_synthetic_weather_is_flagged_as_mixed(spark, zones):
    prices = [
        make_feed_row(1, hour(0)),
        make_feed_row(2, hour(0), "B", data_source="synthetic"),
        make_feed_row(3, hour(0), "Z"),
    ]
    raw_feeds = {"price": make_table_df(spark, "price_feed", prices)}
    weather_df = make_table_df(
        spark,
        "weather_payloads",
        [
            make_weather_payload(1, []),
            {**make_weather_payload(2, []), "data_source": "synthetic"},
        ],
    )
    assert collect_tuples(quality.source_consistency(zones, raw_feeds, weather_df)) == [
        ("A", "mixed", "weather/north", "price,weather/north"),
        ("B", "synthetic", "price", ""),
        ("C", "empty", "", ""),
    ]
    with pytest.raises(
        DataError, match="bidding_zone=A, synthetic_datasets=weather/north"
    ):
        quality.source_consistency(zones, raw_feeds, weather_df, strict=True)


def test_fingerprints_detect_price_changes_and_ignore_redeliveries(spark):
    before_cutoff = utc(2024, 6, 1)
    after_cutoff = utc(2024, 7, 1)
    deliveries_by_month = {
        1: [(before_cutoff, 5.0), (after_cutoff, 5.0)],
        2: [(before_cutoff, 5.0), (after_cutoff, 6.0)],
        3: [(before_cutoff, 5.0), (after_cutoff, NAN)],
        4: [(after_cutoff, 5.0)],
    }
    rows = [
        make_feed_row(n, utc(2024, month, 1), landed_at=landed_at, price_eur_mwh=price)
        for month, deliveries in {
            **deliveries_by_month,
            5: [(before_cutoff, None)],
        }.items()
        for n, (landed_at, price) in enumerate(deliveries)
    ]
    report = collect_dicts(
        quality.compute_snapshot_fingerprints(
            make_table_df(spark, "price_feed", rows), date(2024, 6, 30)
        ),
        "year_month",
    )
    assert [
        (row["year_month"], row["n_earlier"], row["n_current"], row["changed"])
        for row in report
    ] == [
        ("2024-01", 1, 1, False),
        ("2024-02", 1, 1, True),
        ("2024-03", 1, 0, True),
        ("2024-04", 0, 1, True),
    ]
    for row in report:
        assert (row["fingerprint_earlier"] != row["fingerprint_current"]) == row[
            "changed"
        ]
        assert (row["fingerprint_current"] is None) == (row["n_current"] == 0)


def test_approx_generation_profile_is_within_error_bounds(spark, sample_data):
    exact_stats = connect_duckdb(sample_data).sql("""
        select bidding_zone, count(*), count(distinct unit_id), count(distinct ts), list(mw) filter (isfinite(mw))
        from generation_feed group by all order by bidding_zone""")
    profile = collect_dicts(
        ingest.approx_generation_profile(spark, sample_data), "bidding_zone"
    )
    for row, (zone, n_rows, n_units, n_times, values) in zip(
        profile, exact_stats.fetchall(), strict=True
    ):
        assert (row["bidding_zone"], row["n_rows"], row["n_finite"]) == (
            zone,
            n_rows,
            len(values),
        )
        assert (row["approx_units"], row["approx_times"]) == pytest.approx(
            (n_units, n_times), rel=0.05, abs=2
        )
        for quantile, estimate in ((0.5, row["mw_p50"]), (0.99, row["mw_p99"])):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * len(values) - 1
            )


def test_generation_mix_sums_in_one_shuffle_and_aligns_without_reshuffling(
    spark, zones
):
    readings_df = make_table_df(
        spark,
        "generation_feed",
        [
            make_generation_row(hour(offset), "Wind", 1.0, n)
            for offset in (0, 1)
            for n in (1, 99)
        ],
    )
    mix_df = generation.compute_generation_mix(readings_df, zones, ["wind"]).drop(
        "synthetic"
    )
    prices = [
        make_feed_row(n, hour(offset), price_eur_mwh=price)
        for n, offset, price in [(1, 1, 5.0), (2, 1, NAN), (3, 2, 7.0)]
    ]
    aligned_df = feeds.align_feeds(
        {PRICE: make_table_df(spark, "price_feed", prices)}, mix_df, whole_series=True
    )
    assert physical_plan(mix_df).count("Exchange hashpartitioning") == 3
    assert "Exchange" not in physical_plan(aligned_df).split("Union")[0]
    assert collect_tuples(aligned_df, "ts", PRICE, "wind_mw") == [
        (hour(0), None, 2.0),
        (hour(1), None, 2.0),
        (hour(2), 7.0, None),
    ]


def test_merge_chunks_does_not_aggregate_before_shuffle(spark, zones):
    rows = [
        make_generation_row(hour(offset), "Wind", 1.0) for offset in (0, 0, 500, 500)
    ]
    merged_df = generation.merge_chunks(
        make_table_df(spark, "generation_feed", rows), zones
    )
    assert (
        "Aggregate"
        not in physical_plan(merged_df).split("Exchange hashpartitioning", 1)[1]
    )
    assert collect_tuples(merged_df, "ts") == [(hour(0),), (hour(500),)]
