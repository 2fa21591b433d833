"""Check invariants on the sample tables for queries that return hashes or approximate quantiles."""

import numpy as np
import pytest

from spotwatt.plans import evaluation, ingest
from spotwatt.plans.inputs_sql import (
    USABLE_PREDICTIONS,
    UTC_TIME,
    VAL_END,
    price_series_sql,
)
from spotwatt.settings import ZONE
from tests.support import connect_duckdb, collect_dicts


def test_fingerprints_match_if_and_only_if_prices_match(spark, sample_data):
    connection = connect_duckdb(sample_data)
    rows = collect_dicts(ingest.content_fingerprint(spark, sample_data))
    pairs = set()
    for snapshot, feed in (
        ("earlier", f"(from price_feed where landed_at < {VAL_END})"),
        ("current", "price_feed"),
    ):
        monthly_rows = connection.sql(f"""
            select {ZONE}, strftime({UTC_TIME}, '%Y-%m'), list((epoch_us(ts), price_eur_mwh))
            from ({price_series_sql(feed)}) group by all""").fetchall()
        prices_by_zone_month = {
            (zone, month): frozenset(prices) for zone, month, prices in monthly_rows
        }
        for row in rows:
            prices = prices_by_zone_month.pop(
                (row[ZONE], row["year_month"]), frozenset()
            )
            assert row[f"n_{snapshot}"] == len(prices) and (
                row[f"fingerprint_{snapshot}"] is None
            ) == (not prices)
            pairs.add((prices, row[f"fingerprint_{snapshot}"]))
        assert not prices_by_zone_month
    assert (
        len(pairs)
        == len({prices for prices, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert all(
        row["changed"] == (row["fingerprint_earlier"] != row["fingerprint_current"])
        for row in rows
    )


def test_approx_quintiles_are_within_rank_tolerance_and_bin_stats_are_exact(
    spark, sample_data
):
    predictions_pdf = connect_duckdb(sample_data).sql(USABLE_PREDICTIONS).df()
    rows = collect_dicts(
        evaluation.approx_residuals_by_quantile(spark, sample_data), "split", "bin"
    )
    for split, split_pdf in predictions_pdf.groupby("split"):
        bins = [row for row in rows if row["split"] == split]
        bin_numbers = (
            np.searchsorted([row["upper_edge"] for row in bins], split_pdf.actual) + 1
        )
        assert [row["bin"] for row in bins] == [1, 2, 3, 4, 5] and bins[-1][
            "upper_edge"
        ] == split_pdf.actual.max()
        for row in bins:
            assert (split_pdf.actual < row["upper_edge"]).sum() <= (
                row["bin"] / 5 + 0.001
            ) * len(split_pdf) + 1
            assert (split_pdf.actual <= row["upper_edge"]).sum() >= (
                row["bin"] / 5 - 0.001
            ) * len(split_pdf) - 1
            errors = (split_pdf.actual - split_pdf.prediction).abs()[
                bin_numbers == row["bin"]
            ]
            assert (row["n_rows"], row["mean_abs_residual"]) == (
                len(errors),
                pytest.approx(errors.mean()),
            )
