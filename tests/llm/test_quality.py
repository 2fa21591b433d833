import random
from collections import Counter

import numpy as np
import pytest

from spotwatt.llm import quantile_sketch
from spotwatt.llm.quality import COUNT_COLUMNS, SIGNALS, filter_by_quality, rate_quality
from spotwatt.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.documents import (
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def test_sketches_merge_losslessly_and_meet_relative_error_bound(spark):
    rng = random.Random(1)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2000)]
    df = create_local_df(
        spark,
        "signal string, part int, x double",
        [("s", n % 7, x) for n, x in enumerate(values)],
    )
    partial_sketches_df = quantile_sketch.build_sketches(df, ["signal", "part"], "x")
    assert count_row_occurrences(
        quantile_sketch.merge(partial_sketches_df, ["signal"])
    ) == count_row_occurrences(quantile_sketch.build_sketches(df, ["signal"], "x"))
    probabilities = {"low": 0.1, "median": 0.5, "high": 0.99}
    approx_quantiles = (
        quantile_sketch.quantiles(partial_sketches_df, ["signal"], probabilities)
        .select(*probabilities)
        .first()
    )
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert list(approx_quantiles) == pytest.approx(
        exact_quantiles, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_counts_match_brute_force_on_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                "a b\na b\n\n \n \na b \n<#é>",
                "x " * 7,
                "a b c d e f a b c d e F",
                "a b c d",
            ]
        ),
    ]
    rated_df = rate_quality(with_conflicting_columns(documents(spark, rows)))
    assert count_row_occurrences(rated_df, "doc_id", *COUNT_COLUMNS[:5]) == Counter(
        (n, *brute_force.quality_counts(text)) for n, text in rows
    )
    assert count_row_occurrences(rated_df.filter("kept"), "doc_id") == {
        (None,): 1,
        (9004,): 3,
        (9006,): 1,
    }
    assert rated_df.filter("kept = base_failed").isEmpty()


def test_thresholds_adapt_to_language_and_source(spark):
    def make_code_text(seed):
        return random_text(seed, 60).replace(" ", "| ", 30)

    def make_long_word_text(seed):
        return random_text(seed, 60).replace(" ", "verwaltung ")

    generators_by_group = {
        ("en", "news"): lambda seed: random_text(seed, 60),
        ("en", "code"): make_code_text,
        ("de", None): make_long_word_text,
    }
    typical_rows = [
        (0, generate_text(n), *group)
        for group, generate_text in generators_by_group.items()
        for n in range(60)
    ]
    outlier_rows = [
        (1, make_code_text(1), "en", "news"),
        (2, make_long_word_text(1), "en", "news"),
        (3, random_text(1, 60), "de", None),
    ]
    small_source_rows = [
        (4, make_long_word_text(1), "de", "rare"),
        (5, random_text(1, 60), "de", "rare"),
    ]
    docs = with_conflicting_columns(
        documents(spark, typical_rows + outlier_rows + small_source_rows)
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert count_row_occurrences(filtered_df, "doc_id") == {(0,): 180, (4,): 1}


def test_rejections_match_exact_quantiles_within_sketch_error(spark):
    rng = random.Random(2)

    def make_text(seed, symbol_rate):
        n_symbols = (
            int(symbol_rate * rng.expovariate(1))
            if rng.random() < symbol_rate / 20
            else 0
        )
        text = random_text(seed, rng.randint(40, 200)).replace(" ", " #", n_symbols)
        return text.title() if seed % 37 == 0 else text

    rows = [(n, make_text(n, 3 + 12 * (n % 2)), "en", f"s{n % 2}") for n in range(600)]
    rated_rows = rate_quality(documents(spark, rows)).collect()
    definite_outliers = set()
    possible_outliers = set()
    for source in ("s0", "s1"):
        source_rows = [row for row in rated_rows if row.source == source]
        for signal in SIGNALS:
            counts, denominators = (
                np.array([row[name] for row in source_rows])
                for name in (signal.count, signal.per)
            )
            values = counts / denominators
            q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
            nonzero_q1 = (
                np.quantile(values[values > 0], 0.25, method="inverted_cdf")
                if values.any()
                else 0
            )
            spread = q3 - q1 if q3 else nonzero_q1 * np.mean(values > 0)
            excesses = np.maximum(values - q3, (q1 - values) * signal.two_sided) - 3 * (
                spread + np.sqrt(counts) / denominators
            )
            tolerance = quantile_sketch.RELATIVE_ERROR * (7 * q3 + 3 * spread)
            definite_outliers |= {
                row.doc_id
                for row, excess in zip(source_rows, excesses, strict=True)
                if excess > tolerance
            }
            possible_outliers |= {
                row.doc_id
                for row, excess in zip(source_rows, excesses, strict=True)
                if excess > -tolerance
            }
    assert (
        definite_outliers
        <= {row.doc_id for row in rated_rows if not row.kept}
        <= possible_outliers
        and 15 < len(definite_outliers) > len(possible_outliers) - 5
    )


def test_keeps_values_equal_to_threshold(spark):
    rows = [(n, random_text(n, 30).replace(" ", " #", n == 0)) for n in range(60)]
    rated_df = rate_quality(
        documents(spark, rows),
        signals=[signal for signal in SIGNALS if signal.name == "symbols"],
        fence=0,
    )
    assert count_row_occurrences(rated_df.filter("not kept"), "doc_id") == {(0,): 1}


def test_handles_empty_input(spark):
    assert rate_quality(documents(spark, [])).count() == 0
