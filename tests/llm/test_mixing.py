import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spotwatt.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from spotwatt.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.documents import (
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", None, source) for source in ["b", None, "É", "B", "a", "b"]]
    )
    assert dict(assign_cyclic_weights(docs, (1, 2, 3)).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "É": 1,
        None: 2,
    }


def test_capped_targets_are_redistributed_and_filled_in_sampling_key_order(spark):
    doc_counts = {"large": 600, "small": 40, "tiny": 5, None: 155, "unlisted": 200}
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    docs = documents(
        spark,
        [
            (n, random_text(n, 8 + n % 5), None, source)
            for n, source in enumerate(sources)
        ],
    )
    docs = docs.withColumns(
        {
            "q": F.expr("if(doc_id % 2 = 0, 9, 1)"),
            "draw": F.xxhash64(F.lit(0), "doc_id", "text"),
        }
    )
    weights_df = create_local_df(
        spark,
        "source string, weight int",
        [("large", 1), ("small", 1), ("tiny", 7), (None, 1)],
    )
    rows = plan_mix(docs, weights_df, quality="q").collect()

    # "small" exceeds the three-epoch cap only after the excess from "tiny" is redistributed.
    targets = {"large": 4325, "small": 1200, "tiny": 150, None: 4325, "unlisted": 0}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        epochs, remaining_words = divmod(target, 10 * doc_counts[source])
        source_rows = [row for row in rows if row.source == source]
        for row in sorted(
            source_rows,
            key=lambda row: -math.log(((row.draw % 2**64 >> 12) + 0.5) / 2**52) / row.q,
        ):
            assert row.copies == epochs + (row.size / 2 < remaining_words)
            remaining_words -= row.size
    sample_counts_by_quality = Counter(
        row.q for row in rows if row.source == "large" and row.copies
    )
    assert sample_counts_by_quality[9] > 1.5 * sample_counts_by_quality[1]


def test_source_of_duplicate_rows_meets_target_regardless_of_partitioning(spark):
    rows = [
        *[(1, random_text(0, 10), None, "a")] * 600,
        *((n, random_text(n, 10), None, "b") for n in range(300)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    weights_df = assign_cyclic_weights(docs, (1, 2))
    row_counts = count_row_occurrences(
        mix_sources(docs, weights_df), "source", "doc_id"
    )
    assert (
        row_counts["a", 1] == pytest.approx(300, abs=2)
        and row_counts.total() - row_counts["a", 1] == 600
    )
    assert (
        count_row_occurrences(
            mix_sources(docs.coalesce(1), weights_df), "source", "doc_id"
        )
        == row_counts
    )


def test_edge_case_rows_are_replicated_according_to_plan(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                (1, None, None, "wordless"),
                (2, "a b", None, "other"),
            ],
        )
    )
    docs = docs.withColumn(
        "score",
        F.expr(
            "array(double('nan'), -1, null, 2, double('inf'))[int(nvl(doc_id, 0) % 5)]"
        ),
    )
    weights_df = assign_cyclic_weights(docs, (1, 2, 3))
    rows = plan_mix(docs, weights_df, quality="score").collect()
    assert len(rows) == docs.count()
    assert all(
        row.size == len(brute_force.split_on_whitespace(row.text))
        and 0 <= row.copies <= 3
        for row in rows
    )
    assert {row.source: row.copies for row in rows if row.source} == {
        "wordless": 0,
        "other": 3,
    }

    mixed_df = mix_sources(docs.coalesce(1), weights_df, quality="score")
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.text, "theirs") for row in rows for _ in range(row.copies)
    )
    assert count_row_occurrences(mixed_df, "doc_id", "text", "copies") == expected


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).count() == 0
