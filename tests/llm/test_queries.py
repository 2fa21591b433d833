"""Test the queries on the sample corpus against SQL, brute-force references and held-out labels."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import pytest

from spotwatt.llm import queries, queries_sql
from spotwatt.runtime import create_local_df
from tests.llm import brute_force
from tests.support import assert_same_rows


def connect_database(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def results(spark, data_dir, query):
    """Run the query and return its rows joined with their documents and labels."""
    labeled_docs = (
        connect_database(data_dir)
        .sql("from documents left join labels using (doc_id)")
        .to_arrow_table()
        .to_pylist()
    )
    query_rows = query(spark, data_dir).toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in query_rows}
    assert len(query_rows) == len(labeled_docs)
    return [row | rows_by_id[row["doc_id"]] for row in labeled_docs]


def fraction_true(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["contamination", "near duplicates"],
)
def test_query_matches_reference_sql(spark, sample_data, query, sql):
    assert_same_rows(
        query(spark, sample_data).toArrow(),
        connect_database(sample_data).sql(sql).to_arrow_table(),
    )


def test_shards_are_balanced_by_bytes(spark, sample_data):
    shard_sizes = Counter()
    for row in results(spark, sample_data, queries.shard_assignments):
        assert (row["text_crc32"], row["law"]) == (
            zlib.crc32(row["text"].encode()),
            "bytes",
        )
        shard_sizes[row["shard"]] += row["size"]
    assert [shard_sizes[shard] for shard in range(16)] == pytest.approx(
        [shard_sizes.total() / 16] * 16, rel=0.15
    )


def test_repeated_substrings_match_brute_force(spark):
    rows = results(
        spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", queries.repeated_substrings
    )
    for row, (spans, kept_bytes) in zip(
        rows, brute_force.repeats([row["text"] for row in rows], 400), strict=True
    ):
        assert (row["n_spans"], row["kept_sha256"]) == (
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_repeated_substrings_reports_removed_bytes_and_original_size(spark, tmp_path):
    # Synthetic texts: two repeated 60-word passages, only one of which reaches the 400-byte threshold.
    rng = random.Random(1)
    long_passage, short_passage, unique_text = (
        " ".join(rng.randbytes(n).hex() for _ in range(60)) for n in (4, 2, 5)
    )
    texts = [
        f"<{long_passage}>",
        f"[{long_passage}]",
        f"<{short_passage}>",
        f"[{short_passage}]",
        unique_text,
    ]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    docs = create_local_df(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        rows,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        queries.repeated_substrings(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.n_bytes for row in actual] == [len(text) for text in texts]
    assert [row.n_removed for row in actual] == [
        len(long_passage),
        len(long_passage),
        0,
        0,
        0,
    ]


def test_toxicity_predictions_match_held_out_labels(spark):
    rows = results(
        spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1", queries.toxicity_scores
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert (
        fraction_true(
            row["predicted"] for row in rows if row["held_out"] and row["toxic"] == 1
        )
        > 0.85
    )
    assert (
        fraction_true(
            row["predicted"] for row in rows if row["held_out"] and row["toxic"] == 0
        )
        < 0.01
    )


def test_language_predictions_match_held_out_labels(spark, sample_data):
    rows = [
        row
        for row in results(spark, sample_data, queries.language_predictions)
        if row["held_out"]
    ]
    assert (
        fraction_true(
            row["lang_pred"] == row["lang"] and not row["rejected"] for row in rows
        )
        > 0.97
    )


def test_source_mix_is_within_half_a_document_of_targets(spark, sample_data):
    rows = results(spark, sample_data, queries.source_mix)
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        sum(len(brute_force.split_on_whitespace(row["text"])) for row in rows)
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_detects_licences_without_false_positives(spark, sample_data):
    markers = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU Gen",
        "mit": "MIT Lic",
        "proprietary": "rights res",
    }
    for row in results(spark, sample_data, queries.licence_findings):
        assert row["licences"] == ",".join(
            family for family, marker in markers.items() if marker in row["text"]
        )


def test_quality_verdicts_match_labels(spark, sample_data):
    rows = [
        row
        for row in results(spark, sample_data, queries.quality_verdicts)
        if not row["base_failed"]
    ]
    assert fraction_true(row["kept"] for row in rows if row["quality"] == 1) > 0.98
    assert fraction_true(row["kept"] for row in rows if row["quality"] == 0) < 0.15


def test_pii_detection_matches_brute_force(spark, sample_data):
    for row in results(spark, sample_data, queries.personal_data):
        identifiers = brute_force.find_identifiers(row["text"])
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in identifiers
        )
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert re.split(",?(?:secret|term):", row["spans"])[0] == expected_spans
        assert row["spans"].count("secret:") >= row["text"].count('token = "')
        assert row["n_card"] == sum(kind == "card" for kind, *_ in identifiers)
