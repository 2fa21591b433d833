import random
from collections import Counter

import pytest

import corpus_pipeline
from spotwatt.llm.corpus import DOCUMENT_COLUMNS
from spotwatt.runtime import create_local_df
from tests.llm.documents import (
    count_row_occurrences,
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def random_text_in_language(language, seed):
    return " ".join(
        random.Random(seed).choices(random_text(language, 200).split(), k=100)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create an input directory with 90 clean documents from three sources, plus one document per drop reason."""
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, random_text_in_language("ab"[n % 2], n), "ab"[n % 2], f"s{n % 3}", 500)
        for n in range(90)
    ]
    texts_to_drop = [
        None,
        "123",
        rows[0][1],
        make_near_duplicate(rows[2][1], 1, 1),
        f"{random_text_in_language('a', 99)} {random_text_in_language('a', 98)}",
    ]
    rows += [(100 + n, text, "a", "s0", 0) for n, text in enumerate(texts_to_drop)]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{path}/documents.parquet"
    )
    benchmark_df = create_local_df(
        spark, "item_id bigint, text string", [(1, random_text_in_language("a", 98))]
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, folder, tmp_path):
    corpus_pipeline.main(["--data", folder, "--output", str(tmp_path / "shards")])
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert max(row.doc_id for row in rows) < 100
    assert Counter(row.source for row in rows) == {"s0": 15, "s1": 30, "s2": 45}
    assert len({row.doc_id for row in rows}) == 75
    assert {row.shard for row in rows} == set(range(16))
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_rejects_existing_output_directory(spark, folder):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--data", folder, "--output", folder])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    rows = make_edge_case_rows()
    result_df = stage(spark, with_conflicting_columns(documents(spark, rows)), folder)
    assert result_df.columns == [
        *DOCUMENT_COLUMNS,
        *(["size", "shard", "slot"] if name == "sharding" else []),
    ]
    expected = {"language_id": [], "near_duplicates": set(rows)}.get(name, rows)
    assert count_row_occurrences(result_df, "doc_id", "text") == Counter(expected)
    assert stage(spark, documents(spark, []), folder).count() == 0


def test_language_filter_keeps_edge_case_rows_in_known_language(spark, folder):
    rows = [(doc_id, text, "xx") for doc_id, text in make_edge_case_rows(90)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, with_conflicting_columns(documents(spark, rows)), folder
    )
    assert count_row_occurrences(
        filtered_df.filter("doc_id is null or doc_id <= 9004"), "doc_id"
    ) == {(None,): 1, (9004,): 3}
