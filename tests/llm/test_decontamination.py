import pytest

from spotwatt.llm.decontamination import decontaminate, find_contamination
from spotwatt.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.documents import (
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

PASSAGE = random_text(1, 30)
BENCHMARK_ITEMS = [
    (2, PASSAGE),
    (2, PASSAGE),
    (10, PASSAGE[20:]),
    (3, "Two words"),
    (4, "É"),
    (5, None),
    (6, "?"),
    (None, "zz"),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return create_local_df(spark, "item_id bigint, text string", rows)


@pytest.mark.parametrize("limit", [1_000, 0], ids=["broadcast", "shuffled"])
def test_hits_match_brute_force(spark, limit):
    words = PASSAGE.split()
    texts = [
        f"{random_text(2, 9)} {PASSAGE.upper().replace(' ', ',_ ')} {random_text(3, 9)}",
        " ".join(words[:9]),
        " ".join([*words[:10], "gap", *words[10:]]),
        "two-WORDS two words, two other words é É zz",
        "two words " * 30_000,
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *enumerate(texts),
                (0, texts[0]),
                (0, "x"),
                (None, PASSAGE),
                *make_edge_case_rows(),
            ],
        )
    )
    rows = find_contamination(docs, items(spark), max_broadcast_windows=limit).collect()
    assert len(rows) == docs.count()
    expected = brute_force.contamination([row.text for row in rows], BENCHMARK_ITEMS)
    assert [(row.n_words, row.hit_spans, row.item_ids) for row in rows] == expected
    assert all(
        row.n_hit == sum(end - start for start, end in row.hit_spans) for row in rows
    )


def test_removes_contaminated_documents_or_spans(spark):
    docs = documents(
        spark,
        [
            (1, f"(Before.) {PASSAGE}! Between, two words; after."),
            (2, " clean "),
            (3, None),
        ],
    )
    assert count_row_occurrences(decontaminate(docs, items(spark)), "doc_id") == {
        (2,): 1,
        (3,): 1,
    }
    cleaned_texts = dict(
        decontaminate(docs, items(spark), remove="spans")
        .select("doc_id", "text")
        .collect()
    )
    assert cleaned_texts == {1: "(Before.) Between, after.", 2: " clean ", 3: None}


def test_handles_empty_inputs(spark):
    assert find_contamination(documents(spark, []), items(spark)).count() == 0
    assert count_row_occurrences(
        find_contamination(documents(spark, [(1, "a")]), items(spark, [])),
        "n_words",
        "n_hit",
    ) == {(1, 0): 1}
