import random

import pytest

from spotwatt.llm.prefix_free import NO_TRIGGER, parse_ranks, pieces, sort_windows
from spotwatt.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.documents import (
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("modulus", [2, 12, 10**6])
def test_prefix_free_parsing_yields_suffix_order(modulus):
    rng = random.Random(modulus)
    blocks = [bytes(rng.choices(b"\0ab", k=rng.randint(1, 60))) for _ in range(6)]
    data = b"".join(rng.choices(blocks, k=250))
    starts, trigger_offsets, chunks = zip(*pieces(data, 45, modulus), strict=True)
    suffixes = [
        b"" if offset == NO_TRIGGER else chunk[offset:]
        for chunk, offset in zip(chunks, trigger_offsets, strict=True)
    ]
    expected_ranks = {suffix: rank for rank, suffix in enumerate(sorted(set(suffixes)))}
    assert parse_ranks(chunks, trigger_offsets, modulus).tolist() == [
        expected_ranks[suffix] for suffix in suffixes
    ]
    chunk_indices, offsets, equals_previous = sort_windows(
        chunks, trigger_offsets, 45, modulus
    )
    positions = [
        starts[n] + offset for n, offset in zip(chunk_indices, offsets, strict=True)
    ]
    windows = [data[position : position + 45] for position in positions]
    assert sorted(positions) == list(range(len(data) - 44))
    assert windows == sorted(windows)
    assert equals_previous.tolist() == [
        n > 0 and window == windows[n - 1] for n, window in enumerate(windows)
    ]


@pytest.mark.parametrize(
    "options",
    [{"min_bytes": 400}, {"min_bytes": 40, "modulus": 20, "sort_bytes": 200}],
    ids=["usual", "split"],
)
def test_remove_repeats_matches_brute_force(spark, options):
    min_bytes = options["min_bytes"]
    passage = random_text(1, 100)
    article = random_text(2, 900, "aébü€")
    texts = [
        *(
            f"{random_text(n, n % 7)}{passage}{random_text(n + 50, n % 5)}"
            for n in range(10, 50)
        ),
        *(make_near_duplicate(article, n, n) for n in range(12)),
        *(
            f"{delimiter}{random_text(3, 200)[:min_bytes]}{delimiter}"
            for delimiter in "XY"
        ),
        *(
            f"{delimiter}{random_text(4, 200)[: min_bytes - 1]}{delimiter}"
            for delimiter in "XY"
        ),
        *["y" * min_bytes, "z" * (min_bytes + 1), "spam " * 3_000, "short", "short"],
        *[
            random_text(5, 200)[: min_bytes // 2],
            random_text(5, 200)[min_bytes // 2 : min_bytes],
            random_text(5, 200),
        ],
        f"{random_text(6, 100)} and again {random_text(6, 100)}",
        f"\N{REPLACEMENT CHARACTER}a{passage}b\N{REPLACEMENT CHARACTER}",
        *(
            f"{prefix}{random_text(7, 200)}{suffix}"
            for prefix, suffix in ["\U0001f600\U0001f600", "\U0002f600\U0001f601"]
        ),
        random_text(94, 40_000)[-min_bytes - 5 :],
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    rows = remove_repeats(docs, **options).collect()
    assert len(rows) == docs.count()
    for row, (spans, kept_bytes) in zip(
        rows, brute_force.repeats([row.text for row in rows], min_bytes), strict=True
    ):
        assert (row.removed_spans, row.kept_bytes, row.n_bytes - row.n_removed) == (
            spans,
            kept_bytes,
            len(kept_bytes),
        )
        data, bounds = (row.text or "").encode(), [
            0,
            *(bound for span in spans for bound in span),
            None,
        ]
        expected_text = "".join(
            data[start:end].decode(errors="ignore")
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        assert row.kept_text == (None if row.text is None else expected_text)


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
