import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from spotwatt.llm import jaccard
from spotwatt.llm.components import connected_components
from spotwatt.llm.count_tree import CountTree, Entries, count_vector, fold_vectors
from spotwatt.llm.jaccard import drop_near_duplicates, jaccard_join, shingle_hashes
from spotwatt.runtime import ROWS_PER_TASK, create_local_df
from tests.llm import brute_force
from tests.llm.documents import (
    count_row_occurrences,
    documents,
    make_near_duplicate,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def test_tree_search_matches_overlap_upper_bound_without_false_negatives():
    shingle_sets = [
        shingle_hashes(
            make_near_duplicate(random_text(n % 5, 130), n % 6, n).encode(), 5
        )
        for n in range(150)
    ]
    sizes = np.array([len(tokens) for tokens in shingle_sets])
    counts = fold_vectors(
        [count_vector(tokens) for tokens in shingle_sets], sizes.tolist(), 64
    )
    entries = Entries(counts, sizes, 2 * sizes, np.arange(len(shingle_sets)))
    probe_indices, candidate_indices, scores = CountTree(entries).search(
        entries, Fraction(3, 4)
    )
    candidate_pairs = dict(
        zip(zip(probe_indices, candidate_indices, strict=True), scores, strict=True)
    )
    for a in range(len(shingle_sets)):
        for b in range(a):
            upper_bound = np.minimum(counts[a], counts[b]).sum()
            assert upper_bound >= len(np.intersect1d(shingle_sets[a], shingle_sets[b]))
            assert ((a, b) in candidate_pairs) == (
                7 * upper_bound >= 3 * (sizes[a] + sizes[b])
            )
    assert 0 < len(candidate_pairs) < 2_500


def test_connected_components_merge_across_partitions(spark, session_setting):
    session_setting(ROWS_PER_TASK, "60")
    path = random.Random(1).sample(range(150), 150)
    edges = [
        *pairwise(path[:100]),
        *pairwise(path[100:]),
        *((199, n) for n in range(150, 199)),
    ]
    expected = {
        (node, root): 1
        for node, root in enumerate(brute_force.components(range(200), edges))
        if node != root
    }
    assert (
        count_row_occurrences(
            connected_components(create_local_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("threshold", "width", "cell_size"),
    [(0.75, 5, 128), (0.6, 3, 6)],
    ids=["usual", "split"],
)
def test_groups_match_brute_force(spark, threshold, width, cell_size):
    chain_words = random_text(1, 400).split()
    boundary_words = random_text(2, 200).split()
    texts = [
        *(make_near_duplicate(random_text(3, 130), n % 14, n) for n in range(180)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *[
            " ".join(boundary_words[:34]),
            " ".join(boundary_words[:44]),
            " ".join(boundary_words[100:134]),
            " ".join(boundary_words[100:145]),
        ],
        *["One two", "one\tTWO ", "one two three", "É", "é", "a a a a a", "a " * 500],
        make_near_duplicate(random_text(94, 40_000), 900, 1),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    options = {"threshold": threshold, "shingle_words": width, "cell_size": cell_size}
    groups = jaccard_join(with_conflicting_columns(documents(spark, rows)), **options)
    assert count_row_occurrences(groups.members) == Counter(
        brute_force.find_near_duplicate_groups(rows, threshold, width)
    )
    for link in groups.links.collect():
        a, b = (brute_force.shingles(dict(rows)[doc_id], width) for doc_id in link[:2])
        assert link.similarity == len(a & b) / len(a | b) >= threshold


def test_all_links_and_link_counts_match_brute_force(spark):
    texts = [make_near_duplicate(random_text(n % 2, 130), n % 7, n) for n in range(90)]
    rows = [
        *enumerate([*texts, *texts[:9], "One two", "one\tTWO "]),
        *make_edge_case_rows(100),
    ]
    groups = jaccard_join(
        with_conflicting_columns(documents(spark, rows)), cell_size=8, all_links=True
    )

    shingle_sets = [brute_force.shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    links = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    n_links = Counter(node for link in links for node in link)
    assert count_row_occurrences(groups.members) == Counter(
        (*row, n_links[n])
        for n, row in enumerate(brute_force.find_near_duplicate_groups(rows))
    )
    expected = {
        frozenset((rows[a][1], rows[b][1]))
        for a, b in links
        if rows[a][1] != rows[b][1]
    }
    actual = [
        frozenset((rows[link.doc_id][1], rows[link.other_id][1]))
        for link in groups.links.collect()
    ]
    assert Counter(actual) == Counter(expected) and len(expected) > len(texts)


@pytest.mark.parametrize("all_links", [False, True])
def test_join_scales_linearly_for_templated_pages(spark, monkeypatch, all_links):
    original_search = jaccard._search
    cell_row_counts = Counter()
    template = random_text(1, 84)

    def search_spy(nodes, threshold, cells, budget):
        cell_row_counts[n_pages] += cells.count()
        return original_search(nodes, threshold, cells, budget)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    for n_pages in (250, 1_000):
        rows = [
            (0, template),
            *(
                (n, f"{template} {random_text(n + 1, 20)}")
                for n in range(1, n_pages + 1)
            ),
        ]
        groups = jaccard_join(documents(spark, rows), cell_size=16, all_links=all_links)
        assert count_row_occurrences(groups.members.drop("n_links")) == Counter(
            brute_force.find_near_duplicate_groups(rows)
        )
        assert groups.links.count() == n_pages
    assert cell_row_counts[1_000] <= 4.5 * cell_row_counts[250]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, random_text(1, 200)),
        (3, make_near_duplicate(random_text(1, 200), 2, 1)),
        (None, random_text(1, 200)),
        *make_edge_case_rows(100),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_row_occurrences(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        [rows[1], *rows[3:]], 1
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).members.count() == 0
    assert jaccard_join(documents(spark, []), all_links=True).links.count() == 0
