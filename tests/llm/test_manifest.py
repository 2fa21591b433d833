import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError, StorageError
from spotwatt.llm.bitmap_rank import with_ranks
from spotwatt.llm.manifest import (
    Manifest,
    build_manifest,
    count_differences,
    diff_manifests,
    merge_manifests,
    update_manifest,
    verify,
)
from spotwatt.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.documents import (
    count_row_occurrences,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def assert_matches_brute_force(manifest, rows):
    root, expected = brute_force.manifest(
        [(*row, None, None, None)[:5] for row in rows]
    )
    actual = [
        (*row[:3], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    assert manifest.root == root and Counter(actual) == Counter(expected)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "x", ""),
        (2, "x", "-"),
        (3, "x", "Ａ"),
        (4, "x", "\U0001f600"),
        (5, "", "", "", 0),
    ]
    rows += [(None, "one of many", "en")] * 150
    return rows, build_manifest(with_conflicting_columns(documents(spark, rows)))


def test_ranks_match_sort_order_for_arbitrary_ids(spark):
    rng = random.Random(5)
    ids = [
        *range(-70, 9_000, 3),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
        -(2**63),
        2**63 - 1,
    ]
    rows = [(rng.choice("aab"), doc_id, 0) for doc_id in ids] + [
        ("a", None, 2),
        ("a", None, 1),
        ("b", 5_000, 7),
    ] * 2
    ranked_df = with_ranks(
        create_local_df(
            spark, "group string, doc_id bigint, tie int", rows
        ).repartition(4),
        "tie",
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2])
    )
    expected = [
        (*row, n)
        for group in "ab"
        for n, row in enumerate(row for row in sorted_rows if row[0] == group)
    ]
    assert count_row_occurrences(ranked_df) == Counter(expected)


def test_boundary_group_sizes_match_brute_force_without_sorting_by_id(
    spark, written_plans
):
    sizes = [1, 2, 3, 63, 64, 65, 129, 4_097, *[1] * 60]
    languages = [f"l{group}" for group, size in enumerate(sizes) for _ in range(size)]
    random.Random(6).shuffle(languages)
    rows = [
        (7 * n - 900, f"text {n}", lang, "web", n) for n, lang in enumerate(languages)
    ]
    manifest = build_manifest(documents(spark, rows))
    assert_matches_brute_force(manifest, rows)
    assert count_row_occurrences(manifest.groups, "value", "n_rows") == Counter(
        Counter(languages).items()
    )
    assert not [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "doc_id" in line and " ASC" in line
    ]


def test_edge_case_rows_match_brute_force(odd):
    rows, manifest = odd
    assert_matches_brute_force(manifest, rows)


def test_update_matches_full_rebuild_and_diff_lists_only_changed_rows(spark, odd):
    rows, old_manifest = odd
    upserts = [
        (1, "moved to another group", "en"),
        (77, None),
        (77, None),
        (-5, "new", "xx"),
    ]
    deletes_df = create_local_df(
        spark, "doc_id bigint", [(2,), (2,), (None,), (404,), (77,)]
    )
    new_manifest = update_manifest(
        old_manifest, with_conflicting_columns(documents(spark, upserts)), deletes_df
    )
    assert_matches_brute_force(
        new_manifest,
        [*(row for row in rows if row[0] not in (1, 2, None, -5)), *upserts],
    )

    old_counts, new_counts = (
        count_row_occurrences(manifest.leaves, "doc_id", "leaf")
        for manifest in (old_manifest, new_manifest)
    )
    assert count_row_occurrences(diff_manifests(old_manifest, new_manifest)) == {
        (*k, old_counts[k], new_counts[k]): 1
        for k in old_counts | new_counts
        if old_counts[k] != new_counts[k]
    }
    assert diff_manifests(new_manifest, new_manifest).isEmpty()


def test_merge_matches_manifest_of_combined_rows(spark, odd):
    rows, base_manifest = odd
    extra_rows = [rows[0], (3, "another text", "Ａ"), (6, "x", "new")]
    assert_matches_brute_force(
        merge_manifests(base_manifest, build_manifest(documents(spark, extra_rows))),
        rows + extra_rows,
    )
    for operation in (merge_manifests, diff_manifests):
        with pytest.raises(SettingsError):
            operation(base_manifest, replace(base_manifest, group_by="source"))


def test_single_row_root_equals_leaf_hash(spark):
    docs = documents(spark, [(1, "é", "en", None, 1)])
    manifest = build_manifest(docs)
    assert manifest.root == brute_force.sha256("1:1", "-", "2:en", "1:1", "2:é")
    assert count_row_occurrences(
        verify(docs, manifest), "verified", F.size("proof")
    ) == {(True, 0): 1}


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(documents(spark, []))
    assert manifest.root is None and manifest.proofs().isEmpty()
    assert count_row_occurrences(
        verify(documents(spark, [(1, "x")]), manifest), "verified", "folded_root"
    ) == {(False, None): 1}


def test_saved_manifest_detects_modified_added_and_missing_rows(spark, odd, tmp_path):
    rows, original_manifest = odd
    with pytest.raises(StorageError):
        Manifest.load(spark, str(tmp_path))
    original_manifest.save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    verified_df = verify(with_conflicting_columns(documents(spark, rows)), manifest)
    assert count_row_occurrences(verified_df, "verified", "folded_root", "held") == {
        (True, original_manifest.root, "theirs"): len(rows)
    }

    changed_rows = [(1, "x", None), (9001, ""), (77, "new")]
    modified_docs = documents(
        spark,
        [*(row for row in rows[:-1] if row[0] not in (1, 2, 9001)), *changed_rows],
    )
    unverified_by_id = {
        row.doc_id: row
        for row in verify(modified_docs, manifest).filter("not verified").collect()
    }
    assert set(unverified_by_id) == {1, 9001, 77} and unverified_by_id[77].proof is None
    modified_leaf = brute_force.row_leaf_hash(1, None, None, None, "x")
    assert unverified_by_id[1].folded_root == brute_force.root_from_proof(
        modified_leaf, unverified_by_id[1].proof
    )
    assert set(
        count_row_occurrences(
            count_differences(modified_docs, manifest), "doc_id", "n_listed", "n_held"
        )
    ) == {
        *((doc_id, 1, 0) for doc_id in (1, 2, 9001)),
        *((doc_id, 0, 1) for doc_id in (1, 77, 9001)),
        (None, 150, 149),
    }
