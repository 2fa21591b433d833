"""Document fingerprints: a Merkle tree over the paragraphs and sections of each text.

Two texts are equal if and only if their root hashes match. Otherwise, the trees alone locate the differences:
matching sections are skipped, and paragraphs are compared only within the rest. Two snapshots of a corpus can
therefore be compared without transferring, or even storing, their texts.

A paragraph is a line plus its trailing line breaks. A section ends at a blank line, before a heading, and after
any paragraph whose hash is in the lowest eighth of the hash range. This content-defined chunking also splits
unstructured text, at boundaries that are unaffected by insertions elsewhere.

Each paragraph also stores a 64-bit hash per sentence. These narrow down edits within changed paragraphs, which
matters for long texts with few line breaks. They are never used to decide whether texts are equal.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from itertools import accumulate, chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.batches import with_computed_columns
from spotwatt.llm.expressions import let
from spotwatt.llm.frames import AliasedFrame
from spotwatt.operators.frames import with_columns_evaluated_once

PARAGRAPH_PATTERN = r"[^\n]+[\r\n]*|[\r\n]+"
SENTENCE_PATTERN = r"[^.!?。！？]+[.!?。！？]*\s*|[.!?。！？]+\s*"
HEADING_MARK = "#"

# A paragraph whose hex digest sorts below this value ends a section.
_CLOSING_HASHES = "2"
_COMPARISON_SCHEMA = "likeness double, edits array<struct<old_start: int, old_end: int, new_start: int, new_end: int>>"

Tree = Mapping[str, Any]


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree, stored by level. Null is treated as empty text, with no sections or paragraphs.

    ``root``, ``sections`` and ``paragraphs`` are SHA-256 digests. ``section_ends`` holds the cumulative paragraph
    count at the end of each section, and ``lengths`` holds paragraph lengths in code points. ``sentences`` has one
    list per paragraph, alternating each sentence's hash and its length in code points.
    """

    def hash_children(children: Column) -> Column:
        return F.sha2(F.array_join(children, ""), 256)

    def hash_sentences(paragraph: Column) -> Column:
        sentences = F.regexp_extract_all(paragraph, F.lit(SENTENCE_PATTERN), 0)
        return F.flatten(
            F.transform(
                sentences,
                lambda sentence: F.array(F.xxhash64(sentence), F.length(sentence)),
            )
        )

    def build_tree(paragraphs: Column, leaves: Column) -> Column:
        def is_section_end(end: Column) -> Column:
            current = paragraphs[end - 1]
            following = F.get(paragraphs, end)
            has_delimiter = (
                current.endswith("\n\n")
                | current.endswith("\n\r\n")
                | following.startswith(HEADING_MARK)
            )
            return (
                following.isNull() | has_delimiter | (leaves[end - 1] < _CLOSING_HASHES)
            )

        def build_from_section_ends(ends: Column) -> Column:
            def hash_section(end: Column, i: Column) -> Column:
                start = F.coalesce(F.get(ends, i - 1), F.lit(0))
                return hash_children(F.slice(leaves, start + 1, end - start))

            lower_levels = [
                ends.alias("section_ends"),
                leaves.alias("paragraphs"),
                F.transform(paragraphs, lambda paragraph: F.length(paragraph)).alias(
                    "lengths"
                ),
                F.transform(paragraphs, hash_sentences).alias("sentences"),
            ]
            return let(
                F.transform(ends, hash_section),
                lambda sections: F.struct(
                    hash_children(sections).alias("root"),
                    sections.alias("sections"),
                    *lower_levels,
                ),
            )

        return let(
            F.filter(F.transform(leaves, lambda _, i: i + 1), is_section_end),
            build_from_section_ends,
        )

    def build_from_paragraphs(paragraphs: Column) -> Column:
        return let(
            F.transform(paragraphs, lambda para: F.sha2(para, 256)),
            lambda leaves: build_tree(paragraphs, leaves),
        )

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH_PATTERN), 0),
        build_from_paragraphs,
    )


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add each document's Merkle ``tree``, and its root hash as ``fingerprint``, without a shuffle.

    Null and empty texts have the same fingerprint. Texts of any length are hashed in full, in linear time.
    """
    aliased = AliasedFrame(docs)
    with_trees = with_columns_evaluated_once(aliased.rows, tree=merkle_tree("text"))
    return aliased.restore(with_trees, "tree", fingerprint=F.col("tree.root"))


def compare_trees(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Compare the trees in the named columns and add ``likeness`` and ``edits``, both null if either tree is null.

    An edit is a code point span in the old text and the span of the new text that replaces it. Either may be
    empty. Edits are sorted and cover whole sentences, and applying them all produces the new text. A moved
    paragraph appears as a deletion and an insertion. ``likeness`` is the fraction of both texts left unedited:
    1 only for equal texts, and 0 if they have no sentence in common.
    """
    aliased = AliasedFrame(pairs)
    compared = with_computed_columns(
        aliased.rows,
        _compare_tree_pair,
        _COMPARISON_SCHEMA,
        aliased.column(old),
        aliased.column(new),
    )
    return aliased.restore(compared, "likeness", "edits")


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify the change to each ``doc_id`` between two snapshots, which need only ``doc_id`` and ``tree``.

    ``change`` is ``added``, ``removed``, ``unchanged`` or ``edited``; edited rows also have ``likeness`` and
    ``edits``. Null ids match each other, and duplicate rows count once. If an id has multiple texts and they
    changed other than by exactly one replacing another, the change is ``ambiguous``.
    """
    combined = before.selectExpr("doc_id", "tree", "true as is_old").union(
        after.selectExpr("doc_id", "tree", "false")
    )
    versions = combined.groupBy("doc_id", "tree.root").agg(
        F.expr("bool_or(is_old) as was"),
        F.expr("bool_or(not is_old) as stays"),
        F.any_value("tree").alias("tree"),
    )
    per_doc = versions.groupBy("doc_id").agg(
        F.expr("bool_or(was) as was"),
        F.expr("bool_or(stays) as stays"),
        F.expr("count_if(not stays) as n_gone"),
        F.expr("count_if(not was) as n_come"),
        F.expr("any_value(tree) filter (where not stays) as old"),
        F.expr("any_value(tree) filter (where not was) as new"),
    )
    change = """case when not was then 'added' when not stays then 'removed' when n_gone + n_come = 0 then 'unchanged'
        when n_gone = 1 and n_come = 1 then 'edited' else 'ambiguous' end"""
    classified = per_doc.selectExpr(
        "doc_id",
        f"{change} as change",
        f"if({change} = 'edited', old, null) as old",
        "new",
    )
    return compare_trees(classified, "old", "new").drop("old", "new")


def _compare_tree_pair(
    old: Tree | None, new: Tree | None
) -> tuple[float | None, list[tuple[int, ...]] | None]:
    """Diff two trees top down. They are ordered by root hash so that tie-breaking doesn't depend on argument order."""
    if old is None or new is None:
        return None, None
    if old["root"] == new["root"]:
        return 1.0, []
    if old["root"] > new["root"]:
        similarity, inverse_edits = _compare_tree_pair(new, old)
        return similarity, [(*edit[2:], *edit[:2]) for edit in inverse_edits]
    old_offsets, new_offsets = (
        [0, *accumulate(tree["lengths"])] for tree in (old, new)
    )
    old_starts, new_starts = ([0, *tree["section_ends"]] for tree in (old, new))
    edits = []
    for old_sections, new_sections in _find_unmatched_ranges(
        old["sections"], new["sections"]
    ):
        old_base = old_starts[old_sections.start]
        new_base = new_starts[new_sections.start]
        leaves = (
            old["paragraphs"][old_base : old_starts[old_sections.stop]],
            new["paragraphs"][new_base : new_starts[new_sections.stop]],
        )
        for old_paras, new_paras in _find_unmatched_ranges(*leaves):
            old_hashes, old_bounds = _get_sentence_hashes(
                old, old_offsets, old_base + old_paras.start, old_base + old_paras.stop
            )
            new_hashes, new_bounds = _get_sentence_hashes(
                new, new_offsets, new_base + new_paras.start, new_base + new_paras.stop
            )
            for deleted, inserted in _find_unmatched_ranges(old_hashes, new_hashes):
                old_span = old_bounds[deleted.start], old_bounds[deleted.stop]
                edits.append(
                    (*old_span, new_bounds[inserted.start], new_bounds[inserted.stop])
                )
    n_unchanged = old_offsets[-1] - sum(end - start for start, end, *_ in edits)
    return 2 * n_unchanged / (old_offsets[-1] + new_offsets[-1]), edits


def _get_sentence_hashes(
    tree: Tree, offsets: Sequence[int], start: int, stop: int
) -> tuple[list[int], list[int]]:
    """Return the sentence hashes for a range of paragraphs, and the sentence boundary offsets in the text."""
    entries = list(chain.from_iterable(tree["sentences"][start:stop]))
    return entries[::2], list(accumulate(entries[1::2], initial=offsets[start]))


def _find_unmatched_ranges(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> Iterator[tuple[range, range]]:
    """Align two node sequences on a common subsequence and yield the unmatched (old, new) index ranges."""
    min_len = min(len(old), len(new))
    prefix_len = next((i for i in range(min_len) if old[i] != new[i]), min_len)
    suffix_len = next(
        (i for i in range(min_len - prefix_len) if old[-1 - i] != new[-1 - i]),
        min_len - prefix_len,
    )
    positions = defaultdict(deque)
    for i in range(prefix_len, len(new) - suffix_len):
        positions[new[i]].append(i)
    matches = [
        (i, positions[old[i]].popleft())
        for i in range(prefix_len, len(old) - suffix_len)
        if positions[old[i]]
    ]
    old_next = new_next = prefix_len
    for old_idx, new_idx in [
        *_longest_increasing_subsequence(matches),
        (len(old) - suffix_len, len(new) - suffix_len),
    ]:
        if (old_idx, new_idx) != (old_next, new_next):
            yield range(old_next, old_idx), range(new_next, new_idx)
        old_next, new_next = old_idx + 1, new_idx + 1


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    tails, predecessors = [], {}
    for pair in pairs:
        idx = bisect_left(tails, pair[1], key=lambda tail: tail[1])
        predecessors[pair] = tails[idx - 1] if idx else None
        tails[idx : idx + 1] = [pair]
    longest = tails[-1:]
    while longest and predecessors[longest[-1]]:
        longest.append(predecessors[longest[-1]])
    return longest[::-1]
