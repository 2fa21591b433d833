"""Exact Jaccard self-join on word shingles using count-vector R-trees, with connected-component grouping.

A single tree over the whole corpus would compare nearly all pairs, so the shingle sets are first
partitioned into overlapping candidate blocks without losing any similar pair:

1. Pruning: a text with too many shingles unique to it can't reach the threshold and is excluded.
2. Prefix filtering: two similar sets share one of their rarest shingles. All sets with such a shingle
   are assigned to the block of the smallest set among them.
3. Search and verification: each block is searched in cells of bounded size, with an R-tree per cell
   (``count_tree``), and the candidate pairs are verified against the full sets.

Unless ``all_links`` is set, near-duplicate groups are not expanded into all their pairs. The first pass emits
only each set's best candidate. Later passes cover all pairs that are still in different components, raising
the candidate limit each time until no results are truncated. Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError
from spotwatt.llm.batches import map_rows, with_computed_columns
from spotwatt.llm.components import connected_components
from spotwatt.llm.count_tree import (
    CountTree,
    Entries,
    count_vector,
    fold_vectors,
    group_count,
)
from spotwatt.llm.expressions import digest, row_key, text_or_empty
from spotwatt.llm.frames import AliasedFrame, stored
from spotwatt.operators.frames import join_dimension, union_by_name
from spotwatt.runtime import create_local_df

SHINGLE_WORDS = 5
THRESHOLD = 0.75
CELL_SIZE = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CANDIDATE_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class JaccardJoinResult:
    """Component memberships and similar pairs from a Jaccard self-join.

    ``members`` has ``doc_id``, ``n_shingles`` and ``component_id`` for each input row. ``links`` has ``doc_id``,
    ``other_id`` and ``similarity`` for verified pairs of distinct texts, each identified by its smallest id.
    The links span every component. With ``all_links`` they include every similar pair of distinct texts, and
    ``members`` also has ``n_links``, the number of other rows similar to each row, including exact duplicates.
    """

    members: DataFrame
    links: DataFrame


class _CellMember(NamedTuple):
    """A shingle set assigned to a cell as an indexed entry, a probe, or both."""

    cell: int
    node: int
    indexed: bool
    probing: bool
    size: int
    reach: int
    rank: int
    counts: bytes


def jaccard_join(
    docs: DataFrame,
    *,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    cell_size: int = CELL_SIZE,
    all_links: bool = False,
) -> JaccardJoinResult:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than ``shingle_words`` is a
    single shingle, and long texts are not truncated. ``component_id`` is the smallest id in the connected
    component. ``cell_size`` bounds the number of sets per tree. ``all_links`` is intended for audits: its cost
    grows with the number of similar pairs, though exact duplicates still count as one text. Neither option
    affects the components.

    A text that is null or has no words gets no links and forms its own component. Null ids are ignored when
    finding the smallest id. Duplicate rows are linked like any identical texts; sharing only an id creates no
    link. Empty input returns no rows, and other columns are ignored.
    """
    members, links = _run_similarity_join(
        docs, threshold, shingle_words, cell_size, all_links
    )
    count_columns = ["n_links"] if all_links else []
    return JaccardJoinResult(
        members.select("doc_id", "n_shingles", "component_id", *count_columns), links
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving the input columns.

    Null ids sort last, and ties are broken by a hash of the text. Texts without words form their own
    components. Rows with the same id and text are deduplicated to one.
    """
    aliased = AliasedFrame(docs)
    members, _ = _run_similarity_join(aliased.rows, threshold, shingle_words, cell_size)
    first_key = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    canonical_keys = members.groupBy("group").agg(first_key.alias("key")).select("key")
    rows = aliased.rows.withColumn("key", row_key()).join(
        canonical_keys, "key", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.to_json(F.struct("*"))))
    )
    return aliased.restore(rows.withColumn("place", row_number).filter("place = 1"))


def shingle_hashes(data: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a UTF-8 text."""
    words = data.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - shingle_words + 1, 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, min(shingle_words, len(words))):
        shingles = (shingles ^ (shingles >> np.uint64(31))) * _HASH_MULTIPLIER + hashes[
            offset : offset + n_shingles
        ]
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def _run_similarity_join(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    cell_size: int,
    all_links: bool = False,
) -> tuple[DataFrame, DataFrame]:
    if not 0 < threshold <= 1 or shingle_words < 1 or cell_size < 2:
        raise SettingsError(
            "the threshold must lie in (0, 1], shingles need a word and cells two sets"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    rows = stored(_with_shingles(docs, shingle_words, ratio), "shingles")
    nodes = (
        rows.filter("shingles is not null")
        .groupBy("digest", F.col("n_shingles").alias("size"), "shingles", "counts")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = stored(nodes, "sets")
    blocks = stored(_build_candidate_blocks(nodes, ratio), "neighbourhoods")
    if all_links:
        links, roots = _find_all_links(nodes, blocks, ratio, cell_size)
        rows = rows.join(_count_links(rows, nodes, links), "digest", "left").fillna(
            0, "n_links"
        )
    else:
        links, roots = _find_spanning_links(nodes, blocks, ratio, cell_size)

    root_digests = nodes.select(
        F.col("node").alias("root"), F.col("digest").alias("root_digest")
    )
    linked_nodes = roots.join(root_digests, "root").join(
        nodes.select("node", "digest"), "node"
    )
    group_key = F.when(
        F.col("n_shingles") > 0, F.coalesce("root_digest", "digest")
    ).otherwise(F.col("key"))
    with_roots = rows.join(
        linked_nodes.select("digest", "root_digest"), "digest", "left"
    )
    grouped = stored(
        with_roots.withColumn("group", group_key).drop(
            "digest", "root_digest", "shingles", "counts"
        ),
        "groups",
    )
    members = join_dimension(
        grouped,
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id")),
        ["group"],
    )
    other_ids = nodes.select(
        F.col("node").alias("other"), F.col("doc_id").alias("other_id")
    )
    doc_links = links.join(nodes.select("node", "doc_id"), "node").join(
        other_ids, "other"
    )
    return members, doc_links.select("doc_id", "other_id", "similarity")


def _with_shingles(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute ``n_shingles`` per row, plus ``shingles`` and ``counts`` unless it provably has no similar text.

    A text is pruned if more shingles are unique to it than the threshold allows. Counting only a fixed hash
    range, somewhat wider than that fraction, is enough to prune nearly all original texts; the rest remain
    candidates.
    """
    hash_cutoff = (
        int(min(Fraction(4, 3) * (1 - threshold) + Fraction(1, 50), 1) * (2**64 - 1))
        - 2**63
    )

    def sample_shingles(data: bytes) -> tuple[np.ndarray]:
        shingles = shingle_hashes(data, shingle_words)
        return (shingles[shingles <= hash_cutoff],)

    def compute_features(
        data: bytes, n_exclusive: int | None
    ) -> tuple[int, np.ndarray | None, bytes | None]:
        shingles = shingle_hashes(data, shingle_words)
        if len(shingles) == 0 or len(shingles) - (n_exclusive or 0) < threshold * len(
            shingles
        ):
            return len(shingles), None, None
        return len(shingles), shingles, count_vector(shingles)

    data = text_or_empty().cast("binary")
    rows = docs.select(
        "doc_id",
        row_key().alias("key"),
        data.alias("data"),
        F.xxhash64(data).alias("owner"),
    )
    exclusive_counts = (
        with_computed_columns(rows, sample_shingles, "shingles array<bigint>", "data")
        .select("owner", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("n_private"))
    )
    rows = rows.join(stored(exclusive_counts, "private"), "owner", "left").withColumn(
        "digest", digest("data")
    )
    schema = "n_shingles bigint, shingles array<bigint>, counts binary"
    return with_computed_columns(
        rows, compute_features, schema, "data", "n_private"
    ).drop("owner", "data", "n_private")


def _build_candidate_blocks(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``node`` to blocks (``hood``) so that similar sets share one, each within the other's ``reach``.

    With shingles ordered from rare to common, the overlap of two sets is bounded by the length of either suffix
    starting at their first shared shingle. That limits both the prefix in which this shingle can occur and the
    size of a matching set (``reach``). ``can_grow`` is true if that limit is at least the set's own size.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    postings = nodes.select("node", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("shingle"))
    )
    prefixes = (
        join_dimension(postings, shared_shingles, ["shingle"])
        .withColumn("left", suffix_length.cast("bigint"))
        .filter(F.col("left") * denominator >= F.col("size") * numerator)
        .selectExpr(
            "shingle",
            "node",
            "size",
            f"left * {numerator + denominator} div {numerator} - size as reach",
        )
    )
    prefixes = stored(prefixes, "rarest")
    smallest = prefixes.groupBy("shingle").agg(
        F.min(F.struct("size", "node")).alias("smallest"), F.count("*").alias("n")
    )
    return (
        join_dimension(prefixes, smallest.filter("n > 1"), ["shingle"])
        .filter("reach >= smallest.size")
        .groupBy(F.col("smallest.node").alias("hood"), "node")
        .agg(
            F.max("reach").alias("reach"), F.expr("bool_or(reach >= size) as can_grow")
        )
    )


def _find_spanning_links(
    nodes: DataFrame, blocks: DataFrame, threshold: Fraction, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return verified links that connect all similar sets, and the ``root`` of each linked non-root ``node``."""

    def find_roots(checked_pairs: DataFrame) -> DataFrame:
        return connected_components(
            checked_pairs.filter("similar").select("node", "other")
        )

    search = partial(_search, nodes, threshold)
    allowance = 1
    checked_pairs = _verify_candidates(
        search(_build_overlapping_cells(blocks, cell_size), allowance), nodes, threshold
    )
    roots = find_roots(checked_pairs)
    while True:
        allowance *= _CANDIDATE_GROWTH_FACTOR
        candidates = search(
            _build_exhaustive_cells(blocks, roots, cell_size), allowance
        )
        new_pairs = _verify_candidates(
            candidates.join(checked_pairs, ["node", "other"], "anti"), nodes, threshold
        )
        checked_pairs = union_by_name([checked_pairs, new_pairs])
        if not new_pairs.filter("similar").isEmpty():
            roots = find_roots(checked_pairs)
        if candidates.filter("has_more").isEmpty():
            return checked_pairs.filter("similar"), roots


def _find_all_links(
    nodes: DataFrame, blocks: DataFrame, threshold: Fraction, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Like ``_find_spanning_links``, but find every similar pair in one unlimited search with no known components."""
    cells = _build_exhaustive_cells(
        blocks,
        create_local_df(nodes.sparkSession, "node bigint, root bigint"),
        cell_size,
    )
    links = _verify_candidates(
        _search(nodes, threshold, cells, math.inf), nodes, threshold
    ).filter("similar")
    return links, connected_components(links.select("node", "other"))


def _count_links(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Count the other exact- and near-duplicate rows as ``n_links`` for the ``digest`` of each text with words."""
    row_counts = (
        rows.filter("n_shingles > 0").groupBy("digest").agg(F.count("*").alias("n"))
    )
    digests = nodes.select("node", "digest")
    symmetric_links = links.selectExpr(
        "stack(2, node, other, other, node) as (node, other)"
    )
    matches = join_dimension(
        symmetric_links,
        row_counts.join(digests, "digest").selectExpr("node as other", "n"),
        ["other"],
    )
    match_counts = (
        matches.groupBy("node").agg(F.sum("n").alias("n")).join(digests, "node")
    )
    link_counts = union_by_name(
        [
            row_counts.selectExpr("digest", "n - 1 as n"),
            match_counts.select("digest", "n"),
        ]
    )
    return stored(
        link_counts.groupBy("digest").agg(F.sum("n").alias("n_links")), "link-counts"
    )


def _search(
    nodes: DataFrame, threshold: Fraction, cells: DataFrame, allowance: float
) -> DataFrame:
    members = cells.join(nodes.select("node", "size", "counts"), "node").select(
        *_CellMember._fields
    )
    generate_pairs = partial(
        _generate_candidates, threshold=threshold, allowance=allowance
    )
    partitioned = members.repartition("cell").sortWithinPartitions("cell", "node")
    return stored(
        map_rows(
            partitioned, generate_pairs, "node bigint, other bigint, has_more boolean"
        ),
        "proposals",
    )


def _assign_chunk(n_chunks: Column, draw: int = 0) -> Column:
    return F.pmod(F.xxhash64("hood", "node", F.lit(draw)), n_chunks)


def _build_overlapping_cells(blocks: DataFrame, cell_size: int) -> DataFrame:
    """Build cells of linear total size, hashing each set of a large block into two to connect near-duplicates.

    The set that identifies the block is replicated to all its cells, which links pages to the template they extend.
    """
    sizes = blocks.groupBy("hood").agg(F.count("*").alias("n")).filter("n > 1")
    is_smallest = F.expr("node = hood")
    n_chunks = F.when(
        F.col("n") > cell_size, F.ceil(2 * F.col("n") / cell_size)
    ).otherwise(1)
    assigned_chunks = F.array_distinct(
        F.array(_assign_chunk(n_chunks), _assign_chunk(n_chunks, 1))
    )
    chunk = F.explode(
        F.when(is_smallest, F.sequence(F.lit(0), n_chunks - 1)).otherwise(
            assigned_chunks
        )
    )
    rank = F.when(is_smallest, -1).otherwise(F.col("node"))
    cell_columns = {
        "cell": F.xxhash64("hood", "chunk"),
        "indexed": F.lit(True),
        "probing": F.lit(True),
        "rank": rank,
    }
    return (
        join_dimension(blocks, sizes, ["hood"])
        .withColumn("chunk", chunk)
        .withColumns(cell_columns)
    )


def _build_exhaustive_cells(
    blocks: DataFrame, roots: DataFrame, cell_size: int
) -> DataFrame:
    """Build cells covering every pair in a block, unless both are in its largest component or neither ``can_grow``.

    Sets are indexed in chunks, and each chunk of sets outside that component probes every resulting tree. The
    smaller of two similar sets always has ``can_grow``, so in one pass those sets probe all sets, and in the other
    the rest probe only the ``can_grow`` sets. This avoids replicating pages to compare them with each other when
    all of them are too large, relative to their shared content, to match.
    """
    members = stored(
        blocks.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        ),
        "members",
    )
    unresolved_blocks = (
        members.groupBy("hood", "root")
        .agg(F.expr("count(*) as n"), F.expr("count_if(can_grow) as n_growing"))
        .groupBy("hood")
        .agg(
            *map(
                F.expr,
                [
                    "sum(n) as n",
                    "sum(n_growing) as n_growing",
                    "max(struct(n, root, n_growing)) as largest",
                ],
            )
        )
        .filter("largest.n < n")
    )
    outside_largest = F.col("root") != F.col("largest.root")
    can_grow = F.col("can_grow")

    def build_pass(
        pass_id: int,
        is_indexed: Column,
        n_indexed: str,
        is_probe: Column,
        n_probes: str,
    ) -> Column:
        n_trees, n_probe_chunks = (
            F.ceil(F.expr(count) / cell_size) for count in (n_indexed, n_probes)
        )

        def assign_cells(
            is_eligible: Column,
            n_cells: Column,
            cell_id: Callable[[Column], Column],
            probing: bool,
        ) -> Column:
            roles = [
                F.lit(not probing).alias("indexed"),
                F.lit(probing).alias("probing"),
            ]
            other_chunks = F.when(
                is_eligible & (n_trees > 0) & (n_probe_chunks > 0),
                F.sequence(F.lit(0), n_cells - 1),
            )
            return F.transform(
                F.coalesce(other_chunks, F.array()),
                lambda chunk: F.struct(cell_id(chunk).alias("cell"), *roles),
            )

        return F.concat(
            assign_cells(
                is_indexed,
                n_probe_chunks,
                lambda chunk: F.xxhash64(
                    "hood", F.lit(pass_id), _assign_chunk(n_trees), chunk
                ),
                False,
            ),
            assign_cells(
                is_probe,
                n_trees,
                lambda tree: F.xxhash64(
                    "hood", F.lit(pass_id), tree, _assign_chunk(n_probe_chunks)
                ),
                True,
            ),
        )

    assignments = F.concat(
        build_pass(
            0,
            F.lit(True),
            "n",
            outside_largest & can_grow,
            "n_growing - largest.n_growing",
        ),
        build_pass(
            1,
            can_grow,
            "n_growing",
            outside_largest & ~can_grow,
            "n - n_growing - largest.n + largest.n_growing",
        ),
    )
    rank = F.when(outside_largest, F.col("root")).otherwise(-1).alias("rank")
    return join_dimension(members, unresolved_blocks, ["hood"]).select(
        "node", "reach", rank, F.inline(assignments)
    )


def _generate_candidates(
    rows: Iterator[tuple], threshold: Fraction, allowance: float
) -> Iterator[tuple[int, int, bool]]:
    """Yield the top ``allowance`` candidate pairs for each probe in each cell, flagging truncated results."""
    for _, cell in groupby(
        map(_CellMember._make, rows), key=lambda member: member.cell
    ):
        members = sorted(cell, key=lambda member: member.size)
        for _, probe_group in groupby(
            (m for m in members if m.probing), key=lambda m: group_count(m.size)
        ):
            probes = list(probe_group)
            min_size, max_size = int(probes[0].size * threshold), max(
                probe.reach for probe in probes
            )
            max_rank = max(probe.rank for probe in probes)
            points = [
                m
                for m in members
                if m.indexed and min_size <= m.size <= max_size and m.rank < max_rank
            ]
            if not points:
                continue
            n_groups = group_count(min(probes[0].size, points[0].size))
            probe_idx, point_idx, scores = CountTree(_entries(points, n_groups)).search(
                _entries(probes, n_groups), threshold
            )
            order = np.lexsort((point_idx, -scores, probe_idx))
            probe_idx, point_idx, n_candidates = (
                probe_idx[order],
                point_idx[order],
                np.bincount(probe_idx).tolist(),
            )
            within_limit = (
                np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx)
                < allowance
            )
            for i, j in zip(
                probe_idx[within_limit].tolist(),
                point_idx[within_limit].tolist(),
                strict=True,
            ):
                yield *sorted((probes[i].node, points[j].node)), n_candidates[
                    i
                ] > allowance


def _entries(members: list[_CellMember], n_groups: int) -> Entries:
    fields = _CellMember._make(zip(*members, strict=True))
    return Entries(
        fold_vectors(fields.counts, fields.size, n_groups),
        *map(np.array, (fields.size, fields.reach, fields.rank)),
    )


def _verify_candidates(
    candidates: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each distinct pair's exact ``similarity`` and flag it as ``similar`` if it meets the threshold."""
    shingle_sets = nodes.select("node", "shingles")
    overlap = F.col("overlap")
    union = F.col("sizes") - F.col("overlap")
    pair_overlaps = (
        candidates.select("node", "other")
        .distinct()
        .join(shingle_sets, "node")
        .join(shingle_sets.toDF("other", "other_shingles"), "other")
        .withColumn(
            "overlap",
            F.size(F.array_intersect("shingles", "other_shingles")).cast("bigint"),
        )
        .withColumn(
            "sizes", F.size("shingles").cast("bigint") + F.size("other_shingles")
        )
    )
    is_similar = overlap * threshold.denominator >= union * threshold.numerator
    scored = pair_overlaps.select(
        "node",
        "other",
        (overlap / union).alias("similarity"),
        is_similar.alias("similar"),
    )
    return stored(scored, "pairs")
