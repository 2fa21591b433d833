"""Merkle manifest for a dataset: a root hash that commits to every row, plus a short inclusion proof per row.

Each row is a leaf. Leaves are grouped (by language by default) and ordered by ``doc_id`` within each group. At
each level, adjacent pairs of nodes are hashed with SHA-256, and an unpaired last node is hashed alone, until one
node remains: the group's subroot. The subroots, ordered by group, are reduced to the root in the same way.

Leaf positions come from rank queries on id bitmaps, which avoids sorting the rows. A position maps to a 64-node
tile and a slot within it. Each tile computes six tree levels in a single row, and its root becomes a node of the
parent tile. Only leaf-level tiles are retained, each with its proof to the root, so the manifest size is linear
in the row count.

Merges, updates and diffs operate on digests only, so each text is read and hashed once.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError, StorageError
from spotwatt.llm.bitmap_rank import N_SLOTS, SLOT_BITS, slot_array, with_ranks
from spotwatt.llm.frames import AliasedFrame, stored
from spotwatt.operators.frames import (
    with_columns_evaluated_once,
    join_dimension,
    union_by_name,
)
from spotwatt.operators.series import number_rows
from spotwatt.runtime import write_parquet
from spotwatt.storage.files import HadoopFiles

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_HEADER_FILE = "manifest.json"
_TABLES = ("groups", "leaves", "tiles")
_DIGEST_COLUMNS = ("group", "doc_id", "leaf")
_TILE_ROOT_EXPR = "element_at(levels, -1)[0] as top"
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class Manifest:
    """Merkle tree over a dataset snapshot. Only ``root`` (None for an empty dataset) must be published and trusted.

    ``groups`` holds each group's ``value``, ``n_rows`` and ``subroot``. ``leaves`` holds each row's ``doc_id``,
    ``leaf`` and position. ``tiles`` holds the tree nodes used to build inclusion proofs.
    """

    root: str | None
    columns: tuple[str, ...]
    group_by: str
    groups: DataFrame
    leaves: DataFrame
    tiles: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "Manifest":
        """Load a saved manifest from a directory."""
        files = HadoopFiles(spark, directory)
        if not files.exists(f"{directory}/{_HEADER_FILE}"):
            raise StorageError(f"there is no complete manifest at {directory}")
        header = json.loads(files.read_text(f"{directory}/{_HEADER_FILE}"))
        tables = [spark.read.parquet(f"{directory}/{name}") for name in _TABLES]
        return cls(
            header["root"], tuple(header["columns"]), header["group_by"], *tables
        )

    def save(self, directory: str) -> None:
        """Write the manifest to a new directory. The header holds the root and is written last as a commit marker."""
        for name in _TABLES:
            write_parquet(getattr(self, name), f"{directory}/{name}")
        header = json.dumps(
            {"root": self.root, "columns": self.columns, "group_by": self.group_by},
            indent=1,
        )
        HadoopFiles(self.leaves.sparkSession, directory).write_text(
            f"{directory}/{_HEADER_FILE}", header
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, ``subroot`` and inclusion ``proof``.

        A proof has one step per level up to the root. Each step holds the sibling hash in ``left`` or ``right``;
        both are null for an unpaired node.
        """
        return _with_proofs(self.leaves, self.tiles).select(
            "doc_id", "leaf", "subroot", "proof"
        )


def leaf_hash(values: Sequence[Column]) -> Column:
    """Hash a row, encoding each value as ``<byte length>:<string value>``, or as ``-`` if it is null."""
    parts = []
    for text in (value.cast("string") for value in values):
        parts += [
            F.coalesce(F.concat(F.octet_length(text), F.lit(":")), F.lit("-")),
            text,
        ]
    return _digest(*parts)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["left"], node, step["right"])
    )


def build_manifest(
    docs: DataFrame, columns: Sequence[str] = LEAF_COLUMNS, group_by: str = "lang"
) -> Manifest:
    """Build a manifest over ``columns`` in a single pass. The result is independent of row order and file layout.

    Null forms its own group and sorts first; other groups sort by their UTF-8 bytes. Null and empty values hash
    differently, and texts are never truncated. Every row becomes a leaf, including duplicates: null ids sort
    first, and ties on id are broken by digest. Other columns are ignored.
    """
    return _build_from_digests(_row_digests(docs, columns, group_by), columns, group_by)


def merge_manifests(first: Manifest, *others: Manifest) -> Manifest:
    """Merge the manifests of several datasets, such as the crawls of a corpus, without deduplicating rows."""
    _require_comparable(first, *others)
    digests = union_by_name(
        manifest.leaves.select(*_DIGEST_COLUMNS) for manifest in (first, *others)
    )
    return _build_from_digests(digests, first.columns, first.group_by)


def update_manifest(
    manifest: Manifest, upserts: DataFrame, deletes: DataFrame | None = None
) -> Manifest:
    """Apply upserts and deletes to a manifest. The result matches a full rebuild without rereading unchanged rows.

    ``upserts`` replace all existing rows with the same id, regardless of group. Existing rows whose ``doc_id`` is
    in ``deletes`` are dropped. Null is treated as a regular id, and deleting an unknown id is a no-op.
    """
    added = stored(
        _row_digests(upserts, manifest.columns, manifest.group_by), "upserts"
    )
    changed_ids = union_by_name(
        df.select(_id_key().alias("id")) for df in (added, deletes) if df is not None
    ).distinct()
    unchanged = join_dimension(
        manifest.leaves.withColumn("id", _id_key()), changed_ids, ["id"], "left_anti"
    )
    return _build_from_digests(
        union_by_name([unchanged.select(*_DIGEST_COLUMNS), added]),
        manifest.columns,
        manifest.group_by,
    )


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``n_old`` and ``n_new`` for rows whose counts differ between two manifests.

    Groups with matching subroots are skipped, as are tiles with matching roots. An edit therefore compares only
    its own tile, while an insertion also compares all later tiles in its group.
    """
    _require_comparable(old, new)

    def get_changed_tile_leaves(manifest: Manifest, other: Manifest) -> DataFrame:
        subroots = other.tiles.filter("tile = 0").select("group", "subroot")
        candidates = manifest.tiles.join(
            subroots, subroots.columns, "left_anti"
        ).selectExpr("group", "tile", _TILE_ROOT_EXPR)
        changed_tiles = candidates.join(
            other.tiles.selectExpr("group", "tile", _TILE_ROOT_EXPR),
            candidates.columns,
            "left_anti",
        )
        tiled_leaves = manifest.leaves.withColumn(
            "tile", F.shiftright("position", SLOT_BITS)
        )
        return tiled_leaves.join(changed_tiles, ["group", "tile"], "left_semi")

    return _find_count_mismatches(
        n_old=get_changed_tile_leaves(old, new), n_new=get_changed_tile_leaves(new, old)
    )


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row independently against the manifest and add the results as columns.

    ``leaf``, ``subroot`` and ``proof`` come from the manifest entry with the same content, falling back to one
    with the same id. ``folded_root`` is computed from the row's current content and that proof, and ``verified``
    is true if it equals the manifest root. Rows with an unknown id get nulls and fail verification. Inclusion
    proofs cannot detect duplicate or missing rows; use ``count_differences`` for that.
    """
    aliased = AliasedFrame(docs)
    hashed = aliased.rows.withColumns(
        {
            "held": leaf_hash([aliased.column(name) for name in manifest.columns]),
            "id": _id_key(),
        }
    )

    def build_leaf_lookup(key: Column, name: str) -> DataFrame:
        return manifest.leaves.groupBy(key.alias(name)).agg(
            F.expr(f"min(struct(group, position, leaf)) as by_{name}")
        )

    matched = join_dimension(
        hashed, build_leaf_lookup(F.col("leaf"), "held"), ["held"], "left"
    )
    matched = join_dimension(
        matched, build_leaf_lookup(_id_key(), "id"), ["id"], "left"
    )
    positioned = matched.withColumn("listed", F.coalesce("by_held", "by_id")).select(
        *hashed.columns, "listed.*"
    )
    with_roots = with_columns_evaluated_once(
        _with_proofs(positioned, manifest.tiles),
        folded_root=compute_root_from_proof("held", "proof"),
    )
    verified = F.coalesce(F.col("folded_root") == F.lit(manifest.root), F.lit(False))
    return aliased.restore(
        with_roots, "leaf", "subroot", "proof", "folded_root", verified=verified
    )


def count_differences(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``n_listed`` (manifest) and ``n_held`` (``docs``) for rows whose counts differ."""
    return _find_count_mismatches(
        n_listed=manifest.leaves,
        n_held=_row_digests(docs, manifest.columns, manifest.group_by),
    )


def _row_digests(docs: DataFrame, columns: Sequence[str], group_by: str) -> DataFrame:
    aliased = AliasedFrame(docs)
    # The prefix makes the join key null-safe and sorts null before every other value.
    group_key = F.coalesce(
        F.concat(F.lit(":"), aliased.column(group_by).cast("string")), F.lit("-")
    )
    return aliased.rows.select(
        group_key.alias("group"),
        F.col("doc_id").cast("bigint"),
        leaf_hash([aliased.column(name) for name in columns]).alias("leaf"),
    )


def _build_from_digests(
    digests: DataFrame, columns: Sequence[str], group_by: str
) -> Manifest:
    leaves = stored(with_ranks(stored(digests, "digests"), tie="leaf"), "leaves")
    group_sizes = number_rows(
        leaves.groupBy("group").agg(F.expr("count(*) as n_rows")), ["group"]
    )
    n_groups, max_group_size = group_sizes.agg(F.count("*"), F.max("n_rows")).first()

    group_levels = _build_tile_levels(
        leaves.selectExpr("group", "position", "leaf as node"), max_group_size or 0
    )
    groups = stored(
        group_sizes.join(
            group_levels[-1].selectExpr("group", "top as subroot"), "group"
        ),
        "subroots",
    )
    subroots = groups.selectExpr(
        "'' as group", "position", "subroot as node", "group as own_group"
    )
    root_levels = _build_tile_levels(subroots, n_groups)
    root = root_levels[-1].agg(F.max("top")).first()[0]

    root_proof = root_levels[-1].selectExpr(
        "group", "top as subroot", f"cast(array() as {_PROOF_SCHEMA}) as beyond"
    )
    subroot_proofs = _with_proofs(subroots, _propagate_proofs(root_levels, root_proof))
    tiles = _propagate_proofs(
        group_levels,
        subroot_proofs.selectExpr(
            "own_group as group", "node as subroot", "proof as beyond"
        ),
    )
    group_summary = groups.selectExpr(
        "if(group = '-', null, substring(group, 2)) as value", "n_rows", "subroot"
    )
    return Manifest(
        root, tuple(columns), group_by, group_summary, leaves, stored(tiles, "tiles")
    )


def _find_count_mismatches(**sides: DataFrame) -> DataFrame:
    """Count each (``doc_id``, ``leaf``) pair in two named DataFrames and return the pairs whose counts differ."""
    combined = union_by_name(
        df.select("doc_id", "leaf", F.lit(name).alias("side"))
        for name, df in sides.items()
    )
    counts = combined.groupBy("doc_id", "leaf").agg(
        *(F.count_if(F.col("side") == name).alias(name) for name in sides)
    )
    return counts.filter(" <> ".join(sides))


def _require_comparable(*manifests: Manifest) -> None:
    if len({(manifest.columns, manifest.group_by) for manifest in manifests}) > 1:
        raise SettingsError("the manifests differ in their columns or their groups")


def _digest(*parts: Column) -> Column:
    """Return the hex SHA-256 digest of the concatenated non-null parts."""
    return F.sha2(F.concat_ws("", *parts), 256)


def _id_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))


def _build_tile_levels(nodes: DataFrame, max_group_size: int) -> list[DataFrame]:
    """Build and materialise tile levels bottom-up until each group is reduced to a single tile."""

    def append_parent_level(levels: Column, height: Column) -> Column:
        left_indices = F.sequence(F.lit(0), F.size(levels[height]) - 1, F.lit(2))
        return F.array_append(
            levels,
            F.transform(
                left_indices,
                lambda i: _digest(levels[height][i], F.get(levels[height], i + 1)),
            ),
        )

    # A partial first tile is the only one on its level, so it stops at one node. All others reduce to full height.
    width = F.when(F.col("tile") > 0, N_SLOTS).otherwise(F.size("slots"))
    heights = F.filter(
        F.lit(list(range(SLOT_BITS))), lambda height: F.pow(2, height) < width
    )
    levels = F.aggregate(
        heights, F.array("slots").cast("array<array<string>>"), append_parent_level
    )
    by_tile = nodes.groupBy("group", F.shiftright("position", SLOT_BITS).alias("tile"))
    reduced = with_columns_evaluated_once(
        by_tile.agg(slot_array("position", "node").alias("slots")), levels=levels
    )
    tiles = stored(
        reduced.selectExpr("group", "tile", "levels", _TILE_ROOT_EXPR), "tiles"
    )
    if max_group_size <= N_SLOTS:
        return [tiles]
    tile_roots = tiles.selectExpr("group", "tile as position", "top as node")
    return [
        tiles,
        *_build_tile_levels(tile_roots, (max_group_size + N_SLOTS - 1) // N_SLOTS),
    ]


def _propagate_proofs(
    levels: Sequence[DataFrame], subroot_proofs: DataFrame
) -> DataFrame:
    """Propagate proofs top-down, returning leaf-level tiles with their ``subroot`` and proof to the root (``beyond``)."""
    tiles = levels[-1].join(subroot_proofs, "group")
    for child_tiles in reversed(levels[:-1]):
        child_nodes = child_tiles.selectExpr(
            "group", "tile as position", "levels as own_levels"
        )
        child_proofs = _with_proofs(child_nodes, tiles)
        tiles = child_proofs.selectExpr(
            "group",
            "position as tile",
            "own_levels as levels",
            "subroot",
            "proof as beyond",
        )
    return tiles.select("group", "tile", "levels", "subroot", "beyond")


def _with_proofs(nodes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add each node's ``subroot`` and ``proof``, looked up by ``group`` and ``position``."""

    def build_proof_step(level: Column, height: Column) -> Column:
        index = F.call_function(
            "shiftright", (F.col("position") % N_SLOTS).cast("int"), height
        )
        sibling = F.get(level, index.bitwiseXOR(1))
        return F.struct(
            F.when(index % 2 == 1, sibling).alias("left"),
            F.when(index % 2 == 0, sibling).alias("right"),
        )

    tiled_nodes = nodes.withColumn("tile", F.shiftright("position", SLOT_BITS)).join(
        tiles, ["group", "tile"], "left"
    )
    local_proof = F.slice(
        F.transform("levels", build_proof_step), 1, F.size("levels") - 1
    )
    return with_columns_evaluated_once(
        tiled_nodes, proof=F.concat(local_proof, "beyond")
    ).select(*nodes.columns, "subroot", "proof")
