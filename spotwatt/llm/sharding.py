"""Partition documents into shards of equal byte size and similar metadata, using the leaves of a k-d tree.

Each document is a point with one coordinate per metadata column. A node is split along its widest
dimension at the byte-weighted median. Medians are found by iteratively refining histograms for all nodes
of a level at once, so only counts are shuffled and only one row per node is collected.

Ties are broken by the hash of the text, then by the hash of the ID and, for duplicate rows, their salt. This
lets a skewed source or a large group of duplicates be split like any other data, while identical texts with
identical metadata are separated only at a split boundary.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from spotwatt.errors import SettingsError
from spotwatt.llm.expressions import nested_literal, text_or_empty
from spotwatt.llm.frames import (
    SALT_GROUP_ROWS,
    AliasedFrame,
    compute_block_offsets,
    salt_duplicates,
    stored,
)
from spotwatt.operators.frames import with_columns_evaluated_once

DIMENSIONS = ("lang", "source", "n_chars")
ROWS_PER_FILE = 250_000

# A key packs the quantised coordinate (its cell) into the high bits and the tie-breakers into the low bits.
_CELLS, _TEXT_BITS, _ID_BITS = 2**20 - 1, 22, 20
_TIEBREAK_BITS = _TEXT_BITS + _ID_BITS
_MAX_KEY = 2**62
_BUCKETS = 1_024
# A median search has converged once its remaining range holds at most this fraction of one shard's bytes.
_TOLERANCE = 0.002
# Each shard's rows are numbered in blocks: the approximate maximum block size and the minimum block count.
_BLOCK_BYTES, _FEWEST_BLOCKS = 16 * 2**20, 128


@dataclass(frozen=True)
class _Split:
    """A node split. Points whose key along ``dimension`` is greater than ``cut`` go to the right child."""

    dimension: int = 0
    cut: int = _MAX_KEY


@dataclass(frozen=True)
class _MedianSearch:
    """Search state for a median between the keys ``low`` and ``high``, at ``wanted`` cumulative bytes from ``low``."""

    dimension: int
    low: int
    high: int
    wanted: float


def assign_shards(
    docs: DataFrame,
    *,
    target_bytes: int = 2**30,
    n_shards: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus a separator), ``shard`` and ``slot`` (gapless index in the shard).

    Uses ``n_shards`` shards if given, otherwise enough to bring each down to ``target_bytes``. Numeric and
    temporal dimensions are compared by value and other columns by hash, each normalised to its range in the
    corpus. Slots are based on a hash of ID and text, so each shard has a reproducible pseudo-random order.

    A null or empty text has size 1, and null or non-finite metadata sorts first. Documents are never split, so
    one larger than a shard leaves other shards undersized or empty. Rows with the same ID, text and metadata each
    get their own slot. They are assigned in salt groups of up to four rows, spaced a quarter of a shard apart.
    Empty input returns no rows. Other columns pass through unless an output column has the same name.
    """
    if target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise SettingsError(
            "the target bytes and the number of shards must be positive"
        )
    if not dimensions or not set(dimensions) <= set(docs.columns):
        raise SettingsError(
            f"the dimensions {list(dimensions)} must be one or more columns of the documents"
        )
    aliased = AliasedFrame(docs)
    text_hash = F.pmod(F.xxhash64("text"), 2**_TEXT_BITS)
    id_hash = F.pmod(F.xxhash64("doc_id", "lot"), 2**_ID_BITS)
    point_cols = {
        "size": F.octet_length(text_or_empty()).cast("bigint") + 1,
        "point": F.array(
            *(
                _coordinate(aliased.column(name), docs.schema[name].dataType)
                for name in dimensions
            )
        ),
        "tie": F.shiftleft(text_hash, _ID_BITS) + id_hash,
        "draw": F.xxhash64("doc_id", "text", "lot"),
    }
    salted_docs, points = salt_duplicates(aliased.rows, point_cols, "points")
    total_bytes, lows, highs = points.agg(
        F.sum("size"), *_bounding_box("point", len(dimensions))
    ).first()
    total_bytes = total_bytes or 1
    n_shards = n_shards or math.ceil(total_bytes / target_bytes)
    shard_bytes = total_bytes / n_shards

    keys = F.array(
        *(
            _split_key(dim, low, high)
            for dim, (low, high) in enumerate(zip(lows, highs, strict=True))
        )
    )
    levels, leaf_shards = _build_kd_tree(
        points.withColumn("keys", keys),
        len(dimensions),
        n_shards,
        _TOLERANCE * shard_bytes,
    )
    assignment_cols = {
        "shard": nested_literal(leaf_shards, "array<int>")[F.col("node")],
        "block": F.pmod(
            "draw", max(math.ceil(shard_bytes / _BLOCK_BYTES), _FEWEST_BLOCKS)
        ),
    }

    def assign_shard_and_block(df: DataFrame) -> DataFrame:
        return _assign_nodes(df.withColumn("keys", keys), levels).withColumns(
            assignment_cols
        )

    n_slots = F.sum("block_total").over(Window.partitionBy("shard"))
    block_offsets = compute_block_offsets(
        assign_shard_and_block(points), "shard", F.lit(1)
    ).withColumn("n_slots", n_slots)
    block_row_number = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy("draw", "point")
    )
    docs_with_offsets = assign_shard_and_block(salted_docs).join(
        stored(block_offsets, "blocks"), ["shard", "block"], "left"
    )
    # Rows in a salt group share a sort hash (``draw``), so they are adjacent. Round-robin striping spreads them out.
    stripe = f"(drawn % {SALT_GROUP_ROWS})"
    slot = f"{stripe} * (n_slots div {SALT_GROUP_ROWS}) + least({stripe}, n_slots % {SALT_GROUP_ROWS}) + drawn div {SALT_GROUP_ROWS}"
    indexed_docs = docs_with_offsets.withColumn(
        "drawn", F.col("block_start") + block_row_number - 1
    )
    return aliased.restore(indexed_docs, "size", "shard", slot=F.expr(slot))


def write_shards(
    sharded_docs: DataFrame, path: str, *, file_rows: int = ROWS_PER_FILE
) -> None:
    """Write the result of ``assign_shards`` to a new folder as Parquet, partitioned by shard.

    Each file holds ``file_rows`` consecutive slots in order, and a shard's last file holds the remainder. This
    lets many tasks write a large shard, and readers can restore the order by sorting files by their first slot.
    """
    if file_rows < 1:
        raise SettingsError("a file must hold at least one row")
    partitioned = sharded_docs.repartition(
        "shard", F.expr(f"slot div {file_rows}")
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.option("maxRecordsPerFile", file_rows).partitionBy(
        "shard"
    ).parquet(path)


def _coordinate(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return column.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return F.when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
    return F.when(column.isNotNull(), F.xxhash64(column).cast("double"))


def _split_key(dimension: int, low: float | None, high: float | None) -> Column:
    if low is None:
        return F.col("tie")
    normalised = (F.col("point")[dimension] / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
    cell = F.coalesce(F.floor(normalised * (_CELLS - 1)) + 1, F.lit(0))
    return F.shiftleft(cell, _TIEBREAK_BITS) + F.col("tie")


def _bounding_box(col_name: str, n_dimensions: int) -> list[Column]:
    return [
        F.array(*(agg_fn(F.col(col_name)[dim]) for dim in range(n_dimensions)))
        for agg_fn in (F.min, F.max)
    ]


def _assign_nodes(points: DataFrame, levels: Sequence[Sequence[_Split]]) -> DataFrame:
    """Traverse the tree and add each point's ``node``. The children of node n are 2n and 2n + 1."""

    def select_child(node: Column, level: Column) -> Column:
        return 2 * node + (
            F.col("keys")[level[node]["dimension"]] > level[node]["cut"]
        ).cast("int")

    splits = [[asdict(split) for split in level] for level in levels]
    tree = nested_literal(splits, "array<array<struct<dimension: int, cut: bigint>>>")
    return with_columns_evaluated_once(
        points, node=F.aggregate(tree, F.lit(0), select_child)
    )


def _build_kd_tree(
    points: DataFrame, n_dimensions: int, n_shards: int, tolerance_bytes: float
) -> tuple[list[list[_Split]], list[int]]:
    """Return the splits for each tree level and the shard for each leaf node.

    A node with an odd number of shards is split off-median, in proportion to its children's shard counts.
    """
    levels, node_shards = [], [range(n_shards)]
    while any(len(shards) > 1 for shards in node_shards):
        assigned_points = _assign_nodes(points, levels)
        left_counts = [math.ceil(len(shards) / 2) for shards in node_shards]
        bounding_boxes = assigned_points.groupBy("node").agg(
            F.sum("size"), *_bounding_box("keys", n_dimensions)
        )
        searches = {}
        for node, size, lows, highs in bounding_boxes.collect():
            if len(node_shards[node]) > 1:
                widths = [
                    (high >> _TIEBREAK_BITS) - (low >> _TIEBREAK_BITS)
                    for low, high in zip(lows, highs, strict=True)
                ]
                widest = widths.index(max(widths))
                searches[node] = _MedianSearch(
                    widest,
                    lows[widest],
                    highs[widest],
                    size * left_counts[node] / len(node_shards[node]),
                )
        splits = _weighted_medians(assigned_points, searches, tolerance_bytes)
        levels.append([splits.get(node, _Split()) for node in range(len(node_shards))])
        node_shards = [
            half
            for shards, n in zip(node_shards, left_counts, strict=True)
            for half in (shards[:n], shards[n:])
        ]
    return levels, [shards.start for shards in node_shards]


def _weighted_medians(
    points: DataFrame, searches: dict[int, _MedianSearch], tolerance_bytes: float
) -> dict[int, _Split]:
    """Narrow each search to its median's histogram bucket until it holds at most ``tolerance_bytes`` or one key."""
    splits = {}
    while searches:
        next_searches = {}
        for node, low, high, size, remaining_bytes in _median_buckets(
            points, searches
        ).collect():
            dimension = searches[node].dimension
            if size <= tolerance_bytes or low == high:
                splits[node] = _Split(
                    dimension, high if remaining_bytes >= size / 2 else low - 1
                )
            else:
                next_searches[node] = _MedianSearch(
                    dimension, low, high, remaining_bytes
                )
        searches = next_searches
    return splits


def _median_buckets(points: DataFrame, searches: dict[int, _MedianSearch]) -> DataFrame:
    search_structs = [
        asdict(searches[node]) if node in searches else None
        for node in range(max(searches) + 1)
    ]
    search = F.get(
        nested_literal(
            search_structs,
            "array<struct<dimension: int, low: bigint, high: bigint, wanted: double>>",
        ),
        "node",
    )
    histogram = (
        points.withColumn("search", search)
        .withColumn("key", F.get("keys", "search.dimension"))
        .filter("key between search.low and search.high")
        .withColumn(
            "bucket",
            F.expr(
                f"(key - search.low) div ((search.high - search.low) div {_BUCKETS} + 1)"
            ),
        )
        .groupBy("node", "search.wanted", "bucket")
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
        )
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("node").orderBy("bucket")
    ) - F.col("size")
    buckets = histogram.select(
        "node", "low", "high", "size", (F.col("wanted") - preceding_bytes).alias("rest")
    )
    return buckets.filter("rest > 0 and rest <= size")
