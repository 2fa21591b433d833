"""Rank rows by id within each group without sorting, using rank queries on compressed bitmaps.

A group's ids form a bitmap split into 4,096-bit containers. A container stores only the non-zero words of its 64,
a presence mask identifying them, and the cumulative population count before each. Directories above the containers
hold each container's start offset. Ranking an id then takes two lookups and two population counts.

Bits are aggregated map-side, so the first shuffle moves only words. No task ever holds a whole group.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.llm.expressions import let
from spotwatt.llm.frames import stored
from spotwatt.operators.series import number_rows

# A word has 64 bits, a container 64 words, and a slot array 64 slots.
SLOT_BITS = 6
N_SLOTS = 2**SLOT_BITS
CONTAINER_BITS = 2 * SLOT_BITS
# One directory covers up to 2 ** 16 containers or child directories.
DIRECTORY_BITS = 16


def slot_array(index: Column | str, value: Column | str) -> Column:
    """Aggregate a group's values into an array ordered by slot (the low bits of ``index``), omitting empty slots."""
    entries = F.map_from_entries(
        F.collect_list(F.struct(F.pmod(index, F.lit(N_SLOTS)).cast("int"), value))
    )
    slots = F.sequence(F.lit(0), F.lit(N_SLOTS - 1))
    return let(
        entries,
        lambda slot_map: F.array_compact(
            F.transform(slots, lambda slot: slot_map[slot])
        ),
    )


def with_ranks(rows: DataFrame, tie: str) -> DataFrame:
    """Add ``position``, the zero-based row number by ``doc_id`` within each ``group``, which must not be null.

    The input is read more than once, so it should be materialised. A bitmap cannot represent null or duplicate
    ids. Null ids rank first, and ties are broken by the ``tie`` column; only containers with such ids
    fall back to a distributed sort.
    """
    min_container, max_container = (
        (value or 0) >> CONTAINER_BITS
        for value in rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    # Containers are numbered from 1; 0 is reserved for null ids.
    bucketed_df = rows.withColumn(
        "container",
        F.coalesce(
            F.shiftright("doc_id", CONTAINER_BITS) - min_container + 1, F.lit(0)
        ),
    )
    index_df = stored(
        _with_start_offsets(
            _build_containers(bucketed_df),
            "container",
            (max_container - min_container + 1).bit_length(),
        ),
        "bitmaps",
    )

    def compute_positions(
        containers_df: DataFrame, rank_func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        ranked_df = rank_func(bucketed_df.join(containers_df, ["group", "container"]))
        return ranked_df.select(*rows.columns, F.expr("start + rank as position"))

    fallback_df = index_df.filter("n_rows > n_ids").select(
        "group", "container", "start"
    )
    bitmap_ranked_df = compute_positions(
        index_df.filter("n_rows = n_ids"), _rank_by_bitmap
    )
    return (
        bitmap_ranked_df
        if fallback_df.isEmpty()
        else bitmap_ranked_df.union(
            compute_positions(fallback_df, lambda df: _rank_by_sort(df, tie))
        )
    )


def _bit_mask(index: str) -> str:
    """Return SQL for a single-bit mask at the position given by the low six bits of ``index``."""
    return f"shiftleft(1L, int({index} & {N_SLOTS - 1}))"


def _count_bits_below(bits: str, index: str) -> str:
    """Return SQL that counts a word's set bits below the position given by the low six bits of ``index``."""
    return f"bit_count({bits} & ~shiftleft(-1L, int({index} & {N_SLOTS - 1})))"


def _build_containers(bucketed_df: DataFrame) -> DataFrame:
    words_df = bucketed_df.groupBy(
        "group", "container", F.shiftright("doc_id", SLOT_BITS).alias("word")
    ).agg(
        F.expr(f"bit_or({_bit_mask('doc_id')}) as bits"), F.expr("count(*) as n_rows")
    )
    containers_df = words_df.groupBy("group", "container").agg(
        F.expr(f"bit_or({_bit_mask('word')}) as present"),
        slot_array(F.coalesce("word", F.lit(0)), "bits").alias("words"),
        F.expr("sum(n_rows) as n_rows"),
    )
    prefix_sums = "aggregate(words, array(0), (sums, bits) -> array_append(sums, element_at(sums, -1) + bit_count(bits)))"
    return containers_df.withColumn("counts", F.expr(prefix_sums)).withColumn(
        "n_ids", F.element_at("counts", -1)
    )


def _with_start_offsets(entries_df: DataFrame, key: str, key_bits: int) -> DataFrame:
    """Add ``start``, each group's exclusive prefix sum of ``n_rows`` by key, using as many levels as the keys need."""
    directory = f"{key}_directory"
    directory_df = entries_df.withColumn(directory, F.shiftright(key, DIRECTORY_BITS))
    local_offset = F.sum("n_rows").over(
        Window.partitionBy("group", directory).orderBy(key)
    ) - F.col("n_rows")
    if key_bits <= DIRECTORY_BITS:
        return directory_df.withColumn("start", local_offset).drop(directory)
    directory_df = stored(directory_df, "directory")
    totals_df = directory_df.groupBy("group", directory).agg(
        F.expr("sum(n_rows) as n_rows")
    )
    parent_offsets_df = _with_start_offsets(
        totals_df, directory, key_bits - DIRECTORY_BITS
    ).drop("n_rows")
    return (
        directory_df.join(parent_offsets_df, ["group", directory])
        .withColumn("start", F.col("start") + local_offset)
        .drop(directory)
    )


def _rank_by_bitmap(rows: DataFrame) -> DataFrame:
    slot = _count_bits_below("present", f"shiftright(doc_id, {SLOT_BITS})")
    return rows.withColumn(
        "rank",
        F.expr(f"counts[{slot}] + {_count_bits_below(f'words[{slot}]', 'doc_id')}"),
    )


def _rank_by_sort(rows: DataFrame, tie: str) -> DataFrame:
    """Rank rows within each container using a distributed sort.

    Unique row ids spread equal rows across range partitions. They are non-deterministic, so they are materialised.
    """
    with_ids_df = stored(
        rows.withColumn("serial", F.monotonically_increasing_id()), "crowded"
    )
    numbered_df = number_rows(with_ids_df, ["group", "doc_id", tie, "serial"], "number")
    offsets_df = numbered_df.groupBy("group", "container").agg(
        F.expr("min(number) as first_number")
    )
    return numbered_df.join(offsets_df, ["group", "container"]).withColumn(
        "rank", F.expr("number - first_number")
    )
