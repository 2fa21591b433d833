"""Exact substring deduplication, using a partitioned suffix array built with prefix-free parsing.

1. Parse each distinct text into phrases and count the phrases across the corpus.
2. Prune windows that fully contain a unique phrase, since they can't repeat. This rules out most of a corpus
   without shuffling its text. Split the remaining candidate spans into one piece per phrase.
3. Deduplicate the pieces, so the cost scales with the distinct content however repetitive the text is.
4. Partition the pieces by trigger, since identical windows begin with the same one. Each task combines the
   suffix arrays of its dictionary and its parse, in which identical windows are adjacent.
5. Salt hot triggers that have too many pieces for one task. Their distinct windows are then compared across
   tasks by fingerprint, as are the rare windows that contain no trigger.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError
from spotwatt.llm.batches import map_rows, with_computed_columns
from spotwatt.llm.expressions import (
    total_span_length,
    digest,
    span_gaps,
    merge_spans,
    span,
    text_or_empty,
)
from spotwatt.llm.frames import AliasedFrame, stored
from spotwatt.llm.prefix_free import (
    NO_TRIGGER,
    TRIGGER_BYTES,
    parse,
    pieces,
    sort_windows,
)
from spotwatt.operators.frames import join_dimension, union_by_name

# Matches an incomplete UTF-8 sequence at the start or end of a byte string.
_PARTIAL_UTF8_PATTERN = (
    r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


class _Piece(NamedTuple):
    """Consecutive windows of a text. If ``scattered`` is true, identical windows may be in another bucket."""

    bucket: int
    scattered: bool
    text_id: int
    start: int
    trigger_at: int
    data: bytes


def remove_repeats(
    docs: DataFrame, *, min_bytes: int = 400, modulus: int = 48, sort_bytes: int = 2**20
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges), ``kept_bytes`` and ``kept_text``,
    which omits partial UTF-8 characters. All occurrences are removed, including overlapping ones within a
    document. Matches never cross document boundaries and are evaluated on the original input. ``modulus`` is the
    mean distance between triggers, and a task sorts about ``sort_bytes`` at a time; neither affects the result.

    A null text is treated as empty, but its ``kept_text`` is null. Texts shorter than ``min_bytes`` are always
    kept, and long texts are searched in full. Duplicate rows count as repeats. Empty input returns no rows.
    Other columns pass through unless an output column has the same name.
    """
    if min_bytes < TRIGGER_BYTES or modulus < 2 or sort_bytes < 1:
        raise SettingsError(
            f"min_bytes must be at least {TRIGGER_BYTES}, modulus at least 2 and sort_bytes positive"
        )
    aliased = AliasedFrame(docs)
    rows = aliased.rows.withColumn("data", text_or_empty().cast("binary")).withColumn(
        "digest", digest("data")
    )
    texts = stored(
        _parse_phrases(rows.filter(F.length("data") >= min_bytes), modulus), "parse"
    )
    candidate_spans = stored(_find_candidate_spans(texts, min_bytes), "stretches")
    occurrences = stored(
        _split_into_pieces(rows, candidate_spans, min_bytes, modulus), "pieces"
    )

    duplicate_text_spans = texts.filter("copies > 1").select(
        "text_id", F.lit(0).alias("start"), F.col("size").alias("end")
    )
    repeated_spans = (
        union_by_name(
            [
                duplicate_text_spans,
                _find_repeated_windows(occurrences, min_bytes, modulus, sort_bytes),
            ]
        )
        .groupBy("text_id")
        .agg(F.collect_list(span(F.col("start"), F.col("end"))).alias("spans"))
        .join(texts.select("text_id", "digest"), "text_id")
        .select("digest", merge_spans(F.col("spans")).alias("runs"))
    )
    joined = rows.drop("data").join(stored(repeated_spans, "repeats"), "digest", "left")
    data = text_or_empty().cast("binary")
    removed_spans = F.coalesce("runs", F.array())
    kept_segments = F.transform(
        span_gaps(removed_spans, F.length("data")),
        lambda gap: _slice_bytes(gap).cast("string"),
    )
    trimmed_segments = F.transform(kept_segments, _trim_partial_characters)
    return aliased.restore(
        joined.withColumn("data", data),
        n_bytes=F.length("data").cast("bigint"),
        n_removed=total_span_length(removed_spans),
        removed_spans=removed_spans,
        kept_bytes=F.array_join(kept_segments, "").cast("binary"),
        kept_text=F.when(F.col("runs").isNull(), F.col("text")).otherwise(
            F.array_join(trimmed_segments, "")
        ),
    )


def _slice_bytes(part: Column) -> Column:
    return F.col("data").substr(part["start"] + 1, part["end"] - part["start"])


def _trim_partial_characters(part: Column) -> Column:
    """Trim partial UTF-8 characters from both ends.

    Latin-1 maps each byte to one character, which lets the regex match raw bytes.
    """
    trimmed = F.regexp_replace(
        F.decode(part.cast("binary"), "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
    )
    return F.encode(trimmed, "ISO-8859-1").cast("string")


def _parse_phrases(rows: DataFrame, modulus: int) -> DataFrame:
    """Return one row per distinct text, with its ``text_id``, ``size``, ``copies``, ``triggers`` and ``phrases``."""
    parse_schema = "triggers array<int>, phrases array<bigint>"
    texts = rows.select("digest", "data", F.length("data").alias("size"))
    return (
        with_computed_columns(
            texts, partial(parse, modulus=modulus), parse_schema, "data"
        )
        .groupBy("digest", "size", "triggers", "phrases")
        .agg(F.count("*").alias("copies"))
        .withColumn("text_id", F.monotonically_increasing_id())
    )


def _find_candidate_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Find each text's candidate spans (``stretches``), whose windows contain no complete unique phrase.

    A span covers the windows that start after the start of one unique phrase and no later than the start of
    the next, so no window belongs to two spans.
    """
    unique_phrases = (
        texts.select(
            "text_id", "triggers", F.posexplode("phrases").alias("n", "phrase")
        )
        .selectExpr(
            "phrase",
            "text_id",
            "triggers[n] as start",
            f"triggers[n + 1] + {TRIGGER_BYTES} as end",
        )
        .groupBy("phrase")
        .agg(
            F.count("*").alias("n"),
            *(F.min(name).alias(name) for name in ("text_id", "start", "end")),
        )
        .filter("n = 1")
    )
    end_sentinels = texts.selectExpr("text_id", "size as start", "size + 1 as end")
    span_start = (
        F.lag("start", 1, -1).over(Window.partitionBy("text_id").orderBy("start")) + 1
    )
    span_end = F.least(F.col("end") - 1, F.col("start") + min_bytes)
    return (
        union_by_name([unique_phrases.select(*end_sentinels.columns), end_sentinels])
        .select("text_id", span(span_start, span_end).alias("stretch"))
        .filter(F.col("stretch.end") - F.col("stretch.start") >= min_bytes)
        .groupBy("text_id")
        .agg(F.collect_list("stretch").alias("stretches"))
        .join(texts.select("text_id", "digest"), "text_id")
    )


def _split_into_pieces(
    rows: DataFrame, candidate_spans: DataFrame, min_bytes: int, modulus: int
) -> DataFrame:
    def split_excerpts(
        records: Iterator[tuple[int, int, bytes]],
    ) -> Iterator[tuple[int, int, int, bytes]]:
        for text_id, start, data in records:
            for offset, trigger_at, piece in pieces(data, min_bytes, modulus):
                yield text_id, start + offset, trigger_at, piece

    excerpts = F.transform(
        "stretches",
        lambda part: F.struct(part["start"].alias("start"), _slice_bytes(part)),
    )
    distinct_excerpts = (
        rows.select("digest", "data")
        .join(candidate_spans, "digest")
        .select("text_id", F.inline(excerpts))
        .distinct()
    )
    return map_rows(
        distinct_excerpts,
        split_excerpts,
        "text_id bigint, start int, trigger_at int, data binary",
    )


def _find_repeated_windows(
    occurrences: DataFrame, min_bytes: int, modulus: int, sort_bytes: int
) -> DataFrame:
    """Return spans, by ``text_id``, that together cover exactly the windows that occur more than once."""
    trigger = F.col("data").substr(F.col("trigger_at") + 1, F.lit(TRIGGER_BYTES))
    distinct_pieces = (
        occurrences.groupBy("data", "trigger_at")
        .agg(
            F.count("*").alias("n"), F.min(F.struct("text_id", "start")).alias("first")
        )
        .select(
            "first.*",
            "trigger_at",
            "data",
            "n",
            F.length("data").alias("size"),
            digest("data").alias("piece"),
        )
        .withColumn(
            "bucket",
            F.xxhash64(
                F.when(F.col("trigger_at") == NO_TRIGGER, F.col("data")).otherwise(
                    trigger
                )
            ),
        )
    )
    distinct_pieces = stored(distinct_pieces, "distinct-pieces")
    piece_spans = occurrences.withColumns(
        {"end": F.col("start") + F.length("data"), "piece": digest("data")}
    )
    duplicate_piece_spans = piece_spans.join(
        distinct_pieces.filter("n > 1"), "piece", "left_semi"
    )

    hot_buckets = (
        distinct_pieces.groupBy("bucket")
        .agg(F.ceil(F.sum("size") / sort_bytes).alias("parts"))
        .filter("parts > 1")
    )
    salted = distinct_pieces.join(
        stored(hot_buckets, "hot-triggers"), "bucket", "left"
    ).withColumns(
        {
            "bucket": F.xxhash64("bucket", F.pmod(F.xxhash64("piece"), "parts")),
            "scattered": F.col("parts").isNotNull()
            | (F.col("trigger_at") == NO_TRIGGER),
        }
    )
    partitioned = (
        salted.select(*_Piece._fields)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "text_id", "start")
    )
    compare = partial(
        _compare_in_batches, min_bytes=min_bytes, modulus=modulus, sort_bytes=sort_bytes
    )
    windows = stored(
        map_rows(
            partitioned,
            compare,
            "text_id bigint, start int, end int, fingerprint binary",
        ),
        "windows",
    )
    unresolved_windows = windows.filter("fingerprint is not null")
    duplicate_fingerprints = (
        unresolved_windows.groupBy("fingerprint").count().filter("count > 1")
    )
    cross_task_matches = join_dimension(
        unresolved_windows, duplicate_fingerprints, ["fingerprint"], "left_semi"
    )
    repeated_span_dfs = [
        duplicate_piece_spans,
        windows.filter("fingerprint is null"),
        cross_task_matches,
    ]
    return union_by_name(
        spans.select("text_id", "start", "end") for spans in repeated_span_dfs
    )


def _compare_in_batches(
    rows: Iterator[tuple], min_bytes: int, modulus: int, sort_bytes: int
) -> Iterator[tuple]:
    """Sort and compare pieces in batches of about ``sort_bytes``, never splitting a bucket across batches."""
    batch, batch_bytes = [], 0
    for piece in map(_Piece._make, rows):
        if batch_bytes >= sort_bytes and piece.bucket != batch[-1].bucket:
            yield from _compare_batch(batch, min_bytes, modulus)
            batch, batch_bytes = [], 0
        batch.append(piece)
        batch_bytes += len(piece.data)
    if batch:
        yield from _compare_batch(batch, min_bytes, modulus)


def _compare_batch(
    batch: list[_Piece], min_bytes: int, modulus: int
) -> Iterator[tuple]:
    """Yield runs of repeated windows, then one fingerprinted span per distinct window of the ``scattered`` pieces."""
    data = [piece.data for piece in batch]
    trigger_offsets = [piece.trigger_at for piece in batch]
    piece_indices, offsets, equals_previous = sort_windows(
        data, trigger_offsets, min_bytes, modulus
    )
    stride = int(offsets.max()) + 2
    repeated = np.sort(
        (piece_indices * stride + offsets)[
            equals_previous | np.roll(equals_previous, -1)
        ]
    )
    run_starts = repeated[np.diff(repeated, prepend=-2) != 1]
    run_ends = repeated[np.diff(repeated, append=-2) != 1]
    for first, last in zip(run_starts.tolist(), run_ends.tolist(), strict=True):
        piece = batch[first // stride]
        yield piece.text_id, piece.start + first % stride, piece.start + last % stride + min_bytes, None

    is_unresolved = (
        ~equals_previous & np.array([piece.scattered for piece in batch])[piece_indices]
    )
    for index, offset in zip(
        piece_indices[is_unresolved].tolist(),
        offsets[is_unresolved].tolist(),
        strict=True,
    ):
        piece = batch[index]
        fingerprint = xxhash.xxh3_128_digest(piece.data[offset : offset + min_bytes])
        yield piece.text_id, piece.start + offset, piece.start + offset + min_bytes, fingerprint
