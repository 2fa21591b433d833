"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark items' word n-grams are broadcast, and every document n-gram is checked
against them during the scan. Only hash matches are shuffled and then verified word for word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError
from spotwatt.llm.expressions import (
    ascii_lower,
    total_span_length,
    span_gaps,
    let,
    merge_spans,
    row_key,
    span,
    text_or_empty,
)
from spotwatt.llm.frames import AliasedFrame, stored

WINDOW_WORDS = 10
# This many hashes take about 200 MB. Larger sets fall back to a shuffle join.
MAX_BROADCAST_WINDOWS = 4_000_000

# Any non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` (merged, 0-based word spans) and the sorted matching ``item_ids``.

    ``items`` must have ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII characters,
    with A-Z lowercased. Each item yields n-grams of ``window`` words; a shorter item is a single n-gram.
    A document word counts as a hit if it falls within an occurrence of one of these n-grams.

    Null or empty text has no words in either input. Items with a null id produce hits but aren't listed, and
    duplicate items count once. Texts are never truncated. Duplicate rows get identical results, empty ``docs``
    yields no rows, and empty ``items`` yields no hits. Other columns pass through unless an output has the same name.
    """
    aliased = AliasedFrame(docs)
    return aliased.restore(
        _with_matches(aliased.rows, items, window, max_broadcast_windows),
        n_words=F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("bigint"),
        n_hit=total_span_length(F.col("hit_spans")),
        hit_spans=F.col("hit_spans"),
        item_ids=F.col("item_ids"),
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    *,
    remove: str = "documents",
    window: int = WINDOW_WORDS,
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Remove contaminated ``"documents"`` or ``"spans"``, preserving the input columns.

    See ``find_contamination`` for matching rules and edge cases. Removing a word also removes its trailing
    separators. Texts with no hits, including nulls, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise SettingsError(f"remove must be 'documents' or 'spans', not {remove!r}")
    aliased = AliasedFrame(docs)
    df = _with_matches(aliased.rows, items, window, max_broadcast_windows)
    is_clean = F.size("hit_spans") == 0
    if remove == "documents":
        return aliased.restore(df.filter(is_clean))
    return aliased.restore(
        df.withColumn(
            "text", F.when(is_clean, F.col("text")).otherwise(_remove_matched_spans())
        )
    )


def _tokenise() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram of ``length`` words, adding ``start``, ``gram`` and ``hash``."""
    last_start = F.size("words") - F.col("length")
    return (
        df.withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .withColumn("gram", F.slice("words", F.col("start") + 1, "length"))
        .withColumn("hash", F.xxhash64("gram"))
        .drop("words")
    )


def _with_matches(
    df: DataFrame, items: DataFrame, window: int, max_broadcast_windows: int
) -> DataFrame:
    if window < 1:
        raise SettingsError("a window needs at least one word")
    tokenised_items = items.select("item_id", _tokenise().alias("words"))
    nonempty_items = tokenised_items.withColumn(
        "length", F.least(F.size("words"), F.lit(window))
    ).filter("length > 0")
    item_ngrams = stored(
        _explode_ngrams(nonempty_items).select("hash", "gram", "item_id").distinct(),
        "windows",
    )
    n_ngrams, lengths = item_ngrams.agg(
        F.count("*"), F.collect_set(F.size("gram"))
    ).first()
    hashes = item_ngrams.select("hash")

    # Wrap the key in a lambda so that it is computed once per document rather than once per hit.
    tokenised_docs = df.select(
        let(row_key(), lambda key: key).alias("key"), _tokenise().alias("words")
    )
    doc_ngrams = _explode_ngrams(
        tokenised_docs.withColumn(
            "length", F.explode(F.lit(sorted(lengths)).cast("array<int>"))
        )
    )
    candidates = doc_ngrams.join(
        F.broadcast(hashes) if n_ngrams <= max_broadcast_windows else hashes,
        "hash",
        "left_semi",
    )
    hits = (
        candidates.join(item_ngrams, ["hash", "gram"])
        .groupBy("key")
        .agg(
            F.collect_set(span(F.col("start"), F.col("start") + F.col("length"))).alias(
                "hit_spans"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("hit_spans", merge_spans(F.col("hit_spans")))
    )
    joined = df.withColumn("key", row_key()).join(stored(hits, "hits"), "key", "left")
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
    )


def _remove_matched_spans() -> Column:
    def drop_hits(words: Column) -> Column:
        gaps = span_gaps(F.col("hit_spans"), F.size(words))
        return F.flatten(
            F.transform(
                gaps,
                lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
            )
        )

    with_separators = F.regexp_extract_all(
        "text", F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
    )
    return F.concat(
        F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
        F.array_join(let(with_separators, drop_hits), ""),
    )
