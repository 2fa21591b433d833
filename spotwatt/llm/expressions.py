"""Column expressions for text and spans, using only Spark built-in functions.

A span is a struct with a ``start`` and an exclusive ``end``, both 0-based.
"""

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a whitespace-delimited token.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

_SUM_BLOCK_SIZE = 128
_PAGE_SIZE = 1_024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation, e.g. per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, passed to Spark as a single JSON string regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def digest(value: Column | str) -> Column:
    """Return a 16-byte hash of a string or binary value, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def text_or_empty() -> Column:
    """Return the document's text, replacing null with an empty string."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Return a key derived from both the document id and text, so that duplicate texts don't create a hot key."""
    return digest(
        F.concat(
            F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
            F.lit("\n"),
            text_or_empty(),
        )
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def total(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def running_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SUM_BLOCK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(values, start, _SUM_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(F.transform(blocks, total), F.lit(0).cast("bigint")),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, _SUM_BLOCK_SIZE),
            ),
        )

    return F.flatten(let(let(numbers, split_into_blocks), scan_blocks))


def span(start: Column, end: Column, **fields: Column) -> Column:
    """Build a span struct with optional extra fields."""
    extra_fields = [value.alias(name) for name, value in fields.items()]
    return F.struct(
        start.cast("int").alias("start"), end.cast("int").alias("end"), *extra_fields
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping regex matches as code point spans, each with its matched ``value``.

    The pattern must not match the empty string.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(
            F.split(F.when(F.size(matches) > 0, text).otherwise(""), pattern),
            1,
            F.size(matches),
        )
        ends = running_sums(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: span(end - F.length(value), end, value=value),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently; a merged span ends wherever the next start exceeds the current end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts, merged_ends, lambda start, end: span(start, end)
        )

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted spans; n spans always produce n + 1 gaps."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length.cast("int"))
    return F.zip_with(starts, ends, lambda start, end: span(start, end))


def total_span_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    return total(spans["end"]) - total(spans["start"])


def split_into_pages(text: Column) -> Column:
    """Split text into fixed-size pages for ``paged_substring``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Extract a span from paged text. Unlike ``substring``, this doesn't scan all the preceding text."""
    first, last = (F.floor(offset / _PAGE_SIZE).cast("int") for offset in (start, end))
    return F.array_join(F.slice(pages, first + 1, last - first + 1), "").substr(
        start % _PAGE_SIZE + 1, end - start
    )
