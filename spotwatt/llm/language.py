"""Compression-based language identification.

Each language is modelled by a zstandard raw-content dictionary of plain sample text. A document is
compressed with each dictionary and assigned the language with the smallest output. The prediction is
rejected if the margin over the second best is too small, as with mixed or unknown languages.
"""

from collections.abc import Mapping
from functools import cached_property
from itertools import groupby

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.errors import DataError
from spotwatt.llm.batches import with_computed_columns
from spotwatt.llm.frames import AliasedFrame, stored

UNDETERMINED = "und"
MIN_MARGIN = 0.02
# Together with the sample size, this bounds how much data is broadcast and collected.
MAX_LANGUAGES = 500

_LETTER_PATTERN = r"\p{L}"
_SLICES = 32
# Compress in independent blocks; otherwise a long text would soon act as its own dictionary.
_BLOCK_BYTES = 2_048
_LEVEL, _SHORTEST_MATCH = 5, 4
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def train_dictionaries(
    examples: DataFrame,
    *,
    max_texts: int = 128,
    excerpt_chars: int = 1_024,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` in the examples.

    Each uses a bounded sample: the middle ``excerpt_chars`` of the ``max_texts`` distinct texts with the
    smallest hashes. Rows with a null language or no letters are skipped; if no rows remain, the result is
    empty. Exceeding ``max_languages`` raises ``DataError``, since every task holds all dictionaries.
    """
    valid_examples = examples.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    hashed = valid_examples.select("lang", "text", F.xxhash64("text").alias("hash"))
    sample_keys = hashed.select("lang", "hash").distinct()
    # Take the smallest hashes per salted bucket first, so no single task receives all rows of a large language.
    for partition_keys in (["lang", F.pmod("hash", _SLICES)], ["lang"]):
        ranked = sample_keys.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*partition_keys).orderBy("hash")),
        )
        sample_keys = ranked.filter(F.col("place") <= max_texts)
    sample_keys = stored(sample_keys, "language-sample")
    if sample_keys.filter("place = 1").count() > max_languages:
        raise DataError(
            f"the examples name more than {max_languages} languages; raise max_languages to allow that"
        )
    start = (
        F.greatest(((F.length("text") - excerpt_chars) / 2).cast("int"), F.lit(0)) + 1
    )
    sample = hashed.join(F.broadcast(sample_keys), ["lang", "hash"])
    excerpts = sample.select(
        "lang", "place", F.substring("text", start, excerpt_chars).alias("text")
    ).distinct()
    return {
        language: b"".join(_normalise_text(row.text) for row in rows)
        for language, rows in groupby(
            sorted(excerpts.collect()), key=lambda row: row.lang
        )
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, its margin as ``score``, and a ``rejected`` flag for margins below ``min_margin``.

    The margin is the fraction of bytes the best dictionary saves over the second best, or over using no
    dictionary if there is only one. Ties go to the first language by name, with margin 0. Texts are not truncated.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected, as is every text if there
    are no dictionaries. Duplicate rows get identical results and empty input returns no rows. Other columns are
    preserved unless an output column has the same name.
    """
    aliased = AliasedFrame(docs)
    return aliased.restore(
        _classify(aliased.rows, dictionaries, min_margin),
        "lang_pred",
        "score",
        "rejected",
    )


def filter_by_language_confidence(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Drop the documents that ``identify_language`` rejects, preserving the input columns."""
    aliased = AliasedFrame(docs)
    return aliased.restore(
        _classify(aliased.rows, dictionaries, min_margin).filter("not rejected")
    )


def _classify(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float
) -> DataFrame:
    valid_text = F.when(F.col("text").rlike(_LETTER_PATTERN), F.col("text"))
    scored = with_computed_columns(
        docs, _Classifier(dictionaries), "best string, score double", valid_text
    )
    is_rejected = F.col("best").isNull() | (F.col("score") < min_margin)
    return scored.withColumns(
        {"lang_pred": F.coalesce("best", F.lit(UNDETERMINED)), "rejected": is_rejected}
    )


def _normalise_text(text: str) -> bytes:
    """Return lower-case words delimited by single spaces, as case, digits and markup would match across languages."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )


class _Classifier:
    """Predicts a text's language and margin. Each task builds its own compressors."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._dictionaries = sorted(dictionaries.items())

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        contents = [content for _, content in self._dictionaries]
        parameters = zstandard.ZstdCompressionParameters.from_level(
            _LEVEL,
            source_size=_BLOCK_BYTES,
            dict_size=max(map(len, contents)),
            min_match=_SHORTEST_MATCH,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        compressors = []
        for content in contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=parameters)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=parameters
                )
            )
        if len(compressors) == 1:
            compressors.append(zstandard.ZstdCompressor(compression_params=parameters))
        return compressors

    def __call__(self, text: str | None) -> tuple[str | None, float]:
        if text is None or not self._dictionaries:
            return None, 0.0
        data = _normalise_text(text)
        blocks = [
            data[start : start + _BLOCK_BYTES]
            for start in range(0, len(data), _BLOCK_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self._compressors
        ]
        best_idx = min(range(len(self._dictionaries)), key=sizes.__getitem__)
        best_size = sizes.pop(best_idx)
        return self._dictionaries[best_idx][0], max(1 - best_size / min(sizes), 0.0)
