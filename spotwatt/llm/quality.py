"""Quality filters with adaptive thresholds per language and source.

Long words are normal in German and symbols are normal in source code, so no fixed cutoff suits every group.
A quantile sketch is built for each signal per language and source, and a document fails if it is an outlier
relative to its group's quartiles. Unlike a fixed percentile cutoff, this drops nothing from a clean group. All
thresholds are derived from the sketches alone. Short texts have noisy ratios, so a value must be outside its
threshold by more than the sampling error of its counts can explain.
"""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.llm import quantile_sketch
from spotwatt.llm.batches import with_computed_columns
from spotwatt.llm.expressions import row_key, text_or_empty
from spotwatt.llm.frames import AliasedFrame, stored

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)
# Base rules applied to every group: too few words, or more than 20% of the words in repeated n-grams.
BASE_FAILURE_CONDITION = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
REPEAT_WINDOW = 5
# Distance from a quartile to its threshold, in spreads. Also the tolerance past the threshold, in standard errors.
OUTLIER_FENCE = 3.0
# Groups with fewer documents fall back to language-level thresholds, then to corpus-level thresholds.
MIN_GROUP_SIZE = 50

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class Signal:
    """A ratio of two count columns, checked against an upper bound and, if ``two_sided``, a lower bound."""

    name: str
    count: str
    per: str
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null if the denominator is zero."""
        return F.try_divide(self.count, self.per)

    @property
    def error(self) -> Column:
        """The standard error of the ratio, assuming the counted events are independent."""
        return F.try_divide(F.sqrt(self.count), self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", two_sided=True),
    Signal("symbols", "n_symbols", "n_words"),
    Signal("punctuation", "n_marks", "word_chars"),
    Signal("capitals", "n_capitals", "word_chars"),
    Signal("duplicate_lines", "n_dup_lines", "n_lines"),
)


def rate_quality(
    docs: DataFrame,
    *,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = OUTLIER_FENCE,
    min_group: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute quality counts and pass/fail flags for each row.

    Returns ``doc_id``, ``lang``, ``source``, the ``COUNT_COLUMNS``, ``base_failed``, ``failed_signals`` and ``kept``.
    Words are split on ASCII whitespace, and texts are never truncated. Documents that fail the base rules are
    excluded when computing thresholds. A value equal to a threshold passes.

    A null or empty text has no words and fails the base rules. A null language or source forms a regular group.
    Duplicate rows are counted separately, empty input returns no rows, and other columns are ignored.
    """
    return _with_quality_flags(docs, signals, fence, min_group).drop("key")


def filter_by_quality(
    docs: DataFrame,
    *,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = OUTLIER_FENCE,
    min_group: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the documents that pass ``rate_quality``, with their original columns."""
    aliased = AliasedFrame(docs, "lang", "source")
    failed_keys = (
        _with_quality_flags(aliased.rows, signals, fence, min_group)
        .filter("not kept")
        .select("key", _group_key())
    )
    keyed_docs = aliased.rows.select("*", row_key().alias("key"), _group_key())
    return aliased.restore(keyed_docs.join(failed_keys, ["key", "group"], "anti"))


def text_counts(data: bytes) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` values for a UTF-8 text. Only ASCII capitals and punctuation are counted."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_chars = len(b"".join(words).decode(errors="replace"))
    n_symbols, n_capitals, n_marks = (
        len(data) - len(data.translate(None, chars))
        for chars in (_SYMBOLS, _CAPITALS, _PUNCTUATION)
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        len(lines),
        n_capitals,
        n_marks,
    )


def sketch_signals(counts: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Build a quantile sketch per ``group`` (a struct of language and source) and ``signal`` from rated documents."""
    signal_values = F.array(
        *(
            F.struct(F.lit(signal.name).alias("signal"), signal.value.alias("value"))
            for signal in signals
        )
    )
    passing_values = counts.filter(f"not ({BASE_FAILURE_CONDITION})").select(
        _group_key(), F.inline(signal_values)
    )
    return quantile_sketch.build_sketches(passing_values, ["group", "signal"], "value")


def thresholds(
    sketches: DataFrame,
    *,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = OUTLIER_FENCE,
    min_group: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` passing value per group and signal.

    The input may be a union of sketches from multiple runs. The spread is the interquartile range. If the upper
    quartile is 0, as for symbols in prose, the spread is the lower quartile of the positive values times the
    fraction of values that are positive. This approximates the mean while being robust to outliers.
    """
    sketches = sketches.withColumn("language", F.struct("group.lang"))

    def compute_quartiles(name: str, keys: list[str], min_count: int) -> DataFrame:
        quartiles = quantile_sketch.quantiles(
            sketches, keys, {"q1": 0.25, "q3": 0.75}, of_positive={"low": 0.25}
        )
        spread = F.expr(
            "if(q3 > 0, q3 - q1, coalesce(low * n_positive / n, 0)) as spread"
        )
        return quartiles.select(
            *keys,
            F.when(F.col("n") >= min_count, F.struct("q1", "q3", spread)).alias(name),
        )

    level_stats = (
        compute_quartiles("of_group", ["group", "language", "signal"], min_group)
        .join(
            compute_quartiles("of_language", ["language", "signal"], min_group),
            ["language", "signal"],
        )
        .join(compute_quartiles("of_corpus", ["signal"], 1), "signal")
    )
    q1, q3, spread = (
        F.coalesce("of_group", "of_language", "of_corpus")[name]
        for name in ("q1", "q3", "spread")
    )
    margin = fence * spread
    is_two_sided = F.col("signal").isin(
        [signal.name for signal in signals if signal.two_sided]
    )
    lower_bound = F.when(is_two_sided, q1 - margin).otherwise(0.0)
    return level_stats.select(
        "group", "signal", lower_bound.alias("lowest"), (q3 + margin).alias("highest")
    )


def _group_key() -> Column:
    """Build a null-safe join key. Null struct fields compare equal, so a plain equi-join matches every group."""
    return F.struct("lang", "source").alias("group")


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW)), strict=False))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    n_repeated = covered_end = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            n_repeated += start + REPEAT_WINDOW - max(start, covered_end)
            covered_end = start + REPEAT_WINDOW
    return n_repeated


def _with_quality_flags(
    docs: DataFrame, signals: Sequence[Signal], fence: float, min_group: int
) -> DataFrame:
    keyed_docs = docs.select(
        "doc_id",
        "lang",
        "source",
        row_key().alias("key"),
        text_or_empty().cast("binary").alias("data"),
    )
    counts_schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    counts = stored(
        with_computed_columns(keyed_docs, text_counts, counts_schema, "data").drop(
            "data"
        ),
        "counts",
    )
    sketches = stored(sketch_signals(counts, signals), "sketches")
    limits_by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("lowest", "highest")))
    )
    limits = thresholds(sketches, signals=signals, fence=fence, min_group=min_group)
    limits = stored(
        limits.groupBy("group").agg(limits_by_signal.alias("limits")), "thresholds"
    )

    def flag_failed_signal(signal: Signal) -> Column:
        bounds = F.col("limits")[signal.name]
        tolerance = fence * signal.error
        return F.when(
            ~signal.value.between(
                bounds["lowest"] - tolerance, bounds["highest"] + tolerance
            ),
            signal.name,
        )

    return (
        counts.select("*", _group_key())
        .join(limits, "group", "left")
        .withColumn("base_failed", F.expr(BASE_FAILURE_CONDITION))
        .withColumn(
            "failed_signals",
            F.array_compact(F.array(*map(flag_failed_signal, signals))),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_signals") == 0))
        .drop("group", "limits")
    )
