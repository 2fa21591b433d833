"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source is first repeated for as many full epochs as fit within its target. The remainder is filled with
the documents that have the lowest sampling keys, based on an exponential variate divided by document quality.

The prefix sum over the keys runs in two stages: across key blocks, then within the block that reaches the
target. This yields one key threshold per source, so the texts never need to be sorted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError
from spotwatt.llm.expressions import WHITESPACE_TOKEN_PATTERN, text_or_empty
from spotwatt.llm.frames import (
    AliasedFrame,
    compute_block_offsets,
    salt_duplicates,
    stored,
)
from spotwatt.operators.series import Series

_LOWEST_QUALITY, _HIGHEST_QUALITY = 1e-12, 1e12


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, ordering sources by code point with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumn("place", F.struct(F.col("source").isNull(), "source"))
    )
    ranked = Series((), "place").aggregate(sources, {"rank": ("sum", "1")})
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        weights[((F.col("rank") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def plain_prose_quality() -> Column:
    """Return the default quality weight: 1 for plain prose, dropping to 0.5 at 2% markup characters."""
    text = text_or_empty()
    return 1 / (
        1
        + 50
        * F.regexp_count(text, F.lit("[#*$%&|<>!]")).cast("double")
        / (F.length(text) + 1)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    quality: str | None = None,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and the ``copies`` to sample.

    ``weights`` has ``source`` and ``weight`` columns. ``budget`` is the total word count to allocate and defaults
    to the corpus size. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Documents are never split, so a source misses its target by at most half a document.
    ``quality`` names a column of sampling weights; if omitted, ``plain_prose_quality`` is used.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null or empty
    text has size 0. Rows with null, NaN or non-positive quality are sampled last. Rows with identical id, text
    and quality are sampled in batches of up to four, each treated as one document. Empty input returns no rows.
    Other columns pass through unless an output column has the same name.
    """
    aliased = AliasedFrame(docs)
    plan = _build_mix_plan(aliased, weights, quality, budget, max_epochs, seed)
    return aliased.restore(plan, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    quality: str | None = None,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return as many copies of each document as ``plan_mix`` assigns, preserving the input columns."""
    aliased = AliasedFrame(docs)
    plan = _build_mix_plan(aliased, weights, quality, budget, max_epochs, seed)
    return aliased.restore(
        plan.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _build_mix_plan(
    aliased: AliasedFrame,
    weights: DataFrame,
    quality: str | None,
    budget: float | None,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    if not 0 < max_epochs < math.inf or (
        budget is not None and not 0 <= budget < math.inf
    ):
        raise SettingsError(
            "max_epochs must be positive and the budget must not be negative"
        )
    sampling_columns = {
        # Wrap the source in a struct for a null-safe join key: null struct fields compare equal.
        "stratum": F.struct(aliased.column("source").alias("source")),
        "size": F.regexp_count(text_or_empty(), F.lit(WHITESPACE_TOKEN_PATTERN)).cast(
            "bigint"
        ),
        "key": _sampling_key(
            aliased.column(quality) if quality else plain_prose_quality(), seed
        ),
    }
    salted_docs, sampling_keys = salt_duplicates(
        aliased.rows, sampling_columns, "draws"
    )
    targets = _compute_source_targets(sampling_keys, weights, budget, max_epochs)
    plan = stored(
        targets.join(
            _compute_sampling_thresholds(sampling_keys, targets), "stratum", "left"
        ),
        "mix",
    )
    is_sampled = F.coalesce(F.col("key") < F.col("cut"), F.lit(False))
    return salted_docs.join(plan, "stratum", "left").withColumn(
        "copies", F.col("epochs") + is_sampled.cast("int")
    )


def _sampling_key(quality: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text", "lot"), 12) + 0.5
    ) / 2.0**52
    weight = F.least(
        F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_LOWEST_QUALITY)),
        F.lit(_HIGHEST_QUALITY),
    )
    return F.log(-F.log(uniform) / weight)


def _compute_source_targets(
    sampling_keys: DataFrame,
    weights: DataFrame,
    budget: float | None,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder in words (``rest``).

    Uses water-filling: the words per unit of weight increase until no additional source reaches its cap.
    """
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    source_weights = valid_weights.groupBy(F.struct("source").alias("stratum")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = sampling_keys.groupBy("stratum").agg(
        F.sum("size").alias("source_size")
    )
    sources = stored(
        source_sizes.join(source_weights, "stratum", "left").fillna(0.0, "weight"),
        "sources",
    )
    source_cap = F.col("source_size") * float(max_epochs)
    total_budget = F.sum("source_size") if budget is None else F.lit(float(budget))
    words_per_weight = 0.0
    while True:
        is_capped = source_cap <= words_per_weight * F.col("weight")
        remaining_budget = total_budget - F.sum(
            F.when(is_capped, source_cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0))).cast(
        "int"
    )
    return (
        sources.withColumn(
            "target", F.least(source_cap, words_per_weight * F.col("weight"))
        )
        .withColumn("epochs", epochs)
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )


def _compute_sampling_thresholds(
    sampling_keys: DataFrame, targets: DataFrame
) -> DataFrame:
    """For each source with a remainder, find the key threshold whose sampled word count is closest to it.

    Keys are on a log scale, so their density is bounded by 1/e for any quality distribution. Both the number of
    blocks and the documents per block therefore grow only with the square root of the corpus size.
    """
    blocks_per_unit = 2.0 ** (sampling_keys.count().bit_length() // 2 - 3)
    sampling_keys = sampling_keys.withColumn(
        "block", F.floor(F.col("key") * blocks_per_unit)
    )
    boundary_blocks = (
        compute_block_offsets(sampling_keys, "stratum", F.col("size"))
        .join(targets.select("stratum", "rest"), "stratum")
        .filter("block_start < rest and rest <= block_start + block_total")
    )
    candidates = (
        sampling_keys.join(stored(boundary_blocks, "deciding"), ["stratum", "block"])
        .groupBy("stratum", "block", "block_start", "rest", "key")
        .agg(F.sum("size").alias("size"))
    )
    midpoint = (
        F.col("block_start")
        + F.sum("size").over(Window.partitionBy("stratum").orderBy("key"))
        - F.col("size") / 2
    )
    threshold = F.when(midpoint >= F.col("rest"), F.col("key")).otherwise(
        (F.col("block") + 1) / blocks_per_unit
    )
    return (
        candidates.withColumn("stop", threshold)
        .groupBy("stratum")
        .agg(F.min("stop").alias("cut"))
    )
