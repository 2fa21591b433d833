"""Queries that apply each operator to a folder's full documents table and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.llm import (
    decontamination,
    jaccard,
    language,
    licences,
    mixing,
    pii,
    quality,
    repeats,
    sharding,
    toxicity,
)
from spotwatt.llm.corpus import (
    N_SHARDS,
    SOURCE_WEIGHTS,
    held_out,
    read_documents,
    read_table,
)
from spotwatt.llm.expressions import text_or_empty


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by byte size."""
    docs = read_documents(spark, sf_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return sharding.assign_shards(docs, n_shards=N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes."""
    return repeats.remove_repeats(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained on the labels outside the held-out set."""
    docs = read_documents(spark, sf_dir)
    lexicon = toxicity.train_lexicon(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries trained on the documents outside the held-out set."""
    docs = read_documents(spark, sf_dir)
    predictions = language.identify_language(
        docs, language.train_dictionaries(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matching item IDs."""
    contamination = decontamination.find_contamination(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.jaccard_join(read_documents(spark, sf_dir)).members


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document, including repeats, for a mix the same size as the corpus."""
    docs = read_documents(spark, sf_dir)
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.expr("size * copies as taken"),
        "copies",
    )


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and the number of paragraphs predicted to be notices."""
    docs = read_documents(spark, sf_dir)
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return licences.scan_licences(docs, licences.train_licence_model(docs)).select(
        "doc_id",
        "licence",
        F.array_max(confirmed["probability"]).alias("probability"),
        F.array_join("licences", ",").alias("licences"),
        F.size("findings").cast("bigint").alias("n_predicted"),
        F.size(confirmed).cast("bigint").alias("n_confirmed"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the thresholds for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_signals = F.array_join("failed_signals", ",").alias("failed_signals")
    return quality.rate_quality(read_documents(spark, sf_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", failed_signals
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind, a hash of their spans, and all sanitised spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    kinds = [identifier.kind for identifier in pii.IDENTIFIERS]
    return pii.sanitise(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
