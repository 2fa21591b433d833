"""Build training shards from raw documents: language ID, deduplication, decontamination, mixing and sharding.

Each stage consumes the full output of the previous one. All but the last return the five document columns,
so other input columns are dropped. Null ids, languages, sources and lengths pass through, texts are never
truncated, and an empty input produces an empty result.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spotwatt.llm import decontamination, jaccard, language, mixing, sharding
from spotwatt.llm.corpus import (
    DOCUMENT_COLUMNS,
    N_SHARDS,
    SOURCE_WEIGHTS,
    held_out,
    read_table,
)
from spotwatt.llm.steps import run_steps
from spotwatt.storage.files import HadoopFiles


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with low language confidence, using dictionaries trained on the documents' own labels.

    Null texts and texts with no letters are dropped. If no document has a language label, the result is empty.
    Duplicate rows are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language.filter_by_language_confidence(
        docs, language.train_dictionaries(docs.filter(~held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Identical rows are deduplicated. Null and empty texts never match another document, so they are kept.
    """
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.decontaminate(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the words; upsampled copies keep their id.

    Null is treated as its own source. Null and empty texts are sampled normally but contribute no words.
    Duplicate rows are sampled in groups of up to four.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Null texts count as empty, and duplicate rows each get a slot."""
    return sharding.assign_shards(docs.select(*DOCUMENT_COLUMNS), n_shards=N_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Results are written to the shared directory, or to a ``workspace`` from which an interrupted run can resume.
    """
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_steps(spark, sf_dir, steps, workspace=workspace)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the shards. Fail fast if the output directory already exists."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    parser.add_argument(
        "--workspace",
        help="folder that keeps finished stages, so that a rerun skips them",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    if HadoopFiles(spark, options.output).exists(options.output):
        parser.error(f"{options.output} exists already")
    sharding.write_shards(run(spark, options.data, options.workspace), options.output)


if __name__ == "__main__":
    main()
