"""Command-line interface for cleaning a corpus with any of the operators, in any order."""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.errors import SettingsError, SpotwattError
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
from spotwatt.llm.corpus import DOCUMENT_COLUMNS, read_table
from spotwatt.llm.licence_notices import NOTICES
from spotwatt.llm.steps import run_steps
from spotwatt.runtime import create_local_df
from spotwatt.storage.files import HadoopFiles

log = logging.getLogger(__package__)

# Options that can change without invalidating the completed steps in a workspace.
_NON_STEP_OPTIONS = ("steps", "output", "shard_bytes", "workspace")


def _filter_language(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop documents whose language is unclear."""
    return language.filter_by_language_confidence(
        docs, language.train_dictionaries(docs)
    )


def _filter_quality(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop the outliers of each language and source."""
    return quality.filter_by_quality(docs)


def _filter_toxicity(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop abusive documents, by a lexicon learned from labels.parquet."""
    lexicon = toxicity.train_lexicon(
        docs, read_table(docs.sparkSession, options.data, "labels")
    )
    return toxicity.score_toxicity(docs, lexicon).filter(
        F.col("score") < options.toxic_from
    )


def _filter_licences(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop documents with a notice of an excluded licence."""
    scanned_df = licences.scan_licences(docs, licences.train_licence_model(docs))
    return scanned_df.filter(
        ~F.arrays_overlap("licences", F.lit(options.exclude_licences))
    )


def _drop_near_duplicates(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep one of each group of copies and near copies."""
    return jaccard.drop_near_duplicates(docs, threshold=options.similarity)


def _remove_repeats(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Cut out every occurrence of long repeated passages."""
    return repeats.remove_repeats(docs).withColumn("text", F.col("kept_text"))


def _decontaminate(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Drop documents with a passage of benchmark.parquet."""
    return decontamination.decontaminate(
        docs, read_table(docs.sparkSession, options.data, "benchmark")
    )


def _redact_pii(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Mask personal data and the terms that disclose it."""
    return pii.sanitise(docs).withColumn("text", F.col("sanitised"))


def _mix_sources(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Repeat and sample the sources to their weights; one without a weight goes."""
    return mixing.mix_sources(
        docs,
        create_local_df(
            docs.sparkSession, "source string, weight double", options.weights
        ),
    )


STEPS = {
    "language": _filter_language,
    "quality": _filter_quality,
    "toxicity": _filter_toxicity,
    "licences": _filter_licences,
    "near-duplicates": _drop_near_duplicates,
    "repeats": _remove_repeats,
    "benchmark": _decontaminate,
    "pii": _redact_pii,
    "mix": _mix_sources,
}


def _apply_step(name: str, options: argparse.Namespace, docs: DataFrame) -> DataFrame:
    cleaned_df = STEPS[name](docs.select(*DOCUMENT_COLUMNS), options)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def _clean_corpus(spark: SparkSession, options: argparse.Namespace) -> None:
    if HadoopFiles(spark, options.output).exists(options.output):
        raise SettingsError(f"{options.output} exists already")
    steps = [(name, partial(_apply_step, name, options)) for name in options.steps]
    step_options = {
        name: value
        for name, value in vars(options).items()
        if name not in _NON_STEP_OPTIONS
    }
    docs = run_steps(
        spark, options.data, steps, workspace=options.workspace, options=step_options
    )
    sharding.write_shards(
        sharding.assign_shards(docs, target_bytes=options.shard_bytes), options.output
    )


def _parse_source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spotwatt.llm",
        description="Apply steps to a folder's documents in the order given, and write what is left as shards.",
        epilog="\n".join(
            [
                "steps:",
                *(f"  {name:<16} {step.__doc__}" for name, step in STEPS.items()),
            ]
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("steps", nargs="+", choices=STEPS, metavar="STEP")
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument("--output", required=True, help="new folder for the shards")
    parser.add_argument(
        "--workspace",
        help="folder that keeps finished steps, so that a rerun skips them",
    )
    parser.add_argument("--shard-bytes", type=int, default=2**30, help="text per shard")
    parser.add_argument(
        "--similarity",
        type=float,
        default=jaccard.THRESHOLD,
        help="what makes a near copy",
    )
    parser.add_argument(
        "--toxic-from", type=float, default=0.5, help="the lowest score that is dropped"
    )
    parser.add_argument(
        "--exclude-licences",
        nargs="+",
        choices=NOTICES,
        default=["proprietary"],
        metavar="FAMILY",
    )
    parser.add_argument(
        "--weights", nargs="+", type=_parse_source_weight, metavar="SOURCE=WEIGHT"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Clean a corpus and return the exit status. Fail fast if the output folder already exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "mix" in options.steps and not options.weights:
        parser.error("mix needs --weights")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _clean_corpus(
            SparkSession.builder.appName("corpus cleaning").getOrCreate(), options
        )
    except SpotwattError as error:
        log.error("%s", error)
        return 1
    return 0
