"""CLI for finished datasets: build manifests, verify copies, diff and patch snapshots, and whiten embeddings."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import SparkSession

from spotwatt.errors import DataError, SettingsError, SpotwattError
from spotwatt.llm import fingerprint_patches, fingerprints, manifest, whitening
from spotwatt.llm.frames import releasing_scratch, write_and_reload
from spotwatt.storage.files import HadoopFiles

log = logging.getLogger(__package__)

_MOMENTS_FILE = "moments.json"


def _write_manifest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the Merkle manifest of a dataset and print its root hash."""
    new_manifest = manifest.build_manifest(spark.read.parquet(options.documents))
    new_manifest.save(options.output)
    print(new_manifest.root)


def _update_manifest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply upserts and deletes to a manifest, write the result and print its root hash."""
    removed_df = spark.read.parquet(options.removed) if options.removed else None
    current = manifest.Manifest.load(spark, options.manifest)
    updated = manifest.update_manifest(
        current, spark.read.parquet(options.upserts), removed_df
    )
    updated.save(options.output)
    print(updated.root)


def _compare_manifests(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the rows that differ between two manifests, without reading either dataset."""
    old, new = (
        manifest.Manifest.load(spark, path) for path in (options.old, options.new)
    )
    log.info(
        "the manifests differ in %d rows",
        write_and_reload(manifest.diff_manifests(old, new), options.output).count(),
    )


def _verify_copy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Verify a dataset copy against a manifest's root hash. On a mismatch, write the differing rows and fail."""
    docs_df = spark.read.parquet(options.documents)
    expected = manifest.Manifest.load(spark, options.manifest)
    if (
        manifest.build_manifest(docs_df, expected.columns, expected.group_by).root
        != expected.root
    ):
        n_rows = write_and_reload(
            manifest.count_differences(docs_df, expected), options.output
        ).count()
        raise DataError(
            f"the copy differs from its manifest in {n_rows} rows, see {options.output}"
        )
    log.info("the copy has the root %s", expected.root)


def _write_fingerprints(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each document's fingerprint and tree, without its text."""
    fingerprints_df = fingerprints.fingerprint(spark.read.parquet(options.documents))
    write_and_reload(
        fingerprints_df.select("doc_id", "fingerprint", "tree"), options.output
    )


def _diff_fingerprints(spark: SparkSession, options: argparse.Namespace) -> None:
    """Diff two fingerprint snapshots and write the added, removed and edited documents, with edit locations."""
    diff_df = fingerprints.diff_snapshots(
        spark.read.parquet(options.before), spark.read.parquet(options.after)
    )
    changes_df = write_and_reload(
        diff_df.filter("change <> 'unchanged'"), options.output
    )
    log.info("changes: %s", dict(changes_df.groupBy("change").count().collect()))


def _run_patches(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write patches from an earlier snapshot, given by its fingerprints, to the current documents."""
    before_df = spark.read.parquet(options.before)
    docs_df = spark.read.parquet(options.documents)
    write_and_reload(
        fingerprint_patches.make_patches(before_df, docs_df), options.output
    )


def _run_apply(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply patches and write the resulting documents. Fail if any doesn't match its patch's expected root hash."""
    docs_df = spark.read.parquet(options.documents)
    patches_df = spark.read.parquet(options.patches)
    patched_df = write_and_reload(
        fingerprint_patches.apply_patches(docs_df, patches_df), options.output
    )
    if n_failed := patched_df.filter("not verified").count():
        raise DataError(
            f"{n_failed} patches don't fit these documents; they aren't verified in {options.output}"
        )


def _run_moments(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the mean and covariance of the embeddings so that later fits don't have to rescan them."""
    moments = whitening.compute_moments(
        spark.read.parquet(options.embeddings), column=options.column
    )
    moments.save(spark, f"{options.output}/{_MOMENTS_FILE}")


def _run_whiten(spark: SparkSession, options: argparse.Namespace) -> None:
    """Whiten embeddings with a saved model and write the result. Fit and save the model first if it doesn't exist."""
    df = spark.read.parquet(options.embeddings)
    if not HadoopFiles(spark, options.fit).exists(options.fit):
        saved_moments = (
            whitening.Moments.load(spark, f"{path}/{_MOMENTS_FILE}")
            for path in options.earlier
        )
        moments = whitening.merge_moments(
            chain([whitening.compute_moments(df, column=options.column)], saved_moments)
        )
        whitening.fit_from_moments(spark, moments, options.components).save(
            spark, options.fit
        )
    model = whitening.Whitening.load(spark, options.fit)
    error = whitening.identity_error(
        write_and_reload(
            whitening.whiten(df, model, column=options.column), options.output
        ),
        model,
    )
    log.info(
        "the components explain %.3f of the variance; the covariance is off by %.1e",
        model.explained.sum(),
        error,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spotwatt.llm.tools", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("manifest", _write_manifest, "documents")
    update_parser = add_command("update", _update_manifest, "manifest", "upserts")
    update_parser.add_argument(
        "--removed", help="a table with the doc_id of each document that is gone"
    )
    add_command("compare", _compare_manifests, "old", "new")
    add_command("verify", _verify_copy, "documents", "manifest")
    add_command("fingerprint", _write_fingerprints, "documents")
    add_command("diff", _diff_fingerprints, "before", "after")
    add_command("patches", _run_patches, "before", "documents")
    add_command("apply", _run_apply, "documents", "patches")
    moments_parser = add_command("moments", _run_moments, "embeddings")
    whiten_parser = add_command("whiten", _run_whiten, "embeddings", "fit")
    whiten_parser.add_argument(
        "--components", type=int, help="how many a new fit keeps; all by default"
    )
    whiten_parser.add_argument(
        "--earlier",
        nargs="+",
        default=[],
        help="moments of other vectors that a new fit also covers",
    )
    for subparser in (moments_parser, whiten_parser):
        subparser.add_argument(
            "--column", default="embedding", help="the column that holds the vectors"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Fail fast if the output directory already exists."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("corpus tools").getOrCreate()
    try:
        if HadoopFiles(spark, options.output).exists(options.output):
            raise SettingsError(f"{options.output} exists already")
        with releasing_scratch(spark):
            options.action(spark, options)
    except SpotwattError as error:
        log.error("%s", error)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
