import numpy as np
import pytest

from spotwatt.llm import tools
from spotwatt.llm.whitening import Whitening
from spotwatt.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.documents import count_row_occurrences, documents

ROWS = [(n, f"title\nbody {n}", "en", "web", 12) for n in range(5)]


@pytest.fixture
def run(spark, tmp_path):
    """Write ``before`` and ``after`` corpus snapshots and return a CLI runner that takes paths relative to ``tmp_path``."""
    documents(spark, ROWS).write.parquet(str(tmp_path / "before"))
    documents(spark, [*ROWS[:4], (4, "title\nchanged", "en", "web", 13)]).write.parquet(
        str(tmp_path / "after")
    )

    def run_command(name, *paths, output):
        return tools.main(
            [
                name,
                *(str(tmp_path / path) for path in paths),
                f"--output={tmp_path / output}",
            ]
        )

    return run_command


def test_verify_checks_snapshot_against_manifest(spark, run, tmp_path, capsys):
    assert run("manifest", "before", output="manifest") == 0
    assert capsys.readouterr().out.strip() == brute_force.manifest(ROWS)[0]
    assert run("manifest", "before", output="manifest") == 1
    assert [
        run("verify", snapshot, "manifest", output="faults")
        for snapshot in ("before", "after")
    ] == [0, 1]
    assert count_row_occurrences(
        spark.read.parquet(str(tmp_path / "faults")), "doc_id"
    ) == {(4,): 2}


def test_manifest_update_and_compare_need_only_upserted_documents(
    spark, run, tmp_path, capsys
):
    updated_row = (4, "title\nchanged", "en", "web", 13)
    documents(spark, [updated_row]).write.parquet(str(tmp_path / "upserts"))
    assert [
        run("manifest", "before", output="old"),
        run("update", "old", "upserts", output="new"),
    ] == [0, 0]
    assert (
        capsys.readouterr().out.split()[-1]
        == brute_force.manifest([*ROWS[:4], updated_row])[0]
    )
    assert run("compare", "old", "new", output="changes") == 0
    changes_df = spark.read.parquet(str(tmp_path / "changes"))
    assert count_row_occurrences(changes_df, "doc_id", "n_old", "n_new") == {
        (4, 1, 0): 1,
        (4, 0, 1): 1,
    }


def test_diff_compares_snapshots_by_stored_fingerprints(spark, run, tmp_path):
    assert [
        run("fingerprint", name, output=f"{name}-trees") for name in ("before", "after")
    ] == [0, 0]
    assert run("diff", "before-trees", "after-trees", output="changes") == 0
    (change,) = spark.read.parquet(str(tmp_path / "changes")).collect()
    assert (change.doc_id, change.edits) == (4, [(6, 12, 6, 13)])


def test_whiten_reuses_saved_model(spark, run, tmp_path):
    vectors = np.random.default_rng(1).normal(5, [1, 2, 3], (50, 3)).tolist()
    for name, batch in (("all", vectors), ("one", vectors[:1])):
        create_local_df(
            spark, "n int, embedding array<double>", [*enumerate(batch)]
        ).write.parquet(str(tmp_path / name))
        assert run("whiten", name, "fit.json", output=f"{name}-white") == 0
    batch_row, single_row = (
        spark.read.parquet(f"{tmp_path}/{name}-white").filter("n = 0").first()
        for name in ("all", "one")
    )
    assert (
        single_row.whitened == pytest.approx(batch_row.whitened)
        and len(single_row.whitened) == 3
    )


def test_applying_patches_updates_stale_snapshot(spark, run, tmp_path):
    assert [
        run("fingerprint", "before", output="trees"),
        run("patches", "trees", "after", output="patches"),
    ] == [0, 0]
    assert [
        run("apply", snapshot, "patches", output=f"{snapshot}-patched")
        for snapshot in ("before", "after")
    ] == [0, 1]
    expected_df, patched_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("after", "before-patched")
    )
    assert count_row_occurrences(
        patched_df, *expected_df.columns
    ) == count_row_occurrences(expected_df)


def test_whiten_merges_saved_moments_into_new_model(spark, run, tmp_path):
    vectors = np.random.default_rng(2).normal(5, [1, 2, 3], (50, 3))
    for name, batch in (("old", vectors[:40].tolist()), ("new", vectors[40:].tolist())):
        create_local_df(
            spark, "n int, embedding array<double>", [*enumerate(batch)]
        ).write.parquet(str(tmp_path / name))
    assert run("moments", "old", output="moments") == 0
    options = [f"--earlier={tmp_path}/moments", f"--output={tmp_path}/white"]
    assert (
        tools.main(["whiten", f"{tmp_path}/new", f"{tmp_path}/fit.json", *options]) == 0
    )
    model = Whitening.load(spark, f"{tmp_path}/fit.json")
    assert model.n_rows == 50 and model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    )
