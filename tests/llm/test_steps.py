from pathlib import Path
from urllib.parse import urlparse

import pytest

from spotwatt.llm.frames import stored
from spotwatt.llm.steps import run_steps
from spotwatt.runtime import get_shared_folder
from tests.llm.documents import count_row_occurrences, documents


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [(n, "text") for n in range(4)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def make_drop_step(doc_id, executed_steps):
    def step(docs):
        executed_steps.append(doc_id)
        return stored(docs, "working").filter(f"doc_id <> {doc_id}")

    return f"without-{doc_id}", step


def stop(docs):
    stored(docs, "working")
    raise SimulatedInterruption


def list_scratch_tables(spark):
    return set(Path(urlparse(get_shared_folder(spark)).path).glob("spotwatt-*"))


def test_cleanup_keeps_only_final_result_and_preexisting_tables(spark, folder):
    existing_df = stored(spark.range(3), "earlier")
    tables_before = list_scratch_tables(spark)
    result_df = run_steps(spark, folder, [make_drop_step(n, []) for n in range(3)])
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert (
        count_row_occurrences(result_df, "doc_id") == {(3,): 1}
        and existing_df.count() == 3
    )
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == 4


def test_interrupted_run_resumes_after_last_completed_step(spark, folder):
    executed_steps = []
    workspace = f"{folder}/progress"
    tables_before = list_scratch_tables(spark)
    with pytest.raises(SimulatedInterruption):
        run_steps(
            spark,
            folder,
            [make_drop_step(0, executed_steps), ("without-1", stop)],
            workspace=workspace,
        )
    result_df = run_steps(
        spark,
        folder,
        [make_drop_step(0, executed_steps), make_drop_step(1, executed_steps)],
        workspace=workspace,
    )
    assert executed_steps == [0, 1] and count_row_occurrences(result_df, "doc_id") == {
        (2,): 1,
        (3,): 1,
    }
    assert list_scratch_tables(spark) == tables_before


def test_changed_steps_options_or_inputs_invalidate_checkpoints(spark, folder):
    def run_and_record_steps(doc_ids, **options):
        executed_steps = []
        run_steps(
            spark,
            folder,
            [make_drop_step(n, executed_steps) for n in doc_ids],
            workspace=f"{folder}/kept",
            options=options,
        )
        return executed_steps

    assert run_and_record_steps([0, 1]) == [0, 1]
    assert run_and_record_steps([0, 1]) == []
    assert run_and_record_steps([2, 1]) == [2, 1]
    assert run_and_record_steps([2], threshold=0.9) == [2]
    documents(spark, [(9, "more")]).write.mode("append").parquet(
        f"{folder}/documents.parquet"
    )
    assert run_and_record_steps([2], threshold=0.9) == [2]
