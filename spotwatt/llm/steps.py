"""Run a corpus through a pipeline of operators in bounded scratch space, optionally resuming after a restart."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotwatt.llm.corpus import read_documents, get_table_metadata
from spotwatt.llm.frames import releasing_scratch, write_and_reload
from spotwatt.runtime import create_scratch_folder
from spotwatt.settings import digest
from spotwatt.storage.files import HadoopFiles
from spotwatt.storage.workspace import Workspace

log = logging.getLogger(__name__)

Step = tuple[str, Callable[[DataFrame], DataFrame]]


def run_steps(
    spark: SparkSession,
    input_dir: str,
    steps: Sequence[Step],
    *,
    workspace: str | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Apply named steps to the documents in ``input_dir``, writing each output as Parquet for the next to read.

    A step's intermediate tables are deleted as soon as its output is written. Without a ``workspace``, the previous
    step's output is deleted too, and the final output is kept until the application ends.

    With a ``workspace``, all outputs are persisted there. A later run skips the leading steps that have completed,
    provided that the input tables and the ``options`` the steps depend on are unchanged.
    """
    docs = read_documents(spark, input_dir)
    if workspace is None:
        return _run_in_scratch(docs, steps)
    input_version = digest(
        get_table_metadata(spark, input_dir), sorted((options or {}).items())
    )
    return _run_in_workspace(docs, steps, Workspace(spark, workspace), input_version)


def _run_in_scratch(docs: DataFrame, steps: Sequence[Step]) -> DataFrame:
    spark, previous_dir = docs.sparkSession, None
    for name, step in steps:
        scratch_dir = create_scratch_folder(spark, name)
        docs = _apply_step(name, step, docs, f"{scratch_dir}/rows")
        if previous_dir:
            HadoopFiles(spark, previous_dir).remove(previous_dir)
        previous_dir = scratch_dir
    return docs


def _run_in_workspace(
    docs: DataFrame, steps: Sequence[Step], workspace: Workspace, input_version: str
) -> DataFrame:
    """Run the steps, reusing up-to-date outputs from the workspace.

    Each output records its input version, so rerunning a step invalidates all downstream steps.
    """
    for step_number, (name, step) in enumerate(steps, start=1):
        output = workspace.output(f"{step_number}-{name}")
        if version := output.made_from(input_version):
            log.info("%s is finished already", name)
        else:
            with output.new_version(inputs=input_version) as version:
                _apply_step(name, step, docs, version.path("rows"))
        docs = workspace.spark.read.parquet(version.path("rows"))
        input_version = version.name
    return docs


def _apply_step(
    name: str, step: Callable[[DataFrame], DataFrame], docs: DataFrame, path: str
) -> DataFrame:
    with releasing_scratch(docs.sparkSession):
        result = write_and_reload(step(docs), path)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s leaves %d documents with %s characters",
            name,
            *result.agg(F.count("*"), F.sum("n_chars")).first(),
        )
    return result
