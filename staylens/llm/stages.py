"""A resumable corpus pipeline that checkpoints the output of each stage."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.steps import temporary_tables, write_and_reload
from staylens.llm.tables import read_corpus_table
from staylens.schema import InputError
from staylens.sources.folders import Folder
from staylens.sources.tables import table_path
from staylens.sources.versioned import Versions
from staylens.sources.workspace import resolve_output_folder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_RUN_MARKER_FILE = "_RUN"


def _claim_work_dir(
    spark: SparkSession, work_dir: str, data_dir: str, stages: Sequence[Stage]
) -> None:
    """Write a run marker to ``work_dir`` if absent, and raise if it belongs to a different run."""
    folder = Folder(spark, work_dir)
    source = Folder(spark, table_path(data_dir, "documents"))
    stage_names = [name for name, _ in stages]
    marker = json.dumps(
        {"input": source.address(), "bytes": source.n_bytes(), "stages": stage_names}
    )
    if (existing_marker := folder.read_note(_RUN_MARKER_FILE)) is None:
        folder.write_note(_RUN_MARKER_FILE, marker)
    elif existing_marker != marker:
        raise InputError(
            f"{work_dir} holds the results of another run: {existing_marker}"
        )


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the stages in order on the ``documents`` in ``data_dir`` and return the final result.

    Each result is checkpointed under ``work_dir``, by default a new subdirectory of the shared
    directory, and is committed only once fully written. Rerunning with the same directory skips
    completed stages. A rerun raises ``InputError`` if the input path, input size or stage names
    have changed; other changes are not detected and require a new directory. A stage's
    intermediate tables are removed as soon as it ends.
    """
    work_dir = resolve_output_folder(spark, data_dir, work_dir, "corpus-stages")
    docs = read_corpus_table(spark, data_dir, "documents")
    _claim_work_dir(spark, work_dir, data_dir, stages)
    for name, stage in stages:
        checkpoints = Versions(spark, f"{work_dir}/{name}")
        if checkpoints.newest() is None:
            with temporary_tables(spark), checkpoints.adding() as path:
                write_and_reload(stage(spark, docs, data_dir), path)
        docs = spark.read.parquet(checkpoints.newest())
    return docs
