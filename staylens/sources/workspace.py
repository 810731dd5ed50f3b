"""The shared working folder, named by ``spark.checkpoint.dir``.

Intermediate results go there and not to executors' memory or disks, so they outlive any executor.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staylens.session import is_local
from staylens.sources.folders import Folder, require_disjoint_paths

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="staylens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path in the shared folder and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        Folder(spark, path).remove()


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None, purpose: str
) -> str:
    """Return ``output_dir``, which must not overlap ``data_dir``, or a new scratch path if unset."""
    if not output_dir:
        return new_scratch_path(spark, purpose)
    require_disjoint_paths(spark, data_dir, output_dir)
    return output_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder to avoid recomputing it on reuse."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
