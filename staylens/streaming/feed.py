"""Helpers for reading the scoring feed as a stream and for starting and resuming jobs on it.

Each job has its own folder, with results in ``table`` and offsets and state in ``checkpoint``.
Restarting a job with the same folder resumes it from its checkpoint.

No job sets a watermark, so late records are never dropped and duplicates are detected no matter
how long after the original they arrive.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylens.schema import TABLES

MAX_BATCH_BYTES = 64 * 2**30

# Deduplication state is unbounded and would exhaust the heap, so keep it on disk in RocksDB
# unless the session overrides these settings.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def read_feed(
    spark: SparkSession, landing_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files in ``landing_dir`` as a stream with the scoring feed schema."""
    reader = spark.readStream.schema(TABLES["scoring_feed"])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(landing_dir)


def deduplicate_stream(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the stream by ``record_id``, returning that column and ``columns``.

    Streaming deduplication sends all duplicates of a record to one task. To limit skew, each Arrow
    batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["record_id"], return_index=True)[1])

    records_df = feed.select("record_id", *columns)
    return records_df.mapInArrow(deduplicate_batches, records_df.schema).dropDuplicates(
        ["record_id"]
    )


def results_path(job_dir: str) -> str:
    return f"{job_dir}/table"


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings.

    A query copies the session config when it starts, so it can be restored right afterwards.
    """
    with _query_start_lock:
        settings = {
            key: spark.conf.get(key, value)
            for key, value in STATE_STORE_SETTINGS.items()
        }
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def start(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``. If unset, process available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _stream_settings(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{job_dir}/checkpoint"
        )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like :func:`start`, but call ``process_batch`` with each micro-batch and its batch ID."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(stream_df.sparkSession, writer, job_dir, every)
