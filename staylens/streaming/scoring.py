"""Streaming jobs that score records with a fixed model or the latest published model."""

from __future__ import annotations

from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.model import Model
from staylens.schema import InputError
from staylens.sources.versioned import AppendOnlyTable, Versions
from staylens.streaming.feed import (
    deduplicate_stream,
    results_path,
    start,
    start_foreach_batch,
)

PUBLISHED_SCORES_SCHEMA = "record_id bigint, batch_date date, model_name string, prediction int, probability double"


def start_scoring(
    feed: DataFrame, model: Model, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append the model's result for each record to a table, exactly once across restarts.

    The streaming state holds every record ID seen so far.
    """
    records_df = deduplicate_stream(feed, "customer_id", *model.inputs)
    scored_df = model.transform(records_df).select(
        "record_id", "customer_id", *model.output_columns
    )
    writer = scored_df.writeStream.format("parquet").option(
        "path", results_path(job_dir)
    )
    return start(feed.sparkSession, writer, job_dir, every)


def read_scores(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the scores committed by :func:`start_scoring`."""
    return spark.read.parquet(results_path(job_dir))


def published_scores_table(spark: SparkSession, job_dir: str) -> AppendOnlyTable:
    """Return the output table of :func:`start_scoring_as_published` (one part per micro-batch)."""
    return AppendOnlyTable(spark, results_path(job_dir), PUBLISHED_SCORES_SCHEMA)


def start_scoring_as_published(
    feed: DataFrame, model_location: str, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Score every incoming row with the latest model saved at ``model_location``.

    Save a new model there to hot-swap it without restarting the stream. The version is resolved
    once per micro-batch, so a row is never scored with one model's encodings and another's trees.
    """
    spark = feed.sparkSession
    table = published_scores_table(spark, job_dir)
    model_versions = Versions(spark, model_location)
    load_model = lru_cache(maxsize=1)(partial(Model.load, spark))
    if model_versions.newest() is None:
        raise InputError(f"no model is saved at {model_location}")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        model = load_model(model_versions.newest())
        table.append_once(
            model.score(batch_df).withColumn("model_name", F.lit(model.name)), batch_id
        )

    return start_foreach_batch(feed, score_batch, job_dir, every)
