"""Incremental jobs that update stored tables. All are safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.literals import complex_literal, small_table
from staylens.operators.metrics import accuracy_from_counts, outcome_counts
from staylens.operators.model import Model, load_models
from staylens.operators.records import (
    newer_records,
    deduplicate_records,
    upsert_latest_labels,
)
from staylens.plans.evaluation import score_labelled_records_by_model
from staylens.schema import LIVE, InputError
from staylens.sources.folders import Folder
from staylens.sources.tables import read_table, write_table
from staylens.sources.versioned import KeyedTable, Versions
from staylens.sources.workspace import resolve_output_folder

# Batches before this date form a table's initial load; the rest are merged incrementally.
CUTOVER = date(2025, 4, 1)


def split_at_cutover(feed_df: DataFrame, cutover: date) -> tuple[DataFrame, DataFrame]:
    before_cutover = F.col("batch_date") < cutover
    return feed_df.filter(before_cutover), feed_df.filter(~before_cutover)


class BatchScores:
    """A score table partitioned by batch date, with a marker file for each completed batch."""

    SCHEMA = "record_id bigint, batch_date date, customer_id bigint, prediction int, probability double"

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._folder = Folder(spark, path)
        self._notes = Folder(spark, f"{path}/_finished")
        self._empty = small_table(spark, [], self.SCHEMA)

    def finished(self) -> list[date]:
        return [date.fromisoformat(name) for name in self._notes.matching("[0-9]*")]

    def pending(self, feed_df: DataFrame) -> list[date]:
        batch_dates = {
            row.batch_date for row in feed_df.select("batch_date").distinct().collect()
        }
        return sorted(batch_dates - set(self.finished()))

    def catch_up(
        self,
        feed_df: DataFrame,
        model: Model,
        until: date = date.max,
        batches_at_once: int = 16,
    ) -> list[date]:
        """Score the pending batches before ``until``, oldest first, and return their dates.

        A batch is marked complete only after it is written. A partially written batch from an
        interrupted run is therefore rescored, which overwrites only its own partition.
        """
        pending_dates = [
            batch_date for batch_date in self.pending(feed_df) if batch_date < until
        ]
        for start in range(0, len(pending_dates), batches_at_once):
            batch_dates = pending_dates[start : start + batches_at_once]
            scored_df = model.score(
                feed_df.filter(F.col("batch_date").isin(batch_dates))
            )
            # Spark would commit an interrupted job's _temporary files along with the new ones.
            stale_dirs = {
                "_temporary",
                *(f"batch_date={batch_date}" for batch_date in batch_dates),
            }
            self._folder.set_aside(
                [name for name in self._folder.names() if name in stale_dirs]
            )
            writer = deduplicate_records(
                scored_df, *self._empty.columns[1:]
            ).write.partitionBy("batch_date")
            writer.parquet(self._path, mode="append")
            for batch_date in batch_dates:
                self._notes.write_note(batch_date.isoformat())
        return pending_dates

    def read(self) -> DataFrame:
        """Return the scores of the completed batches."""
        finished_dates = self.finished()
        if not finished_dates:
            return self._empty
        stored_df = self._empty.sparkSession.read.schema(self.SCHEMA).parquet(
            self._path
        )
        return stored_df.filter(F.col("batch_date").isin(finished_dates)).select(
            *self._empty.columns
        )


def score_batches_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Score the feed into a partitioned table, stopping at the cutover and then resuming."""
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "batch-scores")
    feed_df = read_table(spark, data_dir, "scoring_feed")
    model = Model.load(spark, data_dir, LIVE)
    BatchScores(spark, output_dir).catch_up(feed_df, model, until=cutover)
    resumed_table = BatchScores(spark, output_dir)
    resumed_table.catch_up(feed_df, model)
    return resumed_table.read()


def current_scores(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds each customer's latest record and its score."""
    schema = (
        "customer_id bigint, record_id bigint, batch_date date, as_of timestamp, "
        "prediction int, probability double"
    )
    return KeyedTable(spark, path, schema, ["customer_id"])


def merge_scores(table: KeyedTable, incoming_df: DataFrame, model: Model) -> None:
    """Score and upsert the incoming records that are newer than the stored ones."""
    updates_df = newer_records(incoming_df, table, "batch_date", *model.inputs)
    table.upsert(model.score(updates_df))


def upsert_latest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Load the pre-cutover batches, upsert the rest and return each customer's latest score."""
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "current-scores")
    table = current_scores(spark, output_dir)
    model = Model.load(spark, data_dir, LIVE)
    for incoming_df in split_at_cutover(
        read_table(spark, data_dir, "scoring_feed"), cutover
    ):
        merge_scores(table, incoming_df, model)
    return table.read()


def merge_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's labelled records into a new version of the training table.

    The version is committed only after validating that it has one row per customer.
    """
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "training-table")
    customers_df = read_table(spark, data_dir, "churn_source")
    merged_df = upsert_latest_labels(
        customers_df, read_table(spark, data_dir, "scoring_feed")
    )
    with Versions(spark, output_dir).adding() as version_dir:
        stored_df = write_table(merged_df, version_dir)
        duplicate = stored_df.groupBy("customer_id").count().filter("count > 1").first()
        if duplicate:
            raise InputError(
                f"customer_id {duplicate.customer_id} repeats in the training table"
            )
    return stored_df


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the confusion matrix and accuracy per model and batch."""
    schema = (
        "model_name string, batch_date date, tp bigint, fn bigint, fp bigint, tn bigint, "
        "accuracy double"
    )
    return KeyedTable(spark, path, schema, ["model_name", "batch_date"])


def record_evaluation(
    table: KeyedTable, batches_df: DataFrame, models: Mapping[str, Model]
) -> None:
    """Evaluate complete batches and upsert their metrics. Unlabelled batches get zero counts."""
    keys = ["model_name", "batch_date"]
    counts_df = (
        score_labelled_records_by_model(batches_df, models, "batch_date")
        .groupBy(*keys)
        .agg(*outcome_counts())
    )
    model_names = F.explode(complex_literal(list(models), "array<string>"))
    all_keys_df = (
        batches_df.select("batch_date").distinct().withColumn("model_name", model_names)
    )
    metrics_df = all_keys_df.join(counts_df, keys, "left").fillna(0)
    table.upsert(metrics_df.withColumn("accuracy", accuracy_from_counts()))


def evaluation_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Store and return metrics per saved model and batch, loading the pre-cutover batches first."""
    output_dir = resolve_output_folder(
        spark, data_dir, output_dir, "evaluation-history"
    )
    table = history_table(spark, output_dir)
    models = load_models(spark, data_dir)
    for batches_df in split_at_cutover(
        read_table(spark, data_dir, "scoring_feed"), cutover
    ):
        record_evaluation(table, batches_df, models)
    return table.read()
