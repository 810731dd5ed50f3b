"""Model retraining on incoming labels.

A streaming job stores the labels, and :func:`retrain` is scheduled separately. They share only the
model location with :func:`staylens.streaming.scoring.start_scoring_as_published`, so training
never blocks scoring.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.model import Model, list_model_names
from staylens.operators.records import (
    is_labelled,
    filter_labelled,
    newer_records,
    upsert_latest_labels,
)
from staylens.operators.training import ForestSettings, TrainingSet
from staylens.schema import TABLES
from staylens.sources.versioned import KeyedTable, Versions
from staylens.sources.workspace import materialize
from staylens.streaming.feed import results_path, start_foreach_batch


def latest_labels_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table holding each customer's latest labelled record."""
    return KeyedTable(
        spark, results_path(job_dir), TABLES["scoring_feed"], ["customer_id"]
    )


def start_storing_labels(
    feed: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert labels into :func:`latest_labels_table`, skipping batches with no newer records."""
    table = latest_labels_table(feed.sparkSession, job_dir)
    columns = feed.drop("customer_id", "record_id", "as_of").columns

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = materialize(newer_records(batch_df, table, *columns))
        if not updates_df.isEmpty():
            table.upsert(updates_df)

    labelled_df = feed.filter(is_labelled(feed)).filter("customer_id IS NOT NULL")
    return start_foreach_batch(labelled_df, upsert_batch, job_dir, every)


def retrain(
    customers_df: DataFrame,
    job_dir: str,
    model_location: str,
    settings: ForestSettings = ForestSettings(),
) -> Model | None:
    """Train and publish a model, unless the published one already covers all labels in ``job_dir``.

    The model is trained on ``customers_df`` with those labels upserted. It is named
    ``retrained-N``, where N is the version of the label table.
    """
    spark = customers_df.sparkSession
    labels = latest_labels_table(spark, job_dir)
    published_path = Versions(spark, model_location).newest()
    name = f"retrained-{labels.versions.newest_number()}"
    if (
        not labels.versions.newest()
        or published_path
        and name in list_model_names(spark, published_path)
    ):
        return None
    training_df = filter_labelled(upsert_latest_labels(customers_df, labels))
    model = replace(TrainingSet(training_df, "customer_id").grow(settings), name=name)
    model.save(model_location)
    return model
