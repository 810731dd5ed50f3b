"""Monitoring tables that are updated as records arrive.

Writes are idempotent: each micro-batch writes absolute values rather than increments, so replaying
a batch after a restart writes the same rows and never double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.arithmetic import rounded_mean
from staylens.functions.cells import number, null_if_placeholder
from staylens.operators.cleaning import cells
from staylens.operators.grids import fill_missing_combinations
from staylens.operators.metrics import confusion_matrix
from staylens.operators.model import Model
from staylens.operators.records import filter_labelled, recency_key, utc_day
from staylens.schema import CATEGORIES, INPUTS, LABEL
from staylens.sources.versioned import KeyedTable
from staylens.streaming.feed import (
    deduplicate_stream,
    results_path,
    start_foreach_batch,
)

RECENT_RECORDS = 3


def daily_risk_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of counts per day and geography. Missing geographies are grouped as null."""
    schema = (
        "as_of_day date, geography string, n_records bigint, n_flagged bigint, "
        "mean_probability double"
    )
    return KeyedTable(spark, results_path(job_dir), schema, ["as_of_day", "geography"])


def start_daily_risk(
    feed: DataFrame, model: Model, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count scored and flagged records per geography and UTC day of ``as_of``.

    Records are scored after the deduplication shuffle, so no task needs two Python workers.
    """
    table = daily_risk_table(feed.sparkSession, job_dir)
    columns = dict.fromkeys(["as_of", "geography", *model.inputs])
    daily_df = (
        model.score(deduplicate_stream(feed.filter("as_of IS NOT NULL"), *columns))
        .groupBy(
            utc_day("as_of").alias("as_of_day"),
            null_if_placeholder("geography").alias("geography"),
        )
        .agg(
            F.count("*").alias("n_records"),
            F.sum("prediction").alias("n_flagged"),
            F.avg("probability").alias("mean_probability"),
        )
    )
    return start_foreach_batch(
        daily_df, lambda df, _: table.upsert(df), job_dir, every, "update"
    )


def running_confusion_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table holding the four cells of the running confusion matrix."""
    schema = f"{LABEL} int, prediction int, n_records bigint, accuracy double"
    return KeyedTable(spark, results_path(job_dir), schema, [LABEL, "prediction"])


def start_confusion_matrix(
    feed: DataFrame, model: Model, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Publish the model's confusion matrix and accuracy over all labelled records so far."""
    table = running_confusion_table(feed.sparkSession, job_dir)
    scored_df = deduplicate_stream(
        model.score(filter_labelled(feed)), LABEL, "prediction"
    )
    matrix_df = confusion_matrix(scored_df).withColumnRenamed("n_rows", "n_records")
    return start_foreach_batch(
        matrix_df, lambda df, _: table.replace(df), job_dir, every, "complete"
    )


def running_fills_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the table of running fill values for imputation.

    ``fill_count`` is the number of observations that support the fill value.
    """
    schema = "feature string, n_used bigint, fill_number double, fill_text string, fill_count bigint"
    return KeyedTable(spark, results_path(job_dir), schema, ["feature"])


def start_fill_values(
    feed: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Publish the running mean of each numeric feature and mode of each categorical feature.

    The state holds one count per feature and per category value. Counts only increase, so the mode
    is either the published value or one whose count changed in the micro-batch; the other counts
    are never read.
    """
    table = running_fills_table(feed.sparkSession, job_dir)
    is_categorical = F.col("feature").isin(*CATEGORIES)
    values_df = (
        cells(deduplicate_stream(feed, *INPUTS), INPUTS)
        .withColumn("text", F.when(is_categorical, null_if_placeholder("cell")))
        .withColumn("value", F.when(~is_categorical, number("cell")))
    )
    # Count every value in its feature's total (null key), and categories under their own key too.
    grouping_keys = F.expr("explode(if(text IS NULL, array(text), array(NULL, text)))")
    n_used = F.count("text") + F.count("value")
    has_no_fill_value = F.isnull("fill_text") & F.isnull("fill_number")
    counts_df = (
        values_df.withColumn("fill_text", grouping_keys)
        .groupBy("feature", "fill_text")
        .agg(n_used.alias("n_used"), rounded_mean("value").alias("fill_number"))
        .withColumn(
            "fill_count", F.when(has_no_fill_value, 0).otherwise(F.col("n_used"))
        )
    )

    def publish_fill_values(updates_df: DataFrame, _: int) -> None:
        candidate = F.struct("fill_number", "fill_text", "fill_count")
        best_candidate = F.min_by(
            candidate, F.struct(-F.col("fill_count"), "fill_text")
        )
        fills_df = (
            updates_df.unionByName(table.read())
            .groupBy("feature")
            .agg(F.max("n_used").alias("n_used"), best_candidate.alias("leader"))
            .select("feature", "n_used", "leader.*")
        )
        table.replace(
            fill_missing_combinations(
                fills_df, ["n_used", "fill_count"], feature=INPUTS
            )
        )

    return start_foreach_batch(counts_df, publish_fill_values, job_dir, every, "update")


def customer_risk_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the per-customer risk table.

    ``recent`` holds the latest records, newest first, to support incremental updates.
    """
    schema = (
        "customer_id bigint, latest_record_id bigint, latest_probability double, "
        "recent_probability double, peak_probability double, "
        "recent array<struct<as_of: timestamp, record_id: bigint, probability: double>>"
    )
    return KeyedTable(spark, results_path(job_dir), schema, ["customer_id"])


def _merge_risk(scored_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return updated rows for the customers in ``scored_df``, merged with their existing rows.

    Each task emits only a customer's latest few records and maximum probability, so customers
    with many records do not cause skew. The merge is idempotent.
    """
    recency_window = Window.partitionBy("customer_id").orderBy(recency_key().desc())
    incoming_df = (
        scored_df.distinct()
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= RECENT_RECORDS)
        .groupBy("customer_id")
        .agg(
            F.collect_list(F.struct("as_of", "record_id", "probability")).alias(
                "arrived"
            )
        )
    )
    peaks_df = scored_df.groupBy("customer_id").agg(
        F.max("probability").alias("arrived_peak")
    )
    history = F.sort_array(
        F.array_union("arrived", F.coalesce("recent", "arrived")), asc=False
    )
    merged_columns = {
        "recent": F.slice(history, 1, RECENT_RECORDS),
        "peak_probability": F.greatest("peak_probability", "arrived_peak"),
    }
    joined_df = incoming_df.join(peaks_df, "customer_id").join(
        existing_df, "customer_id", "left"
    )
    return joined_df.withColumns(merged_columns).selectExpr(
        "customer_id",
        *merged_columns,
        "recent[0].record_id AS latest_record_id",
        "recent[0].probability AS latest_probability",
        "aggregate(recent.probability, 0D, (a, b) -> a + b) / size(recent) AS recent_probability",
    )


def start_customer_risk(
    feed: DataFrame, model: Model, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track each customer's latest, recent and peak probability, handling out-of-order records."""
    table = customer_risk_table(feed.sparkSession, job_dir)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            table.upsert(_merge_risk(batch_df, table.rows_for(batch_df)))
        finally:
            batch_df.unpersist()

    scored_df = model.score(feed.filter("customer_id IS NOT NULL"))
    records_df = scored_df.select("customer_id", "as_of", "record_id", "probability")
    return start_foreach_batch(records_df, upsert_batch, job_dir, every)
