"""Jobs for row numbering, ordering and train/test splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.model import Model
from staylens.operators.ordering import number_rows
from staylens.operators.records import first_records
from staylens.operators.splitting import hold_out
from staylens.schema import ARRIVAL_ORDER, INPUTS, LABEL, LIVE
from staylens.sources.tables import read_table, write_table
from staylens.sources.workspace import materialize, resolve_output_folder


def row_numbers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number and write all scoring rows in arrival order, including duplicates."""
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "numbered-rows")
    feed = read_table(spark, data_dir, "scoring_feed").select(
        *ARRIVAL_ORDER, "customer_id"
    )
    numbered = number_rows(feed, ARRIVAL_ORDER).rows.select("row_no", *feed.columns)
    return write_table(numbered, output_dir)


def restore_order(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Score all rows and return the scores in arrival order."""
    feed = read_table(spark, data_dir, "scoring_feed")
    scored = Model.load(spark, data_dir, model_name).score(feed)
    scores = materialize(scored.select(*ARRIVAL_ORDER, "prediction", "probability"))
    return number_rows(scores, ARRIVAL_ORDER).rows.select("row_no", *scores.columns)


def limit_rows(spark: SparkSession, data_dir: str, n_records: int = 5) -> DataFrame:
    """Return the feed's first ``n_records`` raw records as a preview."""
    columns = [*ARRIVAL_ORDER, "customer_id", *INPUTS]
    feed = read_table(spark, data_dir, "scoring_feed").select(columns)
    return first_records(feed, n_records)


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out a random 20% of customers and return each customer's split assignment.

    Both sets are written with all columns to partitions ``held_out=false`` and ``held_out=true``.
    """
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "split")
    split = hold_out(read_table(spark, data_dir, "churn_source"), "customer_id")
    stored = write_table(split.rows, output_dir, "held_out")
    return stored.select("customer_id", LABEL, "held_out")
