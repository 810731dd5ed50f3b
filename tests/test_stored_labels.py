"""Tests for upserting stored labels into the training table."""

from staylens.operators.records import (
    is_labelled,
    latest_per_customer,
    upsert_latest_labels,
)
from staylens.sources.tables import read_table
from staylens.streaming.retraining import latest_labels_table
from tests.compare import assert_same_rows, get_executed_plan


def test_stored_latest_labels_are_not_deduplicated_again(spark, odd_dir, tmp_path):
    customers = read_table(spark, odd_dir, "churn_source")
    feed = read_table(spark, odd_dir, "scoring_feed")
    labels_table = latest_labels_table(spark, str(tmp_path))
    value_columns = feed.drop("customer_id").columns
    for batch in (feed.filter("record_id % 2 = 0"), feed):
        labels_table.upsert(
            latest_per_customer(batch.filter(is_labelled(feed)), *value_columns)
        )
    merged = upsert_latest_labels(customers, labels_table)
    assert "Aggregate" not in get_executed_plan(merged)
    assert_same_rows(merged, upsert_latest_labels(customers, feed))
