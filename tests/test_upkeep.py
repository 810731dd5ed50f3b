"""Tests that table maintenance jobs are restartable, idempotent and order-independent."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from staylens.operators.model import Model, load_models
from staylens.operators.records import upsert_latest_labels
from staylens.plans import quality, upkeep, upkeep_sql
from staylens.schema import InputError
from staylens.sources.folders import Folder
from staylens.sources.tables import read_table
from staylens.sources.versioned import Versions
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import generate_edge_case_tables, write_tables


@pytest.fixture
def feed(spark, odd_dir):
    return read_table(spark, odd_dir, "scoring_feed")


@pytest.fixture(scope="module")
def live(spark, odd_dir):
    return Model.load(spark, odd_dir, "live")


def test_restart_reruns_only_incomplete_batches(
    spark, odd_dir, feed, live, tmp_path, monkeypatch
):
    scores = upkeep.BatchScores(spark, str(tmp_path))
    assert scores.catch_up(feed, live, until=date(2025, 2, 1)) == [date(2025, 1, 6)]
    committed_files = set(tmp_path.glob("batch_date=*/part-*"))
    n_committed_rows = scores.read().count()

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "write_note", raise_interrupt)
        scores.catch_up(feed.filter("record_id < 5000"), live, batches_at_once=1)
    assert set(tmp_path.glob("batch_date=*/part-*")) > committed_files
    assert scores.read().count() == n_committed_rows

    assert len(scores.catch_up(feed, live, batches_at_once=3)) == 4
    assert scores.catch_up(feed, live) == []
    assert all(part_file.exists() for part_file in committed_files)
    assert_matches_sql(scores.read(), upkeep_sql.SCORE_BATCHES_WITH_RESTART, odd_dir)


def test_score_upsert_is_order_independent_and_idempotent(
    spark, odd_dir, feed, live, tmp_path
):
    earlier_df, later_df = upkeep.split_at_cutover(feed, date(2025, 3, 1))
    table = upkeep.current_scores(spark, str(tmp_path))
    for updates_df in (later_df, earlier_df, later_df):
        upkeep.merge_scores(table, updates_df, live)
    assert_matches_sql(table.read(), upkeep_sql.UPSERT_LATEST_SCORES, odd_dir)


def test_reevaluating_batch_overwrites_its_rows(spark, odd_dir, feed, tmp_path):
    table = upkeep.history_table(spark, str(tmp_path))
    models = load_models(spark, odd_dir)
    upkeep.record_evaluation(table, feed.withColumn("exited", F.lit("0")), models)
    upkeep.record_evaluation(table, feed, models)
    assert_matches_sql(table.read(), upkeep_sql.EVALUATION_HISTORY, odd_dir)


def test_label_upsert_is_idempotent(spark, odd_dir, feed):
    merged_df = upkeep.merge_training_table(spark, odd_dir)
    assert_same_rows(
        upsert_latest_labels(merged_df, feed).drop("origin"), merged_df.drop("origin")
    )


def test_training_table_with_duplicate_customer_is_not_committed(spark, tmp_path):
    tables = generate_edge_case_tables()
    tables["churn_source"] += tables["churn_source"][:1]
    with pytest.raises(InputError, match="customer_id 1 repeats"):
        upkeep.merge_training_table(
            spark, write_tables(spark, tmp_path, tables), f"{tmp_path}/out"
        )
    assert Versions(spark, f"{tmp_path}/out").newest() is None


def test_every_record_is_either_accepted_or_quarantined(spark, odd_dir, feed, tmp_path):
    violations_df = quality.quarantine_bad_records(spark, odd_dir, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/quarantined=false")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined=true")
    assert_same_rows(accepted_df.union(quarantined_df), feed.distinct())
    assert_same_rows(
        quarantined_df.select("record_id"), violations_df.select("record_id").distinct()
    )
