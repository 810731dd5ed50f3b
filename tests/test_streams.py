"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.functions.cells import null_if_placeholder
from staylens.operators import lookups
from staylens.operators.cleaning import learn_fill_values, parse_inputs
from staylens.operators.metrics import confusion_matrix
from staylens.operators.model import Model
from staylens.operators.records import (
    filter_labelled,
    recency_key,
    union_tables,
    upsert_latest_labels,
)
from staylens.operators.training import ForestSettings, TrainingSet
from staylens.schema import CHURN_SPEC, INPUTS, InputError
from staylens.sources.folders import Folder
from staylens.sources.tables import read_table
from staylens.streaming import monitors, retraining, scoring
from staylens.streaming.feed import STATE_STORE_SETTINGS, read_feed
from tests.compare import assert_same_rows, collect_column

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=5, max_depth=3)


@pytest.fixture
def feed(spark, odd_dir):
    return read_table(spark, odd_dir, "scoring_feed")


@pytest.fixture(scope="module")
def live(spark, odd_dir):
    return Model.load(spark, odd_dir, "live")


@pytest.fixture
def parts(feed):
    """Split the feed into two overlapping batches that are not in event-time order."""
    return feed.filter("record_id > 4000"), feed.filter("record_id < 6000")


@pytest.fixture
def deliver(spark, tmp_path):
    def append_to_landing(df):
        df.write.mode("append").parquet(f"{tmp_path}/landing")
        return read_feed(spark, f"{tmp_path}/landing")

    return append_to_landing


@pytest.fixture
def job_dir(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Run a stream that fails after writing its output but before committing its checkpoint."""
    write_note = Folder.write_note

    def write_then_fail(*args):
        write_note(*args)
        raise RuntimeError("stopped on purpose")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Folder, "write_note", write_then_fail)
            start_query().awaitTermination()

    return run


@pytest.fixture
def run_with_stops(parts, deliver, job_dir, stop_after_writing):
    def run(start_query):
        start_query(deliver(parts[0]), job_dir=job_dir).awaitTermination()
        start_second_batch = partial(start_query, deliver(parts[1]), job_dir=job_dir)
        stop_after_writing(start_second_batch)
        start_second_batch().awaitTermination()

    return run


def test_each_record_is_scored_exactly_once(spark, feed, live, parts, deliver, job_dir):
    model = live.explaining()
    for batch in parts:
        stream_df = deliver(batch)
        scoring.start_scoring(stream_df, model, job_dir).awaitTermination()
    # Delete the commit log entry so the last micro-batch appears to have been interrupted.
    for entry in Path(job_dir, "checkpoint", "commits").glob("*1*"):
        entry.unlink()
    scoring.start_scoring(stream_df, model, job_dir).awaitTermination()
    scores = scoring.read_scores(spark, job_dir)
    assert_same_rows(scores, model.transform(feed.distinct()).select(scores.columns))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_scoring_with_non_broadcast_lookup(
    spark, feed, live, deliver, job_dir, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    scoring.start_scoring(deliver(feed), live, job_dir).awaitTermination()
    scores = scoring.read_scores(spark, job_dir)
    assert_same_rows(scores, live.score(feed.distinct()).select(scores.columns))


def test_daily_risk_groups_by_utc_date(
    spark, feed, live, job_dir, run_with_stops, setting
):
    setting("spark.sql.session.timeZone", "Pacific/Honolulu")
    run_with_stops(partial(monitors.start_daily_risk, model=live))
    setting("spark.sql.session.timeZone", "UTC")
    daily_risk = monitors.daily_risk_table(spark, job_dir).read()
    expected = (
        live.score(feed.distinct().filter("as_of IS NOT NULL"))
        .groupBy(F.to_date("as_of"), null_if_placeholder("geography"))
        .agg(F.count("*"), F.sum("prediction"), F.avg("probability"))
    )
    assert_same_rows(daily_risk, expected.toDF(*daily_risk.columns))


def test_customer_risk(spark, feed, live, job_dir, run_with_stops):
    run_with_stops(partial(monitors.start_customer_risk, model=live))
    risks = monitors.customer_risk_table(spark, job_dir).read().drop("recent")
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(recency_key().desc())
    )
    expected = (
        live.score(feed.distinct().filter("customer_id IS NOT NULL"))
        .withColumn("place", rank)
        .groupBy("customer_id")
        .agg(
            F.min_by("record_id", "place"),
            F.min_by("probability", "place"),
            F.expr("avg(probability) FILTER (WHERE place <= 3)"),
            F.max("probability"),
        )
    )
    assert_same_rows(risks, expected.toDF(*risks.columns))


def test_confusion_matrix(spark, feed, live, job_dir, run_with_stops):
    run_with_stops(partial(monitors.start_confusion_matrix, model=live))
    matrix = monitors.running_confusion_table(spark, job_dir).read()
    expected = confusion_matrix(live.score(filter_labelled(feed.distinct())))
    assert_same_rows(matrix, expected.toDF(*matrix.columns))


def test_fill_values(spark, feed, job_dir, run_with_stops):
    run_with_stops(monitors.start_fill_values)
    rows = monitors.running_fills_table(spark, job_dir).read().collect()
    inputs = parse_inputs(feed.distinct(), CHURN_SPEC)
    non_null_counts = inputs.agg(
        *(F.count(name).alias(name) for name in INPUTS)
    ).first()
    fill_values = {row.feature: row.fill_text or row.fill_number for row in rows}
    assert fill_values == learn_fill_values(inputs, INPUTS)
    assert {row.feature: row.n_used for row in rows} == non_null_counts.asDict()


def test_running_mode_updates_across_batches(spark, deliver, job_dir):
    fills_table = monitors.running_fills_table(spark, job_dir)
    batches = [(0, 3, "M", "M"), (3, 2, "F", "M"), (5, 1, "F", "F")]
    for first_id, n_records, gender, expected_mode in batches:
        records = spark.range(first_id, first_id + n_records).toDF("record_id")
        stream_df = deliver(records.withColumn("gender", F.lit(gender)))
        monitors.start_fill_values(stream_df, job_dir).awaitTermination()
        assert collect_column(fills_table.read().filter("n_used > 0"), "fill_text") == [
            expected_mode
        ]
    assert fills_table.read().count() == len(INPUTS)


def assert_scored_by(spark, job_dir, expected_by_model):
    scores = scoring.published_scores_table(spark, job_dir).read()
    assert_same_rows(
        scores, union_tables(expected_by_model, "model_name").select(scores.columns)
    )


def test_model_swap_leaves_existing_scores_unchanged(
    spark, odd_dir, live, parts, deliver, job_dir, stop_after_writing
):
    model_dir = f"{job_dir}-model"
    start_query = partial(
        scoring.start_scoring_as_published, deliver(parts[0]), model_dir, job_dir
    )
    with pytest.raises(InputError, match="no model is saved"):
        start_query()
    live.save(model_dir)
    stop_after_writing(start_query)
    candidate = Model.load(spark, odd_dir, "candidate")
    candidate.save(model_dir)
    deliver(parts[1])
    start_query().awaitTermination()
    expected = {"live": live.score(parts[0]), "candidate": candidate.score(parts[1])}
    assert_scored_by(spark, job_dir, expected)


def test_scoring_continues_during_retraining(
    spark, odd_dir, feed, live, parts, deliver, job_dir, monkeypatch
):
    customers = read_table(spark, odd_dir, "churn_source")
    labelled_df = filter_labelled(upsert_latest_labels(customers, feed))
    expected_model = TrainingSet(labelled_df, "customer_id").grow(SMALL_FOREST_SETTINGS)
    training_started = threading.Event()
    resume_training = threading.Event()
    grow = TrainingSet.grow

    def blocking_grow(*args):
        training_started.set()
        assert resume_training.wait(120)
        return grow(*args)

    monkeypatch.setattr(TrainingSet, "grow", blocking_grow)
    model_dir = f"{job_dir}-model"
    trigger_interval = "100 milliseconds"
    live.save(model_dir)
    stream_df = deliver(parts[0])
    query = scoring.start_scoring_as_published(
        stream_df, model_dir, job_dir, trigger_interval
    )
    labels_dir = f"{job_dir}-labels"

    def retrain():
        retraining.start_storing_labels(stream_df, labels_dir).awaitTermination()
        return retraining.retrain(
            customers, labels_dir, model_dir, SMALL_FOREST_SETTINGS
        )

    try:
        retrain_future = ThreadPoolExecutor(1).submit(retrain)
        assert training_started.wait(120)
        deliver(parts[1])
        query.processAllAvailable()
        resume_training.set()
        assert retrain_future.result() and retrain()
        deliver(feed)
        query.processAllAvailable()
        assert retrain() is None
    finally:
        resume_training.set()
        query.stop()
    live_scores = live.score(parts[0].union(parts[1]))
    expected = {"live": live_scores, "retrained-2": expected_model.score(feed)}
    assert_scored_by(spark, job_dir, expected)
