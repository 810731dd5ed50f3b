"""Tests for file scoring, the JSON preview, and the satisfaction score."""

import csv
import json
import math
from io import StringIO
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from staylens.operators import lookups
from staylens.operators.model import Model
from staylens.plans import columns, satisfaction, scoring, terms_sql
from staylens.schema import SATISFACTION, InputError
from staylens.sources.tables import read_table
from staylens.sources.text_files import read_csv, write_csv
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    max_partition_rows,
    get_executed_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def feed_csv(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    write_csv(
        read_table(spark, odd_dir, "scoring_feed").drop("exited", SATISFACTION), folder
    )
    return folder


def test_score_csv_returns_one_result_per_input_row(spark, odd_dir, feed_csv, tmp_path):
    scoring.score_csv(spark, feed_csv, odd_dir, str(tmp_path), "candidate", n_reasons=1)
    scores = scoring.score_csv(
        spark, feed_csv, odd_dir, str(tmp_path), "live", multiline=True
    )
    header = read_csv(spark, str(tmp_path)).columns
    assert [name.lower() for name in header] == scores.columns
    assert header[2:6] == ["Prediction", "Probability", "Top_1_Feat", "Top_1_Feat_SHAP"]
    sql = f"""{terms_sql.explaining(terms_sql.RECORDS, "record_id")}
        SELECT record_id::VARCHAR AS record_id, customer_id::VARCHAR AS customer_id,
               prediction, probability, COLUMNS('top_.*')
        FROM (SELECT record_id FROM scoring_feed) JOIN explained USING (record_id)"""
    assert_matches_sql(scores, sql, odd_dir)


def test_invalid_requests_are_rejected_before_writing_output(
    spark, odd_dir, feed_csv, tmp_path
):
    output = tmp_path / "scores"
    for options, message in [
        ({"model_name": "live", "n_reasons": 14}, "14 reasons"),
        ({"model_name": "retired"}, "no model named 'retired'"),
        ({}, "candidate, live"),
    ]:
        with pytest.raises(InputError, match=message):
            scoring.score_csv(spark, feed_csv, odd_dir, str(output), **options)
    df = read_csv(spark, feed_csv).drop("gender")
    with pytest.raises(InputError, match="gender"):
        scoring.score_to_csv(df, Model.load(spark, odd_dir, "live"), str(output))
    assert not output.exists()
    with pytest.raises(InputError, match="cannot replace the input"):
        scoring.score_csv(spark, feed_csv, odd_dir, f"file://{feed_csv}/", "live")


def test_scoring_is_single_lazy_pass_with_column_pruning(spark, odd_dir):
    model = Model.load(spark, odd_dir, "live").explaining()
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    scored = model.transform(read_table(spark, odd_dir, "scoring_feed"))
    plan = get_executed_plan(
        scored.filter("prediction = 1").select("record_id", "top_1_feat")
    )
    assert set(get_job_ids()) <= job_ids_before
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 3
    assert plan.count("ArrowEvalPython") == 1
    assert SATISFACTION not in plan and "as_of" not in plan


def test_scoring_with_large_lookups_is_single_lazy_pass(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    model = Model.load(spark, odd_dir, "live")
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    plan = get_executed_plan(
        model.transform(read_table(spark, odd_dir, "scoring_feed"))
    )
    assert set(get_job_ids()) <= job_ids_before
    assert plan.count("FileScan parquet [record_id") == 1


def test_scoring_with_large_lookups_preserves_input_order(
    spark, odd_dir, tmp_path, monkeypatch, many_tasks
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    feed = read_table(spark, odd_dir, "scoring_feed")
    write_csv(feed.repartition(5, "surname"), f"{tmp_path}/in")
    scoring.score_csv(
        spark, f"{tmp_path}/in", odd_dir, f"{tmp_path}/out", "live", multiline=True
    )

    def read_record_ids(folder):
        texts = (
            part.read_bytes().decode()
            for part in sorted(tmp_path.glob(f"{folder}/part-*"))
        )
        return [
            row["record_id"]
            for text in texts
            for row in csv.DictReader(StringIO(text, ""))
        ]

    assert read_record_ids("out") == read_record_ids("in") != []


def test_rows_sorted_per_task_do_not_exceed_file_row_limit(
    spark, odd_dir, tmp_path, monkeypatch, setting
):
    monkeypatch.setattr(scoring, "ROWS_PER_CSV_FILE", 10, raising=False)
    setting("spark.sql.shuffle.partitions", "1")
    setting("spark.sql.files.maxPartitionBytes", "1000")
    inputs = Model.load(spark, odd_dir, "live").inputs
    ids = [str(-i % 70) for i in range(200)]
    lines = [",".join(["customer_id", *inputs]), *(i + "," * len(inputs) for i in ids)]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    scoring.score_csv(
        spark, f"{tmp_path}/in.csv", odd_dir, f"{tmp_path}/out", "live", 0
    )
    ids_by_task = {}
    for part in sorted(tmp_path.glob("out/part-*")):
        written_ids = [
            row["customer_id"] for row in csv.DictReader(part.read_text().splitlines())
        ]
        ids_by_task.setdefault(part.name.split("-")[1], []).extend(written_ids)
    assert sum(ids_by_task.values(), []) == ids
    assert max(map(len, ids_by_task.values())) <= 10


def test_feature_matrix_is_sorted_in_arrival_order(spark, odd_dir, many_tasks):
    feed = read_table(spark, odd_dir, "scoring_feed")
    prepared = Model.load(spark, odd_dir, "live").preparation.transform(feed)
    expected = sorted(
        prepared.collect(), key=lambda row: (row.batch_date, row.record_id)
    )
    matrix = columns.select_features(spark, odd_dir)
    assert max_partition_rows(matrix) < len(expected) / 2
    assert collect_rows(matrix) == [
        tuple(row[name] for name in matrix.columns) for row in expected
    ]


def test_preview_returns_first_records_as_json(spark, odd_dir):
    feed = read_table(spark, odd_dir, "scoring_feed")
    scored = Model.load(spark, odd_dir, "live").explaining().transform(feed.distinct())
    first_rows = sorted(
        scored.collect(), key=lambda row: (row.batch_date, row.record_id)
    )[:5]
    expected = [
        {"Prediction": row.prediction, "Probability": row.probability}
        | {f"Top_{i}_Feat": row[f"top_{i}_feat"] for i in range(1, 6)}
        | {f"Top_{i}_Feat_SHAP": row[f"top_{i}_feat_shap"] for i in range(1, 6)}
        for row in first_rows
    ]
    assert (
        json.loads(scoring.preview_as_json(spark, odd_dir, odd_dir, "live")) == expected
    )
    preview_rows = scoring.score_preview_json(spark, odd_dir).collect()
    assert {row[:4]: json.loads(row.json_text) for row in preview_rows} == {
        (row.record_id, row.prediction, row.probability, row.top_1_feat): result
        for row, result in zip(first_rows, expected)
    }


def test_preview_uses_latest_saved_model(spark, odd_dir, empty_dir, tmp_path):
    for name in ("live", "candidate"):
        Model.load(spark, odd_dir, name).save(str(tmp_path))
        expected = scoring.preview_as_json(spark, odd_dir, odd_dir, name)
        assert scoring.preview_as_json(spark, odd_dir, str(tmp_path)) == expected
    assert scoring.preview_as_json(spark, empty_dir, str(tmp_path)) == "[]"


def test_scores_are_partitioned_by_source_file_in_row_order(
    spark, odd_dir, tmp_path, many_tasks
):
    scores = scoring.score_delivered_files(spark, odd_dir, str(tmp_path))
    row_nos_by_file = {
        unquote(folder.name.removeprefix("file_name=")): [
            int(row["row_no"])
            for part in sorted(folder.glob("part-*"))
            for row in csv.DictReader(part.read_text().splitlines())
        ]
        for folder in tmp_path.glob("scores/file_name=*")
    }
    row_counts = scores.groupBy("file_name").count().collect()
    assert row_nos_by_file == {
        file_name: list(range(n_rows)) for file_name, n_rows in row_counts
    }
    assert collect_rows(read_csv(spark, f"{tmp_path}/refused")) == [
        ("no_age.csv", "age tenure")
    ]


def test_satisfaction_rounds_half_to_even_and_clips_to_range(table):
    df = table(zip([0.4, 1.5, 2.5, 3.5, 6.2, 2e9, None]), "x double")
    assert collect_column(df, satisfaction.round_and_clip(F.col("x"))) == [
        1,
        2,
        2,
        4,
        5,
        5,
        None,
    ]


def test_satisfaction_is_added_to_every_csv_row(spark, odd_dir, tmp_path):
    write_csv(read_table(spark, odd_dir, "churn_source"), f"{tmp_path}/in")
    enriched = satisfaction.add_satisfaction_to_csv(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    for row in enriched.collect():
        n_products = brute_force.number(row.num_of_products)
        if n_products is None:
            assert row[-3:] == (None, None, None)
        else:
            has_churned = brute_force.number(row.exited) == 1
            assert row.base_score == approx(2 + 0.7 * n_products - 0.8 * has_churned)
            assert row[SATISFACTION] == min(
                5, max(1, round(row.base_score + row.noise))
            )
    expected = enriched.drop("base_score", "noise")
    written = read_csv(spark, f"{tmp_path}/out")
    assert_same_rows(
        written, expected.withColumn(SATISFACTION, F.col(SATISFACTION).cast("string"))
    )


def test_satisfaction_noise_is_deterministic_and_uncorrelated(spark, medium_dir):
    customers = read_table(spark, medium_dir, "churn_source")
    enriched = satisfaction.with_satisfaction(customers)
    assert_same_rows(
        enriched, satisfaction.with_satisfaction(customers.repartition(3, "surname"))
    )
    base, noise = np.transpose(
        collect_rows(enriched.select("base_score", "noise").dropna())
    )
    tolerance = 3 / math.sqrt(len(noise))
    assert (noise.mean(), noise.std()) == approx((0, 0.8), abs=tolerance)
    assert abs(np.corrcoef(base, noise)[0, 1]) < tolerance
