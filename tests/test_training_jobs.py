"""Tests for training jobs and experiments, evaluated on held-out customers."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pytest import approx

from staylens.functions import cells
from staylens.operators.model import Model
from staylens.operators.records import filter_labelled
from staylens.operators.training import ForestSettings
from staylens.plans import experiments
from staylens.sources.tables import read_table
from tests.brute_force import ReferenceForest, roc_area
from tests.compare import collect_column

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=5, max_depth=3)


@pytest.fixture(scope="module")
def n_labelled(spark, medium_dir):
    return filter_labelled(read_table(spark, medium_dir, "churn_source")).count()


def validate_and_get_test_rows(results):
    """Check the invariants common to all training job results and return the held-out rows."""
    results = results.toPandas()
    test_rows = results[results.held_out]
    assert len(test_rows) == math.ceil(len(results) / 5)
    assert (
        results[~results.held_out][["probability", "prediction"]].isna().all(axis=None)
    )
    assert test_rows.probability.between(0, 1).all()
    assert (test_rows.prediction == (test_rows.probability > 0.5)).all()
    return test_rows


def test_cross_validation(spark, medium_dir, n_labelled, tmp_path):
    rows = experiments.cross_validate_forest(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    is_correct = rows.prediction == rows.exited
    assert rows.customer_id.nunique() == len(rows) == n_labelled
    assert np.ptp(np.bincount(rows.fold_no, minlength=5)) <= 1
    assert is_correct.mean() > 1 - rows.exited.mean()
    assert 0.82 < roc_area(rows.exited, rows.probability) < 0.9
    metrics_df = spark.read.parquet(str(tmp_path)).select("fold_no", "accuracy")
    assert dict(metrics_df.collect()) == approx(
        is_correct.groupby(rows.fold_no).mean().to_dict()
    )


def test_ablating_age_lowers_roc_auc(spark, medium_dir):
    rows = experiments.feature_ablation(spark, medium_dir).collect()
    variants = {row.variant: row for row in rows}
    n_features = {
        "all": 13,
        "no_ratios": 11,
        "no_surname": 12,
        "no_gender": 12,
        "no_age": 11,
    }
    assert {name: row.n_features for name, row in variants.items()} == n_features
    assert variants["all"].roc_area > max(0.82, variants["no_age"].roc_area + 0.03)


def test_satisfaction_score_leakage_inflates_roc_auc(spark, medium_dir):
    metrics_df = experiments.satisfaction_leak_check(spark, medium_dir)
    auc_by_variant = dict(metrics_df.select("variant", "roc_area").collect())
    assert auc_by_variant["with_score"] > auc_by_variant["without_score"] > 0.78


def test_monthly_backtest_trains_on_earlier_months(spark, medium_dir):
    labelled_df = filter_labelled(
        read_table(spark, medium_dir, "scoring_feed")
    ).distinct()
    counts = Counter(
        day.replace(day=1) for day in collect_column(labelled_df, "batch_date")
    )
    monthly_results = sorted(
        experiments.monthly_retrain_backtest(spark, medium_dir).collect()
    )
    assert [row.month_start for row in monthly_results] == sorted(counts)[1:]
    for row in monthly_results:
        assert row.n_test == counts[row.month_start]
        assert row.n_train == sum(
            n for month, n in counts.items() if month < row.month_start
        )
        assert row.roc_area > 0.76


def test_monthly_backtest_skips_unlabelled_months(spark, odd_dir, empty_dir):
    months = collect_column(
        experiments.monthly_retrain_backtest(spark, odd_dir), "month_start"
    )
    assert sorted(months) == [date(2025, month, 1) for month in (2, 3, 4)]
    assert experiments.monthly_retrain_backtest(spark, empty_dir).isEmpty()


def test_feature_elimination_retains_important_features(spark, medium_dir, tmp_path):
    steps = sorted(
        experiments.eliminate_features(spark, medium_dir, str(tmp_path)).collect()
    )
    assert [step.n_features for step in steps] == [13, 11, 9, 7, 5]
    assert all(len(step.features) == step.n_features for step in steps)
    for before, after in zip(steps, steps[1:]):
        assert after.features == [
            name for name in before.features if name in after.features
        ]
    assert "age" in steps[-1].features
    assert min(step.roc_area for step in steps) > 0.8
    used_features = collect_column(
        Model.load(spark, str(tmp_path)).forest.nodes, "feature"
    )
    assert set(used_features) == {"", *steps[-1].features}


@pytest.fixture
def parsed_columns(monkeypatch):
    """Spy on `cells.number`, recording the column name each time a column is parsed as numeric."""
    names, parse_number = [], cells.number
    monkeypatch.setattr(
        cells, "number", lambda name: names.append(name) or parse_number(name)
    )
    return names


def test_cross_validation_parses_columns_once(spark, odd_dir, parsed_columns):
    experiments.cross_validate_forest(spark, odd_dir, n_folds=2)
    assert parsed_columns.count("age") == 1


def test_monthly_backtest_parses_columns_once(spark, odd_dir, parsed_columns):
    experiments.monthly_retrain_backtest(spark, odd_dir)
    assert parsed_columns.count("age") == 1
