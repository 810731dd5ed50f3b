"""Tests for training jobs using binned training, the code path for large tables."""

import pytest

from staylens.plans import experiments
from tests.brute_force import roc_area

pytestmark = pytest.mark.usefixtures("binned_training")


def test_deeper_forests_have_more_leaves_and_high_auc(spark, medium_dir):
    results = sorted(
        experiments.tune_forest(spark, medium_dir, None, [20], [4, 12]).collect()
    )
    assert 20 * 4 < results[0].n_leaves <= 20 * 2**4 < results[1].n_leaves <= 20 * 2**12
    assert all(0.8 < row.roc_area < 0.92 for row in results)


def test_feature_elimination_uses_binned_tree_importance(spark, medium_dir):
    steps = sorted(
        experiments.eliminate_features(spark, medium_dir, drop_at_once=8).collect()
    )
    assert [step.n_features for step in steps] == [13, 5] and "age" in steps[1].features
    assert steps[0].roc_area > 0.8 and steps[1].roc_area > 0.75


def test_binned_training_supports_additional_feature(spark, medium_dir):
    report_df = experiments.satisfaction_leak_check(spark, medium_dir)
    auc_by_variant = dict(report_df.select("variant", "roc_area").collect())
    assert auc_by_variant["with_score"] > auc_by_variant["without_score"] > 0.78
