"""Tests that approximate reports stay within their documented error bounds."""

import math
from itertools import combinations
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from staylens.operators.model import Model
from staylens.operators.records import filter_labelled
from staylens.plans import explanations, quality
from staylens.schema import CATEGORIES, FEATURES, NUMERIC_INPUTS
from staylens.sources.tables import read_table, table_path
from tests import brute_force
from tests.compare import assert_same_rows, collect_column
from tests.samples import MISSING_VALUES


@pytest.fixture(scope="module")
def varied_dir(spark, odd_dir, tmp_path_factory):
    """Extend the edge-case feed with enough distinct values to exceed every sketch's capacity."""
    data_dir = str(tmp_path_factory.mktemp("varied"))
    high_cardinality_df = spark.range(90_000, numPartitions=4).selectExpr(
        "id + 20000 AS record_id",
        "DATE '2025-07-07' + int(id % 2) AS batch_date",
        "id AS customer_id",
        "string(if(id % 5 < 2, floor(sqrt(id) / 2), id)) AS surname",
        "string(pmod(xxhash64(id), 1000000) / 4) AS balance",
    )
    feed_df = read_table(spark, odd_dir, "scoring_feed").unionByName(
        high_cardinality_df, allowMissingColumns=True
    )
    feed_df.write.parquet(table_path(data_dir, "scoring_feed"))
    return data_dir


@pytest.fixture(scope="module")
def varied(spark, varied_dir):
    return read_table(spark, varied_dir, "scoring_feed").toArrow().to_pylist()


def test_approx_distinct_counts_are_within_tolerance(spark, varied_dir, varied):
    estimates = quality.approx_distinct_values(spark, varied_dir).collect()
    assert len(estimates) == 4 * (1 + len({row["batch_date"] for row in varied}))
    for batch_date, name, n_present, estimate in estimates:
        raw_values = [
            row[name] for row in varied if batch_date in (None, row["batch_date"])
        ]
        values = [value for value in raw_values if value not in MISSING_VALUES]
        assert n_present == len(values)
        assert estimate == approx(len(set(values)), rel=0.03)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, varied_dir, tmp_path):
    feed_df = read_table(spark, varied_dir, "scoring_feed")
    feed_df.union(feed_df).repartition(7).write.parquet(
        table_path(str(tmp_path), "scoring_feed")
    )
    original_df, duplicated_df = (
        quality.approx_distinct_values(spark, d) for d in (varied_dir, str(tmp_path))
    )
    assert_same_rows(original_df.drop("n_present"), duplicated_df.drop("n_present"))


def test_approx_frequent_categories_are_within_tolerance(spark, varied_dir, varied):
    estimates = quality.approx_frequent_categories(spark, varied_dir).collect()
    for name in CATEGORIES:
        counts = Counter(row[name] for row in varied if row[name] not in MISSING_VALUES)
        by_category = {row.category: row for row in estimates if row.feature == name}
        n_present = counts.total()
        assert {
            value for value, n in counts.items() if n >= 0.005 * n_present
        } <= by_category.keys()
        for value, row in by_category.items():
            assert row.n_present == n_present
            assert counts[value] >= 0.004 * n_present
            assert row.approx_count == approx(counts[value], abs=0.0005 * n_present)


def test_approx_percentiles_are_within_rank_error(spark, varied_dir, varied):
    estimates = sorted(quality.approx_feature_quantiles(spark, varied_dir).collect())
    for name in NUMERIC_INPUTS:
        numbers = np.sort(
            [x for row in varied if (x := brute_force.number(row[name])) is not None]
        )
        rows = [row for row in estimates if row.feature == name]
        assert tuple(row.pct for row in rows) == quality.PERCENTILES
        for _, pct, n_numbers, value in rows:
            ranks = np.flatnonzero(numbers == value) + 1
            assert n_numbers == len(numbers)
            assert np.abs(ranks - pct * n_numbers / 100).min() <= 0.001 * n_numbers + 1


def test_sketches_handle_empty_input(spark, empty_dir):
    assert (
        collect_column(
            quality.approx_distinct_values(spark, empty_dir), "approx_distinct"
        )
        == [0] * 4
    )
    percentiles_df = quality.approx_feature_quantiles(spark, empty_dir)
    assert collect_column(percentiles_df, "approx_value") == [None] * 56
    assert quality.approx_frequent_categories(spark, empty_dir).isEmpty()


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def explained(request, spark):
    """Return a data directory and its records with exact SHAP values from the deep model."""
    data_dir = request.getfixturevalue(request.param)
    records_df = read_table(spark, data_dir, "scoring_feed").distinct()
    exact_pdf = Model.load(spark, data_dir, "candidate").explain(records_df).toPandas()
    return data_dir, exact_pdf.sort_values("record_id")


def test_approx_shap_values_are_close_to_exact(spark, explained):
    data_dir, exact_pdf = explained
    approx_pdf = (
        explanations.approx_shap_values(spark, data_dir)
        .toPandas()
        .sort_values("record_id")
    )
    estimates = np.stack(approx_pdf.contributions)
    expected = np.stack(exact_pdf.contributions)
    assert list(approx_pdf.probability) == list(exact_pdf.probability)
    assert (
        np.abs(approx_pdf.base_value + estimates.sum(1) - approx_pdf.probability).max()
        < 1e-12
    )
    assert np.abs(estimates - expected).sum() < 0.1 * np.abs(expected).sum()
    assert list(estimates.any(0)) == list(expected.any(0))


def test_sampled_feature_importance_is_within_sampling_error(spark, explained):
    data_dir, exact_pdf = explained
    abs_shap = dict(zip(FEATURES, np.abs(np.stack(exact_pdf.contributions)).T))
    rows = explanations.sampled_feature_importance(spark, data_dir).collect()
    assert tuple(row.feature for row in rows) == FEATURES
    for feature, n_sampled, mean in rows:
        assert n_sampled == min(2000, len(exact_pdf))
        assert mean == approx(
            abs_shap[feature].mean(), abs=4 * abs_shap[feature].std() / math.sqrt(2000)
        )


def test_permuted_accuracy_is_close_to_expected_value(spark, odd_dir):
    model = Model.load(spark, odd_dir, "live")
    customers_df = model.preparation.transform(
        filter_labelled(read_table(spark, odd_dir, "churn_source"))
    )
    rows = customers_df.toArrow().to_pylist()
    reference = brute_force.ReferenceForest(model.forest.nodes.collect())

    def compute_accuracy(**overrides):
        return np.mean(
            [
                (reference.probability(row | overrides) > 0.5) == row["exited"]
                for row in rows
            ]
        )

    report = explanations.permutation_importance(spark, odd_dir).collect()
    assert tuple(row.feature for row in report) == FEATURES
    for feature, baseline_accuracy, permuted_accuracy in report:
        counts = Counter(row[feature] for row in rows)
        expected = sum(
            n * compute_accuracy(**{feature: value}) for value, n in counts.items()
        ) / len(rows)
        assert baseline_accuracy == approx(compute_accuracy())
        assert permuted_accuracy == approx(expected, abs=1 / math.sqrt(len(rows)))
        assert feature != "has_cr_card" or permuted_accuracy == baseline_accuracy


def test_permuting_strongest_features_reduces_accuracy_most(spark, medium_dir):
    report_df = explanations.permutation_importance(spark, medium_dir).orderBy(
        "shuffled_accuracy"
    )
    assert set(collect_column(report_df, "feature")[:3]) == {
        "age",
        "num_of_products",
        "is_active_member",
    }


def test_interaction_report_aggregates_all_customers(spark, odd_dir, empty_dir):
    model = Model.load(spark, odd_dir, "live")
    features_df = model.preparation.with_feature_values(
        read_table(spark, odd_dir, "churn_source")
    )
    interactions = np.stack(
        model.forest.with_interactions(features_df).toPandas().interactions
    )
    report = {
        r[:2]: r[2:]
        for r in explanations.feature_interactions(spark, odd_dir).collect()
    }
    assert report == {
        pair: approx((column.mean(), np.abs(column).mean(), np.abs(column).max()))
        for pair, column in zip(combinations(FEATURES, 2), interactions.T, strict=True)
    }
    assert explanations.feature_interactions(spark, empty_dir).count() == 78
