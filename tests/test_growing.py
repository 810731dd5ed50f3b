"""Tests for forests too large for one process, simulated with small tables and lowered limits."""

import math
import random

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pytest import approx

from staylens.operators import forest as forest_module
from staylens.operators import growing, growth_math, training
from staylens.operators.forest import Forest
from staylens.operators.growth_math import NODE_DTYPE, SplitRules
from staylens.operators.training import ForestSettings, TrainingSet
from staylens.schema import FeatureSpec
from tests.brute_force import ReferenceForest
from tests.compare import collect_column, collect_rows
from tests.samples import NODES_SCHEMA, generate_random_nodes

SPEC = FeatureSpec(("x", "y", "step", "noise"), categories=())
SCHEMA = "id int, x double, y double, step double, noise double, label int"

_rng = random.Random(4)
POINTS = [
    (_rng.random(), _rng.random(), _rng.randrange(3), _rng.random())
    for _ in range(1200)
]
ROWS = [
    (i, *p, int(p[0] + p[1] / 2 + _rng.gauss(0, 0.2) > 1.05))
    for i, p in enumerate(POINTS)
]


def refuse(*_):
    raise AssertionError("this would gather too much in one place")


@pytest.fixture
def without_mllib(monkeypatch):
    monkeypatch.setattr(RandomForestRegressor, "fit", refuse)


def test_large_forest_is_trained_in_executor_tasks(table, without_mllib):
    forest = (
        TrainingSet(table(ROWS, SCHEMA), "id", "label", SPEC)
        .grow(ForestSettings(420))
        .forest
    )
    assert (forest.n_trees, forest.n_leaves > 420 * 100) == (420, True)
    nodes = forest.nodes.filter("tree_no < 30").collect()
    counts = {node[:2]: np.array([node.n0, node.n1]) for node in nodes}
    for node in nodes:
        if node.feature:
            child_counts = (
                counts[node.tree_no, node.left_no] + counts[node.tree_no, node.right_no]
            )
            assert list(child_counts) == [node.n0, node.n1]
        else:
            assert node[3:6] == (0, -1, -1) and node.n0 + node.n1 > 0
    sample_sizes = np.array([counts[tree_no, 0].sum() for tree_no in range(30)])
    assert 0 < np.abs(sample_sizes - len(ROWS)).max() < 5 * math.sqrt(len(ROWS))
    reference = ReferenceForest(nodes)
    is_correct = [
        (reference.probability(dict(zip(SPEC.inputs, x))) > 0.5) == y
        for _, *x, y in ROWS
    ]
    assert np.mean(is_correct) > 0.98


def test_level_wise_and_subtree_training_match_for_any_partitioning(table, monkeypatch):
    monkeypatch.setattr(training, "MAX_HELD_LEAVES", 0)
    monkeypatch.setattr(growing, "BLOCK_ROWS", 500)
    df = table(ROWS, SCHEMA)
    settings = ForestSettings(20, 4, 200, balanced=True, seed=-1)
    level_wise_forest = TrainingSet(df, "id", "label", SPEC).grow(settings).forest
    monkeypatch.setattr(growing, "MAX_HELD_LEAVES", 0)
    monkeypatch.setattr(growing, "SUBTREE_ROWS", 700)
    shuffled_df = df.orderBy("noise").repartition(3)
    subtree_forest = TrainingSet(shuffled_df, "id", "label", SPEC).grow(settings).forest
    assert sorted(collect_rows(subtree_forest.nodes)) == sorted(
        collect_rows(level_wise_forest.nodes)
    )
    assert subtree_forest.base_value == approx(0.5, abs=0.02)


@pytest.mark.parametrize(("min_leaf_rows", "weights"), [(1, (1, 1)), (7, (2, 5))])
def test_each_split_has_lowest_gini_impurity_among_candidates(min_leaf_rows, weights):
    rng = np.random.default_rng(3)
    bins = rng.integers(8, size=(5, 400))
    bootstrap_counts = rng.integers(1, 4, 400)
    labels = (bins[0] + rng.integers(8, size=400) > 8).astype(int)
    rules = SplitRules((0, 1, 3, 4), 8, 30, min_leaf_rows, weights, seed=1)
    encoded_samples = np.vstack([2 * bins + labels, bootstrap_counts]).astype(np.uint8)
    nodes = growth_math.grow_subtree(
        np.array([(0, 0, -1, 0, 0, 0)], NODE_DTYPE), encoded_samples, rules
    )

    def count_by_class(mask):
        return np.bincount(labels[mask], bootstrap_counts[mask], 2)

    def compute_impurity(*masks):
        return sum(
            2 * a * b / (a + b)
            for a, b in (count_by_class(mask) * weights for mask in masks)
        )

    def split_mask(mask, feature_index, threshold):
        return mask & (bins[feature_index] <= threshold), mask & (
            bins[feature_index] > threshold
        )

    pending_masks = {0: np.full(400, True)}
    for (_, node_no, feature_index, threshold, *counts), candidate_features in zip(
        nodes.tolist(), rules.tried(nodes)
    ):
        node_mask = pending_masks.pop(node_no)
        assert (
            counts == list(count_by_class(node_mask))
            and len({*candidate_features} - {2}) == 2
        )
        splits = [
            split_mask(node_mask, i, bin_index)
            for i in candidate_features
            for bin_index in range(8)
        ]
        valid_splits = [
            s
            for s in splits
            if min(count_by_class(mask).sum() for mask in s) >= min_leaf_rows
        ]
        child_masks = (
            split_mask(node_mask, feature_index, threshold)
            if feature_index >= 0
            else ()
        )
        min_impurity = min(
            compute_impurity(*split) for split in [*valid_splits, [node_mask]]
        )
        assert compute_impurity(*child_masks or [node_mask]) == approx(min_impurity)
        pending_masks |= dict(enumerate(child_masks, 2 * node_no + 1))
    assert len(nodes) > 20 and not pending_masks


def test_dominant_value_occupies_a_single_bin():
    edges = growth_math.compute_bin_thresholds(
        np.concatenate([np.zeros(900), np.arange(-300.0, 601)]), 16
    )
    assert {-0.5, 0.5} <= {*edges} and 13 <= len(edges) <= 15
    assert list(growth_math.compute_bin_thresholds(np.array([1.0, 1, 2, 4]), 16)) == [
        1.5,
        3,
    ]


def test_infinite_and_constant_values_are_binned(table, monkeypatch):
    monkeypatch.setattr(training, "MAX_HELD_LEAVES", 0)
    rows = [
        (1, math.inf, 0, 0, None, 1),
        (2, -math.inf, 0, 0, 1, 0),
        (3, 5, 0, 0, 1, 0),
    ]
    df = table(rows, SCHEMA)
    model = TrainingSet(df, "id", "label", SPEC).grow()
    assert model.forest.nodes.filter("n0 + n1 = 0").isEmpty()
    positive_score, *negative_scores = collect_column(
        model.score(df).orderBy("id"), "probability"
    )
    assert 1 >= positive_score > max(negative_scores)


def test_explain_does_not_broadcast_large_forest(table, setting, monkeypatch):
    nodes = generate_random_nodes(
        random.Random(1), {name: [0.3, 0.6] for name in SPEC.inputs}, 4, 5
    )
    monkeypatch.setattr(forest_module, "MAX_SLICE_NODES", 10)
    monkeypatch.setattr(forest_module, "ROWS_PER_PASS", 4)
    monkeypatch.setattr(SparkContext, "broadcast", refuse)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    input_rows = [(None, [None, 1, 0, 0])] * 3 + [
        (str(i), list(p)) for i, p in enumerate(POINTS[:14])
    ]
    df = table(input_rows, "name string, feature_values array<double>").coalesce(2)
    explained = Forest(table(nodes, NODES_SCHEMA), SPEC.inputs).explain(df).collect()
    assert sorted(str(row.name) for row in explained) == sorted(
        str(name) for name, _ in input_rows
    )
    reference = ReferenceForest(nodes)
    for row in explained:
        feature_values = dict(zip(SPEC.inputs, dict(input_rows)[row.name]))
        assert row.probability == approx(
            reference.probability(feature_values), abs=1e-14
        )
        assert row.contributions == approx(
            reference.shapley_values(feature_values), abs=1e-14
        )


def test_large_training_set_is_binned_once_for_all_forests(
    spark, without_mllib, monkeypatch
):
    n_rows = 120_000
    feature_exprs = [
        "id % 101 AS x",
        "id % 97 AS y",
        "id % 3 AS step",
        "id % 89 AS noise",
    ]
    df = spark.range(n_rows).selectExpr(
        "id", *feature_exprs, "int(id % 101 > 70) AS label"
    )
    training_set = TrainingSet(df, "id", "label", SPEC)
    model = training_set.grow(ForestSettings(10, 3))
    assert model.score(df).filter("prediction != label").count() < 0.03 * n_rows
    for root in model.forest.nodes.filter("node_no = 0").collect():
        assert abs(root.n0 + root.n1 - n_rows) < 5 * math.sqrt(n_rows)

    monkeypatch.setattr(training, "BinnedRows", refuse)
    nodes_df = training_set.grow(ForestSettings(10, 2), ["y", "noise"]).forest.nodes
    assert set(collect_column(nodes_df, "feature")) == {"", "y", "noise"}


def test_forests_of_different_sizes_share_training_passes(
    table, binned_training, monkeypatch
):
    df = table(ROWS, SCHEMA)
    param_grid = [
        ForestSettings(2, 1),
        ForestSettings(4, 3),
        ForestSettings(2, 1, seed=7),
    ]
    expected_models = list(map(TrainingSet(df, "id", "label", SPEC).grow, param_grid))

    passes = []
    original_next_level = growing.BinnedRows._next_level
    monkeypatch.setattr(
        growing.BinnedRows,
        "_next_level",
        lambda *args: passes.append(1) or original_next_level(*args),
    )
    models = TrainingSet(df, "id", "label", SPEC).grow_each(param_grid)
    assert len(passes) == 3 + 1
    for model, expected in zip(models, expected_models, strict=True):
        assert sorted(collect_rows(model.forest.nodes)) == sorted(
            collect_rows(expected.forest.nodes)
        )
