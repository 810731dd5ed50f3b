"""Tests for forest scoring and SHAP values against hand-computed and brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from staylens.operators import forest as forest_module
from staylens.operators import tree_math
from staylens.operators.forest import Forest
from staylens.schema import InputError
from tests.brute_force import ReferenceForest
from tests.compare import assert_same_rows, collect_column, collect_rows
from tests.samples import NODES_SCHEMA, generate_random_nodes

ROWS_SCHEMA = "id int, feature_values array<double>"

EXAMPLE_FEATURES = ["age", "balance", "products", "active"]
EXAMPLE_NODES = [
    (0, 0, "age", 40.5, 1, 2, 75, 25),
    (0, 1, "products", 1.5, 3, 4, 54, 6),
    (0, 2, "active", 0.5, 5, 6, 21, 19),
    (0, 3, "age", 30.5, 7, 8, 25, 5),
    (0, 4, "", 0, -1, -1, 29, 1),
    (0, 5, "", 0, -1, -1, 5, 15),
    (0, 6, "", 0, -1, -1, 16, 4),
    (0, 7, "", 0, -1, -1, 10, 0),
    (0, 8, "", 0, -1, -1, 15, 5),
    (1, 0, "balance", 50000, 1, 2, 80, 20),
    (1, 1, "", 0, -1, -1, 45, 5),
    (1, 2, "active", 0.5, 3, 4, 35, 15),
    (1, 3, "", 0, -1, -1, 5, 15),
    (1, 4, "", 0, -1, -1, 30, 0),
]

FEATURES = [*"abcdef", "unused"]
_rng = random.Random(2)
NODES = generate_random_nodes(
    _rng, {name: [1.0, 2.0, 3.5] for name in "abcdef"}, n_trees=5, depth=7
)
NODES.append((9, 0, "", 0, -1, -1, 3, 1))
ROWS = [
    [_rng.choice([None, -1.0, 1.0, 2.0, 3.0, 9.0]) for _ in FEATURES] for _ in range(25)
]


@pytest.fixture
def forest(table):
    return Forest(table(NODES, NODES_SCHEMA), FEATURES)


@pytest.fixture
def rows(table):
    return table(enumerate(ROWS), ROWS_SCHEMA)


def assert_matches_reference(explained_df):
    reference = ReferenceForest(NODES)
    for row in explained_df.collect():
        feature_values = dict(zip(FEATURES, row.feature_values))
        assert row.probability == approx(
            reference.probability(feature_values), abs=1e-14
        )
        assert row.contributions == approx(
            reference.shapley_values(feature_values), abs=1e-14
        )
        assert row.contributions[-1] == 0


def test_forest_matches_hand_computed_values(table):
    forest = Forest(table(EXAMPLE_NODES, NODES_SCHEMA), EXAMPLE_FEATURES)
    df = table(
        enumerate([[41, 0, 1, 1], [42, 75000, 0, 0], [35, 60000, 1, 0]]), ROWS_SCHEMA
    )
    retained, churned, tied = forest.explain(df).collect()
    assert forest.base_value == approx(0.225)
    assert (retained.prediction, retained.probability) == (0, approx(0.15))
    assert retained.contributions == approx([0.06125, -0.0125, 0.01, -0.13375])
    assert (churned.prediction, churned.probability) == (1, 0.75)
    assert churned.contributions == approx([0.14375, 0.10625, 0.01, 0.265])
    assert (tied.prediction, tied.probability) == (0, 0.5)
    reasons = forest.score(df, 2).first()[-4:]
    assert reasons == ("active", approx(-0.13375), "age", approx(0.06125))


def test_tie_predicts_zero_despite_floating_point_error(table):
    leaves = [
        (tree_no, 0, "", 0, -1, -1, 10 - n1, n1) for tree_no, n1 in enumerate([8, 4, 3])
    ]
    assert (0.8 + 0.4 + 0.3) / 3 > 0.5
    scored_df = Forest(table(leaves, NODES_SCHEMA), ["a"]).score(
        table([(1, [0])], ROWS_SCHEMA)
    )
    assert collect_rows(scored_df.select("prediction", "probability")) == [(0, 0.5)]


@pytest.mark.parametrize(
    "limits",
    [{}, {"TABLE_BITS": 2}, {"TABLE_BYTES": 0}],
    ids=["with tables", "paths too long for tables", "no room for tables"],
)
def test_contributions_match_shapley_values(forest, rows, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(tree_math, name, limit)
    assert_matches_reference(forest.explain(rows))


def test_scores_are_independent_of_batch_size(forest, rows, setting, monkeypatch):
    expected = collect_rows(forest.explain(rows.coalesce(1)))
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    for rows_per_pass in (1, 4):
        monkeypatch.setattr(forest_module, "ROWS_PER_PASS", rows_per_pass)
        assert collect_rows(forest.explain(rows.coalesce(2))) == expected
    assert collect_rows(forest.score(rows)) == [row[:-1] for row in expected]


@pytest.mark.parametrize(
    "limit", [len(NODES) // 2, 3], ids=["several trees", "less than a tree"]
)
def test_sliced_forest_matches_unsliced_forest(table, forest, rows, monkeypatch, limit):
    labelled_df = rows.selectExpr("*", "id % 2 AS label")
    monkeypatch.setattr(forest_module, "MAX_SLICE_NODES", limit)
    sliced = Forest(table(NODES, NODES_SCHEMA), FEATURES)
    assert (sliced.base_value, sliced.n_leaves) == (forest.base_value, forest.n_leaves)
    get_job_ids = rows.sparkSession.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    explained_df = sliced.explain(rows)
    assert set(get_job_ids()) <= job_ids_before
    assert_matches_reference(explained_df)
    assert_same_rows(
        sliced.count_visits(labelled_df, "label"),
        forest.count_visits(labelled_df, "label"),
    )


def test_explain_handles_deep_tree_with_many_features(table):
    features = [f"f{i}" for i in range(40)]
    depth = 300
    nodes = [(0, 2 * depth, "", 0, -1, -1, 1, 0)]
    for level in range(depth):
        remaining_depth = depth - level
        split = (features[level % 40], level, 2 * level + 1, 2 * level + 2)
        nodes += [
            (0, 2 * level, *split, remaining_depth + 1, remaining_depth),
            (0, 2 * level + 1, "", 0, -1, -1, 1, 1),
        ]
    forest = Forest(table(nodes, NODES_SCHEMA), features)
    df = table(enumerate([[999] * 40, [50] * 40]), ROWS_SCHEMA)
    for min_share in (0, 0.5):
        explained = forest.explain(df, min_share).collect()
        assert [row.probability for row in explained] == [0, 0.5]
        assert [
            forest.base_value + sum(row.contributions) for row in explained
        ] == approx([0, 0.5])


@pytest.mark.parametrize(
    ("min_share", "tolerance"), [(0.015, 0.15), (0.002, 0.02), (1e-6, 1e-5)]
)
def test_approx_shap_converges_and_preserves_additivity(
    forest, rows, min_share, tolerance
):
    exact = np.array(collect_column(forest.explain(rows), "contributions"))
    estimated = np.array(
        collect_column(forest.explain(rows, min_share), "contributions")
    )
    assert np.abs(estimated - exact).sum() < tolerance * np.abs(exact).sum()
    assert estimated.sum(1) == approx(exact.sum(1), abs=1e-12)
    assert not estimated[:, -1].any()


def test_approx_shap_uses_path_attribution_below_min_share(table):
    forest = Forest(table(EXAMPLE_NODES[:9], NODES_SCHEMA), EXAMPLE_FEATURES)
    estimated = forest.explain(
        table([(0, [35, 0, 1, 1])], ROWS_SCHEMA), min_share=2
    ).first()
    age_contribution = (0.1 - 0.25) + (0.25 - 1 / 6)
    products_contribution = 1 / 6 - 0.1
    assert estimated.contributions == approx(
        [age_contribution, 0, products_contribution, 0]
    )


def test_interactions_match_reference(forest, rows):
    reference = ReferenceForest(NODES)
    for row in forest.with_interactions(rows).take(6):
        feature_values = dict(zip(FEATURES, row.feature_values))
        expected = [
            reference.interaction(feature_values, *pair)
            for pair in combinations(FEATURES, 2)
        ]
        assert row.interactions == approx(expected, abs=1e-14)


def test_rejects_too_many_reasons_and_empty_forest(table, forest, rows):
    with pytest.raises(InputError, match="8 reasons from 7 features"):
        forest.score(rows, 8)
    with pytest.raises(InputError, match="no trees"):
        Forest(table([], NODES_SCHEMA), FEATURES)


@pytest.fixture
def passes_of_at_most(setting, monkeypatch):
    """Return a function that sets a row limit per pass. Tasks that exceed the limit fail."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    original_to_matrix = tree_math.to_matrix

    def set_row_limit(max_rows):
        def checked_to_matrix(vectors, n_features):
            if len(vectors) > max_rows:
                raise MemoryError(f"{len(vectors)} rows in one pass")
            return original_to_matrix(vectors, n_features)

        monkeypatch.setattr(tree_math, "to_matrix", checked_to_matrix)

    return set_row_limit


def test_scoring_without_reasons_processes_one_batch_at_a_time(
    forest, rows, passes_of_at_most
):
    expected = collect_rows(forest.score(rows))
    passes_of_at_most(2)
    assert collect_rows(forest.score(rows.coalesce(1))) == expected


def test_interactions_use_smaller_batches_for_many_features(
    spark, table, passes_of_at_most
):
    forest = Forest(
        table(EXAMPLE_NODES, NODES_SCHEMA), [*EXAMPLE_FEATURES, *map(str, range(196))]
    )
    df = spark.range(0, 200, 1, 1).selectExpr(
        "array_repeat(41D, 200) AS feature_values"
    )
    passes_of_at_most(80)
    sizes_df = forest.with_interactions(df).selectExpr("size(interactions)")
    assert collect_rows(sizes_df) == [(19_900,)] * 200


def test_shap_table_lookups_are_chunked(table, monkeypatch):
    explainer = tree_math.ShapleySums(
        tree_math.FlatTrees(table(NODES, NODES_SCHEMA).toArrow(), FEATURES)
    )
    x = np.array(ROWS, float).T
    expected = np.tile(explainer(x), 1000)
    chunk_sizes, original_take = [], tree_math._take
    monkeypatch.setattr(
        tree_math,
        "_take",
        lambda v, indices: chunk_sizes.append(len(indices))
        or original_take(v, indices),
    )
    assert np.array_equal(explainer(np.tile(x, 1000)), expected)
    assert max(chunk_sizes) < 10_000


def test_rank_based_splits_match_value_based_splits(table):
    thresholds = [-np.inf, *map(float, range(300)), np.inf]
    nodes = []
    for tree_no, threshold in enumerate(thresholds):
        nodes += [
            (tree_no, 0, "a", threshold, 1, 2, 3, 2),
            (tree_no, 1 + tree_no % 2, "", 0, -1, -1, 2, 1),
        ]
        nodes.append((tree_no, 2 - tree_no % 2, "", 0, -1, -1, 1, 1))
    trees = tree_math.FlatTrees(table(nodes, NODES_SCHEMA).toArrow(), ["unused", "a"])
    x = np.tile([np.nan, -np.inf, -0.0, 0.5, 255, 256, 299, 1e300, np.inf], (2, 1))
    (values, row_index), goes_right = trees.comparable(x), trees.ranked(x)
    for root in trees.roots:
        assert np.array_equal(
            goes_right(root), values[row_index[root]] > trees.threshold[root]
        )
