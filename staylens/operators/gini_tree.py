"""A single decision tree with exact split finding. The forest only evaluates a few thresholds.

The tree is grown level by level, in two passes that shuffle little more than counts. The first
builds label histograms per node, feature and bin. These give the impurity of a split at each bin's
upper edge, and a lower bound on the impurity of any split within the bin. The second pass evaluates
individual values, only in bins whose lower bound is low enough to contain the best split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from staylens.functions.cells import quoted
from staylens.functions.literals import complex_literal, small_table
from staylens.operators.lookups import estimate_max_bytes, lookup_join
from staylens.operators.preparation import FEATURE_VALUES
from staylens.operators.quantiles import explode_bins, compute_quantile_edges, with_bins
from staylens.sources.workspace import materialize

TREE_SCHEMA = "node_no int, feature string, threshold double, n0 bigint, n1 bigint"
IMPURITY_PLACES = 12

_BIN = ["node_no", "position", "bin"]


class _TreeState:
    """A partially grown tree. The children of node k are 2k + 1 and 2k + 2.

    The tree is passed to jobs as array literals, so every level reuses the same generated code.
    """

    def __init__(self, root_counts: Sequence[int], max_depth: int):
        self.sizes = {0: tuple(root_counts)}
        self.splits: dict[int, Row] = {}
        self._max_depth = max_depth

    def open_nodes(self, depth: int) -> list[int]:
        """Return the nodes at this depth that contain both classes."""
        return [
            node_no
            for node_no, counts in self.sizes.items()
            if node_no >= 2**depth - 1 and all(counts)
        ]

    def add(self, split: Row) -> None:
        n0, n1 = self.sizes[split.node_no]
        left0, left1 = int(split.left0), int(split.left1)
        self.splits[split.node_no] = split
        self.sizes[2 * split.node_no + 1] = (left0, left1)
        self.sizes[2 * split.node_no + 2] = (n0 - left0, n1 - left1)

    def by_node(self, values: Mapping[int, object], data_type: str) -> Column:
        """Look up each row's ``node_no`` in ``values``, returning null if it is missing."""
        node_values = [values.get(node_no) for node_no in range(max(self.sizes) + 1)]
        return F.get(complex_literal(node_values, f"array<{data_type}>"), "node_no")

    def descend(self, df: DataFrame) -> DataFrame:
        """Add the ``node_no`` of the leaf that each row reaches."""
        rules = {node_no: split.asDict() for node_no, split in self.splits.items()}
        rule = self.by_node(rules, "struct<position: int, value: double>")
        child = F.expr(
            f"2 * node_no + 1 + int(get({FEATURE_VALUES}, rule.position) > rule.value)"
        )
        next_node = F.coalesce(child, "node_no")
        df = df.withColumn("node_no", F.lit(0))
        for _ in range(self._max_depth):
            df = df.withColumn("rule", rule).withColumn("node_no", next_node)
        return df.drop("rule")


def _gini_impurity_sql(left0: str, left1: str) -> str:
    """Build SQL for a split's Gini impurity from its left counts, scaled to a whole number."""
    sides = [(left0, left1), (f"(all0 - {left0})", f"(all1 - {left1})")]
    weighted = " + ".join(f"2 * {a} * {b} / greatest({a} + {b}, 1)" for a, b in sides)
    return f"rint(({weighted}) / (all0 + all1) * 1E{IMPURITY_PLACES})"


def _cumulative_label_counts(
    df: DataFrame, group_cols: Sequence[str], order_col: str, node_totals: Column
) -> DataFrame:
    """Count labels per group and ``order_col`` value, adding running totals and node totals."""
    counts = df.groupBy(*group_cols, order_col).agg(
        F.expr("sum(1D - label) AS n0"), F.expr("sum(double(label)) AS n1")
    )
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    left_counts = {"left0": F.sum("n0").over(window), "left1": F.sum("n1").over(window)}
    return counts.withColumns(
        {**left_counts, "all0": node_totals[0], "all1": node_totals[1]}
    ).filter("all0 > 0")


def _find_best_splits(
    df: DataFrame, tree: _TreeState, nodes: Sequence[int], n_bins: int
) -> list[Row]:
    """Return the best split and its left counts for each node whose impurity can be reduced."""
    node_totals = tree.by_node(
        {node_no: tree.sizes[node_no] for node_no in nodes}, "array<double>"
    )
    exploded = explode_bins(tree.descend(df), FEATURE_VALUES, ["node_no", "label"])
    # Impurity is concave in the left counts, so a bin's minimum lies at a corner of their range.
    corner_impurities = [
        _gini_impurity_sql(a, b)
        for a in ("below0", "left0")
        for b in ("below1", "left1")
    ]
    candidate_bins = (
        _cumulative_label_counts(exploded, ["node_no", "position"], "bin", node_totals)
        .selectExpr(
            "*",
            "left0 - n0 AS below0",
            "left1 - n1 AS below1",
            f"min({_gini_impurity_sql('left0', 'left1')}) OVER (PARTITION BY node_no) AS best",
        )
        .filter(f"least({', '.join(corner_impurities)}) <= best + 1")
        .select(*_BIN, "below0", "below1")
    )
    joined = lookup_join(
        exploded,
        candidate_bins,
        _BIN,
        estimate_max_bytes(candidate_bins, len(nodes) * n_bins),
    )
    return (
        _cumulative_label_counts(
            joined.filter("below0 IS NOT NULL"),
            candidate_bins.columns,
            "value",
            node_totals,
        )
        .withColumns(
            {"left0": F.expr("below0 + left0"), "left1": F.expr("below1 + left1")}
        )
        .withColumn("impurity", F.expr(_gini_impurity_sql("left0", "left1")))
        .filter(f"impurity < {_gini_impurity_sql('0', '0')}")
        .groupBy("node_no")
        .agg(
            F.min(F.struct("impurity", "position", "value", "left0", "left1")).alias(
                "best"
            )
        )
        .select("node_no", "best.*")
        .collect()
    )


def _right_ancestors(node_no: int) -> Iterator[int]:
    """Yield the ancestors whose right subtree contains this node."""
    while node_no:
        node_no, is_right = divmod(node_no - 1, 2)
        if is_right:
            yield node_no


def _compute_split_thresholds(df: DataFrame, tree: _TreeState) -> dict[int, float]:
    """Return each split's midpoint between its largest left value and smallest right value."""
    exploded = explode_bins(tree.descend(df), FEATURE_VALUES, ["node_no"])
    leaf_minimums = exploded.groupBy("node_no", "position").min("value").collect()
    right_minimums = dict.fromkeys(tree.splits, math.inf)
    for leaf, position, min_value in leaf_minimums:
        for node_no in _right_ancestors(leaf):
            if tree.splits[node_no].position == position:
                right_minimums[node_no] = min(right_minimums[node_no], min_value)
    return {
        node_no: (split.value + right_minimums[node_no]) / 2
        for node_no, split in tree.splits.items()
    }


def grow_exact_tree(
    df: DataFrame, features: Sequence[str], label: str, max_depth: int
) -> DataFrame:
    """Train a small tree on ``feature_values`` and a 0/1 label, and return its node table.

    Ties between splits are broken by feature order, then by the lower threshold. A node that no
    split improves remains a leaf, with a null feature and threshold.
    """
    train_df = materialize(df.selectExpr(f"{quoted(label)} AS label", FEATURE_VALUES))
    tree = _TreeState(
        train_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first(),
        max_depth,
    )
    edges = compute_quantile_edges(
        train_df, FEATURE_VALUES, len(features), sum(tree.sizes[0])
    )
    n_bins = sum(len(feature_edges) + 1 for feature_edges in edges)
    train_df = materialize(with_bins(train_df, FEATURE_VALUES, edges))
    for depth in range(max_depth):
        if nodes := tree.open_nodes(depth):
            for split in _find_best_splits(train_df, tree, nodes, n_bins):
                tree.add(split)

    split_features = {
        node_no: features[split.position] for node_no, split in tree.splits.items()
    }
    thresholds = _compute_split_thresholds(train_df, tree)
    nodes = [
        (
            node_no,
            split_features.get(node_no),
            thresholds.get(node_no),
            *tree.sizes[node_no],
        )
        for node_no in sorted(tree.sizes)
    ]
    return small_table(df.sparkSession, nodes, TREE_SCHEMA)
