"""Distributed random forest training, for data or models too large for a single process.

The rows are binned once, to about one byte per value. All trees then grow one level per pass: tasks
build label histograms per node and bin, which are shuffled by tree to select the splits. In a deep
forest, only nodes with many rows are split this way. The remaining rows are shuffled by node, and
each subtree is completed by a single task that writes directly to the node table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import complex_literal
from staylens.functions.reasons import feature_names_array
from staylens.operators import growth_math, parcels, tree_math
from staylens.operators.growth_math import NODE_DTYPE, SplitRules
from staylens.operators.parcels import pack, single_row_batch, records, unpack
from staylens.operators.preparation import FEATURE_VALUES
from staylens.sources.tables import write_table
from staylens.sources.workspace import materialize, new_scratch_path

for _module in (growth_math, parcels, tree_math):
    cloudpickle.register_pickle_by_value(_module)

# A forest that could exceed this many leaves is never assembled in a single process.
MAX_HELD_LEAVES = 500_000
# In such a forest, a single task grows the subtree of any node with at most this many rows.
SUBTREE_ROWS = 200_000
# Node numbers in deeper trees would overflow an int.
MAX_DEPTH = 30

# Sized so that a block fits in a core's cache and a task's blocks take tens of megabytes.
BLOCK_ROWS = 50_000
TASK_ROWS = 1_000_000

# Minimum sample size for computing bin thresholds, as in MLlib.
_THRESHOLD_SAMPLE_ROWS = 10_000
_HUGE = 1e300
_NODES_SCHEMA = "tree_no int, node_no int, position int, cut int, n0 bigint, n1 bigint"


def _prune_trees(nodes: DataFrame, n_trees: int, depth: int) -> DataFrame:
    """Return the first ``n_trees`` trees, truncated so that nodes at ``depth`` become leaves."""
    pruned = nodes.filter(f"tree_no < {n_trees} AND node_no < {2 ** (depth + 1) - 1}")
    return pruned.withColumn(
        "position", F.expr(f"if(node_no < {2**depth - 1}, position, -1)")
    )


class BinnedRows:
    """Rows of ``place``, ``label`` and ``feature_values``, binned and stored in numbered blocks.

    ``place`` is a random 64-bit key. Partitioning and row order depend only on it and ``n_rows``,
    which may be approximate, so the same rows produce the same forest on any cluster.
    """

    def __init__(
        self, rows: DataFrame, features: Sequence[str], n_rows: int, n_bins: int
    ):
        self._spark = rows.sparkSession
        self._features = features
        n_features = len(features)
        sample_fraction = max(n_bins**2, _THRESHOLD_SAMPLE_ROWS) / n_rows
        sampled = rows.filter(
            F.col("place") <= (sample_fraction - 0.5) * 2.0**64
        ).select(FEATURE_VALUES)
        values = tree_math.to_matrix(
            sampled.toArrow().column(0).combine_chunks(), n_features
        )
        values = np.nan_to_num(values, nan=_HUGE).clip(-_HUGE, _HUGE)
        self._edges = edges = [
            growth_math.compute_bin_thresholds(feature_values, n_bins)
            for feature_values in values
        ]

        def bin_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = []
            for batch in batches:
                x = tree_math.to_matrix(batch[FEATURE_VALUES], n_features)
                cells = (
                    2 * np.array([*map(np.searchsorted, edges, x)])
                    + batch["label"].to_numpy()
                )
                chunks.append(cells.astype(np.min_scalar_type(2 * n_bins - 1)))
            if chunks:
                yield single_row_batch(
                    block_no=TaskContext.get().partitionId(),
                    cells=pack(np.hstack(chunks)),
                )

        n_blocks = math.ceil(n_rows / BLOCK_ROWS)
        n_cores = self._spark.sparkContext.defaultParallelism
        partitioned = rows.repartition(n_blocks, "place").sortWithinPartitions(
            *rows.columns
        )
        blocks = partitioned.mapInArrow(bin_partition, "block_no bigint, cells binary")
        n_tasks = min(n_blocks, n_cores * math.ceil(n_rows / TASK_ROWS / n_cores))
        self._blocks = materialize(
            blocks.repartitionById(n_tasks, F.col("block_no").cast("int"))
        )
        self._grown: list[tuple[int, SplitRules, DataFrame]] = []

    def _next_level(self, trees: Broadcast, rules: SplitRules) -> Iterator[tuple]:
        """Split the active leaves in one pass, returning ``(tree_no, nodes, children)`` per tree."""

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = {block_no: unpack(cells) for block_no, cells in records(batches)}
            for tree_no, (tree, active_leaves) in trees.value.items():
                samples = growth_math.iter_bootstrap_samples(tree, blocks, rules.seed)
                counts = growth_math.count_labels(tree, samples, rules)[active_leaves]
                downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
                yield single_row_batch(tree_no=tree_no, parcel=pack(downcast_counts))

        def select_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree_no, group in groupby(records(batches), itemgetter(0)):
                tree, active_leaves = trees.value[tree_no]
                counts = sum(unpack(payload).astype(np.int64) for _, payload in group)
                yield single_row_batch(
                    tree_no=tree_no,
                    parcel=pack(rules.split(tree[active_leaves], counts)),
                )

        schema = "tree_no bigint, parcel binary"
        histograms = self._blocks.mapInArrow(build_histograms, schema).repartition(
            "tree_no"
        )
        splits = (
            histograms.sortWithinPartitions("tree_no")
            .mapInArrow(select_splits, schema)
            .collect()
        )
        return ((tree_no, *unpack(payload)) for tree_no, payload in splits)

    def _tops(
        self, n_trees: int, rules: SplitRules, max_subtree_rows: int
    ) -> list[np.ndarray]:
        """Grow the top levels: split each root, then any node with over ``max_subtree_rows`` rows."""
        trees = [
            np.array([(tree_no, 0, -1, 0, 0, 0)], NODE_DTYPE)
            for tree_no in range(n_trees)
        ]
        frontier = {tree_no: (tree, [0]) for tree_no, tree in enumerate(trees)}
        while frontier:
            frontier_broadcast = self._spark.sparkContext.broadcast(frontier)
            previous_frontier, frontier = frontier, {}
            for tree_no, nodes, children in self._next_level(frontier_broadcast, rules):
                tree, active_leaves = previous_frontier[tree_no]
                tree[active_leaves] = nodes
                trees[tree_no] = np.concatenate([tree, children])
                is_active = rules.may_split(children) & (
                    children["n0"] + children["n1"] > max_subtree_rows
                )
                if is_active.any():
                    frontier[tree_no] = trees[tree_no], len(tree) + np.flatnonzero(
                        is_active
                    )
            frontier_broadcast.destroy()
        return trees

    def _subtrees(self, partial_trees: Broadcast, rules: SplitRules) -> DataFrame:
        """Grow a subtree from each pending leaf and return the nodes, including subtree roots."""

        def emit_rows_by_node(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = {block_no: unpack(cells) for block_no, cells in records(batches)}
            for tree_no, (tree, is_pending) in enumerate(
                partial_trees.value if blocks else []
            ):
                samples = growth_math.iter_bootstrap_samples(tree, blocks, rules.seed)
                for node, node_data in growth_math.rows_by_node(samples, is_pending):
                    yield single_row_batch(
                        tree_no=tree_no, node=node, lines=pack(node_data)
                    )

        def grow_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (tree_no, node), group in groupby(records(batches), itemgetter(0, 1)):
                tree, _ = partial_trees.value[tree_no]
                node_data = np.hstack([unpack(payload) for *_, payload in group])
                yield growth_math.to_batch(
                    growth_math.grow_subtree(tree[[node]], node_data, rules)
                )

        node_rows = self._blocks.mapInArrow(
            emit_rows_by_node, "tree_no bigint, node bigint, lines binary"
        )
        partitioned = node_rows.repartition("tree_no", "node").sortWithinPartitions(
            "tree_no", "node"
        )
        return partitioned.mapInArrow(grow_subtrees, _NODES_SCHEMA)

    def grow(self, n_trees: int, rules: SplitRules) -> DataFrame:
        """Train a forest and return its stored node table, omitting trees with an empty sample.

        Sampling does not depend on the forest's size. A smaller forest with the same rules is
        therefore pruned from a larger one, if one is already trained, without another pass.
        """
        if (
            not 0 <= rules.max_depth <= MAX_DEPTH
            or rules.n_bins < 2
            or rules.min_leaf_rows < 1
        ):
            raise ValueError(
                f"trees need 0 to {MAX_DEPTH} levels, two bins and a row per leaf"
            )
        for cached_n_trees, cached_rules, nodes in self._grown:
            is_large_enough = (
                cached_n_trees >= n_trees and cached_rules.max_depth >= rules.max_depth
            )
            if (
                is_large_enough
                and cached_rules._replace(max_depth=rules.max_depth) == rules
            ):
                return self._as_node_table(
                    _prune_trees(nodes, n_trees, rules.max_depth), rules
                )
        nodes = self._stored_nodes(n_trees, rules)
        self._grown.append((n_trees, rules, nodes))
        return self._as_node_table(nodes, rules)

    def _stored_nodes(self, n_trees: int, rules: SplitRules) -> DataFrame:
        max_subtree_rows = (
            SUBTREE_ROWS if n_trees * 2**rules.max_depth > MAX_HELD_LEAVES else 0
        )

        def get_pending_mask(tree: np.ndarray) -> np.ndarray:
            fits_in_task = tree["n0"] + tree["n1"] <= max_subtree_rows
            return fits_in_task & (tree["position"] < 0) & rules.may_split(tree)

        trees = self._tops(n_trees, rules, max_subtree_rows)
        partial_trees = self._spark.sparkContext.broadcast(
            [(tree, get_pending_mask(tree)) for tree in trees]
        )

        def emit_completed_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (tree_no,) in records(batches):
                tree, is_pending = partial_trees.value[tree_no]
                yield growth_math.to_batch(tree[~is_pending])

        nodes = self._spark.range(n_trees).mapInArrow(
            emit_completed_nodes, _NODES_SCHEMA
        )
        if max_subtree_rows:
            nodes = nodes.union(self._subtrees(partial_trees, rules))
        stored = write_table(
            nodes.filter("n0 + n1 > 0"), new_scratch_path(self._spark, "grown-forest")
        )
        partial_trees.destroy()
        return stored

    def _as_node_table(self, nodes: DataFrame, rules: SplitRules) -> DataFrame:
        edges = complex_literal(
            [feature_edges.tolist() for feature_edges in self._edges],
            "array<array<double>>",
        )
        names = feature_names_array(self._features)
        return nodes.withColumns({"names": names, "edges": edges}).selectExpr(
            "tree_no",
            "node_no",
            "if(position < 0, '', get(names, position)) AS feature",
            "if(position < 0, 0D, get(get(edges, position), cut)) AS threshold",
            "if(position < 0, -1, 2 * node_no + 1) AS left_no",
            "if(position < 0, -1, 2 * node_no + 2) AS right_no",
            *(
                f"n{y} * {weight} AS n{y}"
                for y, weight in enumerate(rules.class_weights)
            ),
        )
