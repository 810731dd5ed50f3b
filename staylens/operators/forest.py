"""Scoring and explanation for a random forest stored as a node table.

Values less than or equal to the threshold go left. Nulls go to the child with more training rows,
or right on a tie. The probability is the leaf's churn rate, averaged over all trees.

Scoring is lazy and broadcasts the trees. Every result is a sum over trees, so a forest too large
for one broadcast is joined to the rows in slices. Rows are evaluated as Arrow batches, which is
twice as fast as compiling the forest to one large CASE expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.reasons import (
    validate_reason_count,
    feature_names_array,
    reason_columns,
    with_reason_order,
)
from staylens.operators import tree_math
from staylens.operators.preparation import FEATURE_VALUES
from staylens.operators.slices import build_slice_table, with_tree_means
from staylens.operators.tree_math import (
    ApproxShapleySums,
    InteractionSums,
    LeafSums,
    PairedSums,
    ShapleySums,
    FlatTrees,
)
from staylens.schema import InputError

# Pickle tree_math by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_math)

# About 30 MB of nodes. A tree that exceeds this limit gets its own slice.
MAX_SLICE_NODES = 500_000
# Minimum slice count when joining a forest above MAX_SLICE_NODES, provided it has enough trees.
MIN_SLICES = 32
# Batches are coalesced to this many rows to amortize the fixed cost of visiting each node.
ROWS_PER_PASS = 100_000
# Maximum output values per pass. Fewer rows are coalesced if they would exceed it.
RESULTS_PER_PASS = 1_500_000

_VISITS_SCHEMA = "tree_no int, node_no int, n0 bigint, n1 bigint"


def _average_over_trees(
    aggregator_factory: Callable,
    nodes: Broadcast,
    features: Sequence[str],
    n_trees: int,
    rows_per_pass: int,
) -> Column:
    """Return the per-row sums of a :mod:`tree_math` aggregator, divided by ``n_trees``."""
    # Leaf traversal has no fixed cost per node, so coalescing batches would only waste memory.
    batch_size = 1 if aggregator_factory is LeafSums else rows_per_pass

    @F.arrow_udf("array<double>")
    def sum_over_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aggregator = aggregator_factory(FlatTrees(nodes.value, features))
        for batch in tree_math.coalesce_batches(batches, batch_size):
            yield tree_math.to_list_array(
                aggregator(tree_math.to_matrix(batch, len(batch[0]))) / n_trees
            )

    # The UDF is deterministic. Marking it otherwise stops Spark from inlining it in later filters.
    return sum_over_trees.asNondeterministic()(FEATURE_VALUES)


def _count_visits(
    rows: DataFrame, nodes: Broadcast, features: Sequence[str]
) -> DataFrame:
    """Count the ``(features, label)`` rows that reach each node, by partition and label."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = FlatTrees(nodes.value, features)
        visits = np.zeros((len(nodes.value), 2), np.int64)
        for batch in batches:
            x = tree_math.to_matrix(batch.column(0), len(features))
            visits += trees.visits(x, batch.column(1).to_numpy())
        yield pa.record_batch(
            [trees.tree_no, trees.node_no, *visits.T],
            ["tree_no", "node_no", "n0", "n1"],
        )

    return rows.mapInArrow(count_partition, _VISITS_SCHEMA)


class Forest:
    """A random forest over the array column ``feature_values``, ordered as in ``features``.

    ``nodes`` has the schema of the ``model_nodes`` table, without the model name column.
    """

    def __init__(self, nodes: DataFrame, features: Sequence[str]):
        self.nodes = nodes
        self.features = tuple(features)
        head = nodes.coalesce(1).limit(MAX_SLICE_NODES + 1).toArrow()
        if not len(head):
            raise InputError("the forest has no trees")
        if len(head) <= MAX_SLICE_NODES:
            self._whole = nodes.sparkSession.sparkContext.broadcast(head)
            self._n_nodes, roots = len(head), head.filter(pc.field("node_no") == 0)
        else:
            self._whole = None
            self._tree_sizes = sorted(nodes.groupBy("tree_no").count().collect())
            self._n_nodes = sum(n_nodes for _, n_nodes in self._tree_sizes)
            roots = nodes.filter("node_no = 0").toArrow()
        roots = roots.sort_by("tree_no").to_pylist()
        self._root_values = [root["n1"] / (root["n0"] + root["n1"]) for root in roots]
        self.n_leaves = (self._n_nodes + len(roots)) // 2

    @property
    def n_trees(self) -> int:
        return len(self._root_values)

    @property
    def base_value(self) -> float:
        """The expected probability when no feature values are known."""
        return float(np.mean(self._root_values))

    @property
    def n_slices(self) -> int:
        """The number of tasks that process each block of rows in a batch job."""
        return 1 if self._whole else len(self._first_trees())

    def _runs_of_trees(self, max_nodes: int) -> list[list[int]]:
        """Group consecutive tree numbers, up to ``max_nodes`` nodes but at least one tree each."""
        groups, capacity = [], 0
        for tree_no, n_nodes in self._tree_sizes:
            if n_nodes > capacity:
                groups.append([])
                capacity = max_nodes
            groups[-1].append(tree_no)
            capacity -= n_nodes
        return groups

    def _first_trees(self) -> list[int]:
        max_nodes = min(MAX_SLICE_NODES, self._n_nodes // MIN_SLICES)
        return [group[0] for group in self._runs_of_trees(max_nodes)]

    @cached_property
    def _slices(self) -> list[Broadcast]:
        """One broadcast per slice. Large forests are collected only for streams and visit counts."""
        if self._whole:
            return [self._whole]
        groups = self._runs_of_trees(MAX_SLICE_NODES)
        slices = (
            self.nodes.filter(F.col("tree_no").between(group[0], group[-1]))
            for group in groups
        )
        return [
            self.nodes.sparkSession.sparkContext.broadcast(df.toArrow())
            for df in slices
        ]

    def _with_means(
        self, df: DataFrame, aggregator_factory: Callable, n_results: int = 1
    ) -> DataFrame:
        """Add ``_means``: the aggregator's ``n_results`` outputs, averaged over all trees."""
        rows_per_pass = min(ROWS_PER_PASS, RESULTS_PER_PASS // n_results)
        scoring_args = self.features, self.n_trees, rows_per_pass
        if not self._whole and not df.isStreaming:
            slice_table = build_slice_table(self.nodes, self._first_trees())
            return with_tree_means(df, slice_table, aggregator_factory, *scoring_args)
        slice_results = (
            _average_over_trees(aggregator_factory, nodes, *scoring_args)
            for nodes in self._slices
        )
        df = df.withColumn("_means", next(slice_results))
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        for slice_result in slice_results:
            # Force a stage boundary between slices so that no task holds more than one.
            shuffled = df.repartition(n_partitions)
            total = F.zip_with("_means", "_part", lambda a, b: a + b)
            df = (
                shuffled.withColumn("_part", slice_result)
                .withColumn("_means", total)
                .drop("_part")
            )
        return df

    def _verdict(self) -> dict[str, Column]:
        # An exact tie predicts 0. Snap to 0.5 to absorb floating-point error from summing trees.
        probability = "if(abs(_means[0] - 0.5D) < 1E-14, 0.5D, least(_means[0], 1D))"
        return {
            "prediction": F.expr(f"CAST({probability} > 0.5D AS INT)"),
            "probability": F.expr(probability),
        }

    def score(self, df: DataFrame, n_reasons: int = 0) -> DataFrame:
        """Add ``probability``, ``prediction`` (1 if above 0.5) and the top ``n_reasons`` reasons."""
        validate_reason_count(n_reasons, self.features)
        if not n_reasons:
            return (
                self._with_means(df, LeafSums)
                .withColumns(self._verdict())
                .drop("_means")
            )
        n_features = len(self.features)
        ranked = with_reason_order(
            self.explain(df), "contributions", n_features, n_reasons, "_order"
        )
        reason_exprs = (
            F.expr(f"get({array_col}, get(_order, {i}))")
            for i in range(n_reasons)
            for array_col in ("_names", "contributions")
        )
        return (
            ranked.withColumn("_names", feature_names_array(self.features))
            .withColumns(dict(zip(reason_columns(n_reasons), reason_exprs)))
            .drop("_order", "_names", "contributions")
        )

    def explain(self, df: DataFrame, min_share: float = 0.0) -> DataFrame:
        """Score rows and add ``contributions``: each feature's Shapley value for the probability.

        Contributions are approximated at nodes whose fraction of the training rows is below
        ``min_share``. The base value plus a row's contributions always equals its probability.
        """
        aggregator_factory = (
            partial(ApproxShapleySums, min_share=min_share)
            if min_share
            else ShapleySums
        )
        output_cols = {
            **self._verdict(),
            "contributions": F.slice("_means", 2, len(self.features)),
        }
        scored = self._with_means(df, aggregator_factory, 1 + len(self.features))
        return scored.withColumns(output_cols).drop("_means")

    def explain_changes(self, df: DataFrame, previous_values: Column) -> DataFrame:
        """Score rows and add ``changes``: each contribution minus that for ``previous_values``.

        Both are explained in one pass, so a task needs one Python worker and one set of tables.
        """
        n_features = len(self.features)
        paired = df.withColumn(
            FEATURE_VALUES, F.concat(FEATURE_VALUES, previous_values)
        )
        changes = ", ".join(
            f"_means[{i}] - _means[{1 + n_features + i}]"
            for i in range(1, 1 + n_features)
        )
        output_cols = {
            **self._verdict(),
            FEATURE_VALUES: F.slice(FEATURE_VALUES, 1, n_features),
            "changes": F.expr(f"array({changes})"),
        }
        scored = self._with_means(paired, PairedSums, 2 * (1 + n_features))
        return scored.withColumns(output_cols).drop("_means")

    def with_interactions(self, df: DataFrame) -> DataFrame:
        """Add ``interactions``: the Shapley interaction of each pair of features, not halved."""
        n_pairs = math.comb(len(self.features), 2)
        scored = self._with_means(df, InteractionSums, 1 + n_pairs)
        return scored.withColumn("interactions", F.slice("_means", 2, n_pairs)).drop(
            "_means"
        )

    def count_visits(self, df: DataFrame, label: str) -> DataFrame:
        """Count the rows with label 0 (``n0``) and label 1 (``n1``) that reach each node."""
        rows = df.select(FEATURE_VALUES, label)
        zero_counts = self.nodes.selectExpr(
            "tree_no", "node_no", "0L AS n0", "0L AS n1"
        )
        slice_counts = (
            _count_visits(rows, nodes, self.features) for nodes in self._slices
        )
        return (
            reduce(DataFrame.union, slice_counts, zero_counts)
            .groupBy("tree_no", "node_no")
            .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        )
