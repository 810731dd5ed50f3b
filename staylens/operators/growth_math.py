"""Per-task computations for forest training: label histograms and split selection.

Training data is a ``cells`` matrix of shape ``(n_features, n_rows)``, encoded as ``2 * bin + label``.
The children of node k are 2k + 1 and 2k + 2, and bins above the node's ``cut`` go right.

All sampling is determined by the seed, the tree and the block or node, so results do not depend on
task assignment or recomputation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# ``position`` is the index of the split feature, or -1 for a leaf.
NODE_DTYPE = np.dtype(
    [(name, "i4") for name in ("tree_no", "node_no", "position", "cut")]
    + [("n0", "i8"), ("n1", "i8")]
)

# Number of top levels with so few splits that evaluating each on all rows is faster than looking up
# the split per row. Their node indices must fit in a byte.
SWEPT_LEVELS = 4

# Maps 16 random bits to a row's bootstrap weight, which is Poisson-distributed with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def compute_bin_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints that divide the values into at most ``n_bins`` bins of similar frequency."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    # A dominant value cannot be split across bins, so cap its count at the size of one bin.
    cumulative_counts = np.minimum(counts, len(values) / n_bins).cumsum()
    targets = np.arange(1, n_bins) * cumulative_counts[-1] / n_bins
    return midpoints[
        np.unique(
            np.searchsorted(
                (cumulative_counts[:-2] + cumulative_counts[1:-1]) / 2, targets
            )
        )
    ]


def to_batch(nodes: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: nodes[name].copy() for name in NODE_DTYPE.names})


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 hash element-wise."""
    bits = bits + 0x9E3779B97F4A7C15
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


class SplitRules(NamedTuple):
    """Split parameters. ``positions`` are the eligible feature indices; ``seed`` must be >= 0."""

    positions: tuple[int, ...]
    n_bins: int
    max_depth: int
    min_leaf_rows: int
    class_weights: tuple[int, int]
    seed: int

    def tried(self, nodes: np.ndarray) -> np.ndarray:
        """Sample ``floor(sqrt(p))`` candidate split features for each node."""
        node_keys = (nodes["tree_no"].astype(np.int64) << 32 | nodes["node_no"]).astype(
            np.uint64
        )
        node_seeds = _splitmix64(
            node_keys ^ _splitmix64(np.array([self.seed], np.uint64))
        )
        sort_keys = _splitmix64(
            node_seeds[:, None] + np.arange(len(self.positions), dtype=np.uint64)
        )
        return np.array(self.positions)[
            sort_keys.argsort(1)[:, : math.isqrt(len(self.positions))]
        ]

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        return (
            (nodes["n0"] > 0)
            & (nodes["n1"] > 0)
            & (nodes["node_no"] < 2**self.max_depth - 1)
        )

    def split(
        self, leaves: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each leaf by maximum Gini gain, and return the updated nodes and their children.

        ``counts`` is indexed by leaf, candidate feature, bin and label. A leaf with no gain is
        not split.
        """
        nodes = leaves.copy()
        left0, left1 = (
            counts[..., y].cumsum(2, float).reshape(len(nodes), -1) for y in (0, 1)
        )
        right0 = left0[:, -1:] - left0
        right1 = left1[:, -1:] - left1
        nodes["n0"], nodes["n1"] = left0[:, -1], left1[:, -1]

        # Impurity decrease of each split, up to a factor that is constant within a node.
        w0, w1 = self.class_weights
        size_products = (w0 * left0 + w1 * left1) * (w0 * right0 + w1 * right1)
        gain = (left0 * right1 - left1 * right0) ** 2 / np.maximum(size_products, 1)
        gain *= np.minimum(left0 + left1, right0 + right1) >= self.min_leaf_rows
        parents = np.flatnonzero(gain.any(1) & self.may_split(nodes))
        best = gain.argmax(1)[parents]

        children = nodes[parents].repeat(2)
        for side, (n0, n1) in enumerate([(left0, left1), (right0, right1)]):
            child = children[side::2]
            child["node_no"] = 2 * child["node_no"] + 1 + side
            child["n0"], child["n1"] = n0[parents, best], n1[parents, best]
        nodes["position"][parents] = self.tried(nodes)[parents, best // self.n_bins]
        nodes["cut"][parents] = best % self.n_bins
        return nodes, children


class BootstrapSample(NamedTuple):
    """Sampled ``rows`` of ``cells``, with their weights (``times``) and node indices (``at``)."""

    cells: np.ndarray
    rows: np.ndarray
    times: np.ndarray
    at: np.ndarray | int = 0

    def cells_of(self, positions: np.ndarray) -> np.ndarray:
        """Return each row's encoded value for the feature that ``positions`` assigns to its node."""
        offsets = positions.astype(np.intp) * self.cells.shape[1]
        return self.cells.take(
            offsets.take(self.at, mode="wrap") + self.rows, mode="wrap"
        )

    def goes_right(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the rows routed to the right child. Rows at a leaf are False."""
        dtype = self.cells.dtype
        is_leaf = nodes["position"] < 0
        thresholds = np.where(
            is_leaf, np.iinfo(dtype).max, (2 * nodes["cut"] + 1).astype(dtype)
        )
        return self.cells_of(nodes["position"] + is_leaf) > thresholds.take(
            self.at, mode="wrap"
        )


def _route_rows(
    cells: np.ndarray, splits: list[tuple], n_levels: int, node: int = 0
) -> np.ndarray:
    """Return each row's node index after descending ``n_levels`` from ``node``.

    ``splits`` holds a ``(position, cut, left_child)`` tuple per node.
    """
    position, cut, left = splits[node]
    if position < 0:
        return np.full(cells.shape[1], node, np.uint8)
    goes_right = (cells[position] > 2 * cut + 1).view(np.uint8)
    if n_levels == 1:
        return goes_right + left
    left_indices, node_indices = (
        _route_rows(cells, splits, n_levels - 1, child) for child in (left, left + 1)
    )
    # Branchless equivalent of np.where.
    node_indices -= left_indices
    node_indices *= goes_right
    node_indices += left_indices
    return node_indices


def iter_bootstrap_samples(
    tree: np.ndarray, blocks: dict[int, np.ndarray], seed: int
) -> Iterator[BootstrapSample]:
    """Yield each block's bootstrap sample, routed to the leaves. Nodes must be sorted by number."""
    node_numbers = tree["node_no"].astype(np.int64)
    tree_no = int(tree["tree_no"][0])
    left = np.searchsorted(
        node_numbers, np.where(tree["position"] < 0, node_numbers, 2 * node_numbers + 1)
    )
    depth = int(node_numbers[-1] + 1).bit_length() - 1
    top_nodes = tree[: 2**SWEPT_LEVELS]
    splits = list(
        zip(top_nodes["position"].tolist(), top_nodes["cut"].tolist(), left.tolist())
    )
    for block_no, cells in blocks.items():
        n_rows = cells.shape[1]
        random_bits = np.random.PCG64([tree_no, block_no, seed]).random_raw(
            n_rows // 4 + 1
        )
        weights = _POISSON_LOOKUP.take(
            random_bits.view(np.uint16)[:n_rows], mode="wrap"
        )
        row_indices = np.flatnonzero(weights > 0)
        sample = BootstrapSample(
            cells, row_indices, weights.take(row_indices, mode="wrap")
        )
        if depth:
            node_indices = _route_rows(cells, splits, min(depth, SWEPT_LEVELS)).take(
                row_indices, mode="wrap"
            )
            sample = sample._replace(at=node_indices.astype(np.intp))
        for _ in range(depth - SWEPT_LEVELS):
            sample = sample._replace(
                at=left.take(sample.at, mode="wrap") + sample.goes_right(tree)
            )
        yield sample


def count_labels(
    nodes: np.ndarray, samples: Iterable[BootstrapSample], rules: SplitRules
) -> np.ndarray:
    """Return weighted counts of the sampled rows by node, candidate feature, bin and label."""
    candidate_features = rules.tried(nodes).T
    counts = np.zeros(
        (len(candidate_features), len(nodes) * rules.n_bins * 2), np.int32
    )
    for sample in samples:
        # np.bincount is faster per row, but allocating its output is not worth it for sparse counts.
        is_dense = len(sample.rows) > counts.size
        offsets = np.intp(2 * rules.n_bins) * sample.at
        weights = sample.times.astype(float if is_dense else np.int32)
        for histogram, positions in zip(counts, candidate_features):
            indices = offsets + sample.cells_of(positions)
            if is_dense:
                histogram += np.bincount(indices, weights, len(histogram)).astype(
                    np.int32
                )
            else:
                np.add.at(histogram, indices, weights)
    return counts.reshape(
        len(candidate_features), len(nodes), rules.n_bins, 2
    ).swapaxes(0, 1)


def rows_by_node(
    samples: Iterable[BootstrapSample], node_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each selected, non-empty node and its cells, with weights as the last matrix row."""
    samples = list(samples)
    data = np.hstack(
        [
            np.vstack([sample.cells.take(sample.rows, 1), sample.times])
            for sample in samples
        ]
    )
    node_indices = np.concatenate(
        [np.broadcast_to(sample.at, len(sample.rows)) for sample in samples]
    )
    order = node_indices.astype(np.min_scalar_type(len(node_mask))).argsort(
        kind="stable"
    )
    for node, row_indices in enumerate(
        np.split(order, np.bincount(node_indices).cumsum()[:-1])
    ):
        if node_mask[node] and len(row_indices):
            yield node, data.take(row_indices, 1)


def grow_subtree(root: np.ndarray, lines: np.ndarray, rules: SplitRules) -> np.ndarray:
    """Grow the subtree at ``root`` from its :func:`rows_by_node` matrix, and return all nodes."""
    n_rows = lines.shape[1]
    sample = BootstrapSample(
        lines[:-1], np.arange(n_rows), lines[-1], np.zeros(n_rows, np.intp)
    )
    frontier, completed = root, []
    while len(frontier):
        frontier, children = rules.split(
            frontier, count_labels(frontier, [sample], rules)
        )
        can_split = rules.may_split(children)
        completed += [frontier, children[~can_split]]
        child_indices = np.full((len(frontier), 2), -1)
        child_indices[frontier["position"] >= 0] = np.where(
            can_split, can_split.cumsum() - 1, -1
        ).reshape(-1, 2)
        node_indices = child_indices.take(2 * sample.at + sample.goes_right(frontier))
        active_rows = np.flatnonzero(node_indices >= 0)
        sample = BootstrapSample(
            sample.cells,
            sample.rows[active_rows],
            sample.times[active_rows],
            node_indices[active_rows],
        )
        frontier = children[can_split]
    return np.concatenate(completed)
