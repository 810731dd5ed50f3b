"""NumPy kernels that compute leaf assignments and Shapley values for one Arrow batch of rows.

The input ``x`` has shape ``(n_features, n_rows)``, with NaN for an unseen category.

The Shapley values follow Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles" (2018), in the integral form of Owen, "Multilinear Extensions of
Games" (1972). For each distinct feature ``j`` on a leaf's path, the zero fraction ``z_j`` is the
fraction of training rows that follow the path at that feature's splits. The one fraction ``o_j``
is 1 if the explained row does so and 0 otherwise. A leaf of value ``v`` contributes to feature ``i``

    v * (o_i - z_i) * (integral over t from 0 to 1 of the product, j != i, of z_j + (o_j - z_j) t)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from copy import copy
from itertools import batched, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A subtree gets a single lookup table if its output depends on at most this many bits per row.
TABLE_BITS = 10
# Per-task cache limit for lookup tables. Tables beyond it are rebuilt for each input batch.
TABLE_BYTES = 128 * 2**20
# Process this many tables and rows at a time to keep the partial sums in the CPU cache.
TABLES_PER_BATCH = 8
ROWS_PER_BATCH = 8192


def coalesce_batches(batches: Iterator[pa.Array], n_rows: int) -> Iterator[pa.Array]:
    """Concatenate batches until each has at least ``n_rows`` rows. The last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.concat_arrays(buffer)
            buffer = []
    if buffer:
        yield pa.concat_arrays(buffer)


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def _take(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Gather by index. Indices are always in bounds, and "wrap" is 3x faster than the default."""
    return values.take(at, mode="wrap")


def _gauss_legendre(n_points: int) -> np.ndarray:
    """Return quadrature points and weights on [0, 1], exact for degrees below ``2 * n_points``."""
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return np.array([points + 1, weights]) / 2


def _decode_one_fractions(strayed: np.ndarray, n_features: int) -> np.ndarray:
    """Decode bitmasks into a vector of ``o`` per feature. A set bit means ``o = 0``."""
    return 1.0 - (strayed >> np.arange(n_features)[:, None] & 1)


class FlatTrees:
    """Whole trees from a node table, as flat arrays. Both children of a leaf point to the leaf."""

    def __init__(self, nodes: pa.Table, features: Sequence[str]):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        self.tree_no = columns["tree_no"]
        self.node_no = columns["node_no"]
        self.is_leaf = columns["left_no"] < 0
        self.roots = np.flatnonzero(self.node_no == 0)
        self.threshold = columns["threshold"]
        self.cover = (columns["n0"] + columns["n1"]).astype(float)
        self.value = columns["n1"] / self.cover

        feature_index = {"": 0} | {name: i for i, name in enumerate(features)}
        self.feature = np.array([feature_index[name] for name in columns["feature"]])

        offset = self.tree_no.astype(np.int64) << 32
        child_ids = [
            np.where(self.is_leaf, self.node_no, columns[c])
            for c in ("left_no", "right_no")
        ]
        self.children = np.searchsorted(
            offset + self.node_no, offset[:, None] + np.stack(child_ids, 1)
        )
        self.null_goes_right = (
            self.cover[self.children[:, 1]] >= self.cover[self.children[:, 0]]
        )

        # Internal nodes grouped by depth, starting at the roots.
        self.levels = [self.roots[~self.is_leaf[self.roots]]]
        while len(self.levels[-1]):
            next_level = self.children[self.levels[-1]].ravel()
            self.levels.append(next_level[~self.is_leaf[next_level]])
        self.height, self.n_splits = np.zeros((2, len(nodes)), dtype=int)
        for level in reversed(self.levels):
            self.height[level] = 1 + self.height[self.children[level]].max(1)
            self.n_splits[level] = 1 + self.n_splits[self.children[level]].sum(1)
        self.n_features = len(features)
        self.longest_path = min(self.height.max(), self.n_features)

    def ended_at(self, leaf_mask: np.ndarray) -> FlatTrees:
        """Return a pruned copy for :class:`ShapleySums` that treats the masked nodes as leaves."""
        pruned = copy(self)
        pruned.is_leaf, pruned.n_splits = self.is_leaf | leaf_mask, np.zeros_like(
            self.n_splits
        )
        for level in reversed(self.levels):
            pruned.n_splits[level] = ~leaf_mask[level] * (
                1 + pruned.n_splits[self.children[level]].sum(1)
            )
        return pruned

    def comparable(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return stacked nulls-left and nulls-right copies of ``x``, and the index each node reads."""
        stacked = np.concatenate([x, np.where(np.isnan(x), np.inf, x)])
        return (
            np.ascontiguousarray(stacked),
            self.feature + len(x) * self.null_goes_right,
        )

    def ranked(self, x: np.ndarray) -> Callable[[int], np.ndarray]:
        """Return a function that maps a node to a boolean mask of the rows that go right.

        Each value is ranked once among its feature's thresholds, so a split compares a byte or two.
        """
        feature_ranks = []
        threshold_ranks = np.zeros(len(self.feature), int)
        for feature, values in enumerate(x):
            splits = np.flatnonzero((self.feature == feature) & ~self.is_leaf)
            edges, threshold_ranks[splits] = np.unique(
                self.threshold[splits], return_inverse=True
            )
            dtype = np.min_scalar_type(len(edges))
            ranks, is_null = edges.searchsorted(values).astype(dtype), np.isnan(values)
            null_ranks = edges.searchsorted([-np.inf, np.inf]).astype(dtype)
            feature_ranks.append(
                [np.where(is_null, null_rank, ranks) for null_rank in null_ranks]
            )

        def goes_right(node: int) -> np.ndarray:
            return feature_ranks[self.feature[node]][
                int(self.null_goes_right[node])
            ] > int(threshold_ranks[node])

        return goes_right

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index, one array per tree."""
        stacked, feature_index = self.comparable(x)
        rows = np.arange(x.shape[1])
        offsets = feature_index * len(rows)
        for root in self.roots:
            node = _take(
                self.children[root], stacked[feature_index[root]] > self.threshold[root]
            )
            for _ in range(self.height[root] - 1):
                goes_right = _take(stacked, _take(offsets, node) + rows) > _take(
                    self.threshold, node
                )
                node = _take(self.children, node + node + goes_right)
            yield node

    def visits(self, x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Count the rows with label 0 and with label 1 that reach each node."""
        flat_indices = np.concatenate([2 * leaf + labels for leaf in self.leaves(x)])
        counts = np.bincount(flat_indices, minlength=self.children.size).reshape(-1, 2)
        for level in reversed(self.levels):
            counts[level] = counts[self.children[level]].sum(1)
        return counts


class LeafSums:
    """Callable that sums each row's leaf values over all trees, with shape ``(1, n_rows)``."""

    def __init__(self, trees: FlatTrees):
        self._trees = trees

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return sum(_take(self._trees.value, leaf) for leaf in self._trees.leaves(x))[
            None
        ]


class _NodeVisit(NamedTuple):
    """Traversal state: a node, ``z`` per path feature, and a per-row bitmask of where ``o = 0``."""

    node: int
    shares: dict[int, float]
    strayed: np.ndarray


class ShapleySums:
    """Like :class:`LeafSums`, plus one output per feature: its Shapley value for that sum.

    A small subtree's contribution to a row depends on only a few bits: where the row diverges
    from the path to the subtree, and which branch it takes at each split inside. Results are
    precomputed for all bit patterns, so each row costs one lookup per subtree.
    """

    def __init__(self, trees: FlatTrees):
        self._trees = trees
        self._tables = {}
        self._table_bytes = 0
        self._rules = [
            _gauss_legendre(n // 2 + 1) for n in range(trees.longest_path + 1)
        ]
        self._all_patterns = [
            _decode_one_fractions(np.arange(2**n), n) for n in range(TABLE_BITS + 1)
        ]

    def _n_lines(self) -> int:
        return 1 + self._trees.n_features

    def _descend(
        self, start: _NodeVisit, goes_right: Callable, max_bits: int
    ) -> Iterator[_NodeVisit]:
        """Traverse depth-first, yielding leaves and subtrees whose patterns fit in ``max_bits``."""
        trees, stack = self._trees, [start]
        while stack:
            node, zero_fractions, off_path_mask = visit = stack.pop()
            if (
                trees.is_leaf[node]
                or len(zero_fractions) + trees.n_splits[node] <= max_bits
            ):
                yield visit
                continue
            feature = trees.feature[node]
            bit = off_path_mask.dtype.type(
                1 << [*zero_fractions, feature].index(feature)
            )
            right_mask = goes_right(node) * bit
            for child, off_path_bit in zip(
                trees.children[node], (right_mask, right_mask ^ bit)
            ):
                z = (
                    zero_fractions.get(feature, 1.0)
                    * trees.cover[child]
                    / trees.cover[node]
                )
                stack.append(
                    _NodeVisit(
                        child,
                        {**zero_fractions, feature: z},
                        off_path_mask | off_path_bit,
                    )
                )

    def _splits_under(self, node: int) -> list[int]:
        if self._trees.is_leaf[node]:
            return []
        left, right = self._trees.children[node]
        return [node, *self._splits_under(left), *self._splits_under(right)]

    def _unit_leaf(
        self, zero_fractions: dict, one_fractions: np.ndarray
    ) -> tuple[list[int], np.ndarray]:
        """Evaluate the module's formula for ``v = 1``, returning output indices and their values.

        Gauss-Legendre quadrature gives the exact integral. The product over all features is a
        matrix multiplication in log space, and each feature's own factor is then divided out.
        """
        z, (t, weights) = (
            np.array([*zero_fractions.values()])[:, None],
            self._rules[len(zero_fractions)],
        )
        off_path_factors = z * (1 - t)
        on_path_factors = off_path_factors + t
        products = np.exp(np.log(on_path_factors / off_path_factors).T @ one_fractions)
        weights = weights * off_path_factors.prod(0)
        loss = weights / (1 - t)
        gain = weights * (1 - z) / on_path_factors
        return [1 + i for i in zero_fractions], one_fractions * (
            (gain + loss) @ products
        ) - loss @ products

    def _tabulate(
        self, subtree: _NodeVisit, split_bits: dict, patterns: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Build a lookup table of the subtree's contribution to each output, per bit pattern."""
        start = subtree._replace(strayed=patterns & ((1 << len(subtree.shares)) - 1))
        table = {}
        for leaf, zero_fractions, off_path_mask in self._descend(
            start, lambda n: patterns >> split_bits[n] & 1, 0
        ):
            if not (value := self._trees.value[leaf]):
                continue
            if len(zero_fractions) <= TABLE_BITS:
                outputs, contribs = self._unit_leaf(
                    zero_fractions, self._all_patterns[len(zero_fractions)]
                )
                contribs = (value * contribs).take(off_path_mask, axis=1, mode="wrap")
            else:
                outputs, contribs = self._unit_leaf(
                    zero_fractions,
                    _decode_one_fractions(off_path_mask, len(zero_fractions)),
                )
                contribs *= value
            for output, contrib in zip(
                [0, *outputs], [value * (off_path_mask == 0), *contribs]
            ):
                table[output] = (
                    table[output] + contrib if output in table else contrib.copy()
                )
        return table

    def _lookup(
        self, subtree: _NodeVisit, split_bits: dict, patterns: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return the subtree's lookup table and each row's index into it."""
        if subtree.node in self._tables:
            return self._tables[subtree.node], patterns
        n_patterns = 2 ** (len(subtree.shares) + len(split_bits))
        if n_patterns > max(2**TABLE_BITS, len(patterns)):
            return self._tabulate(
                subtree, split_bits, patterns.astype(np.intp)
            ), np.arange(len(patterns))
        table = self._tabulate(subtree, split_bits, np.arange(n_patterns))
        if self._table_bytes < TABLE_BYTES:
            self._tables[subtree.node] = table
            self._table_bytes += sum(contribs.nbytes for contribs in table.values())
        return table, patterns

    def _lookups(self, x: np.ndarray) -> Iterator[tuple[dict, np.ndarray]]:
        """Yield the result of :meth:`_lookup` for every subtree."""
        goes_right = self._trees.ranked(x)
        dtype = np.int16 if len(x) < 16 else np.int64
        for root in self._trees.roots:
            start = _NodeVisit(root, {}, np.zeros(x.shape[1], dtype))
            for subtree in self._descend(start, goes_right, TABLE_BITS):
                splits = self._splits_under(subtree.node)
                split_bits = {
                    node: bit for bit, node in enumerate(splits, len(subtree.shares))
                }
                patterns = sum(
                    (goes_right(n) * dtype(1 << split_bits[n]) for n in splits),
                    subtree.strayed,
                )
                yield self._lookup(subtree, split_bits, patterns)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        sums = np.zeros((self._n_lines(), x.shape[1]))
        slices = [
            slice(start, start + ROWS_PER_BATCH)
            for start in range(0, x.shape[1], ROWS_PER_BATCH)
        ]
        blocks = [(row_slice, list(sums[:, row_slice])) for row_slice in slices]
        for lookups in batched(self._lookups(x), TABLES_PER_BATCH):
            for row_slice, block_sums in blocks:
                for table, indices in lookups:
                    block_indices = indices[row_slice].astype(np.intp)
                    for output, contribs in table.items():
                        block_sums[output] += _take(contribs, block_indices)
        return sums


class InteractionSums(ShapleySums):
    """Like :class:`LeafSums`, plus one output per feature pair: its Shapley interaction value.

    Pairs are ordered as in ``itertools.combinations``. In the module's formula, both features
    contribute a factor ``o - z`` and are excluded from the product.
    """

    def __init__(self, trees: FlatTrees):
        super().__init__(trees)
        pairs = combinations(range(trees.n_features), 2)
        self._line_of = {
            frozenset(pair): output for output, pair in enumerate(pairs, 1)
        }

    def _n_lines(self) -> int:
        return 1 + len(self._line_of)

    def _unit_leaf(
        self, zero_fractions: dict, one_fractions: np.ndarray
    ) -> tuple[list[int], np.ndarray]:
        z, (t, weights) = (
            np.array([*zero_fractions.values()])[:, None],
            self._rules[len(zero_fractions)],
        )
        factors = z + (one_fractions - z) * t[:, None, None]
        slopes = (one_fractions - z) / factors
        a, b = np.triu_indices(len(zero_fractions), 1)
        contribs = np.einsum(
            "t,tp,tip->ip", weights, factors.prod(1), slopes[:, a] * slopes[:, b]
        )
        return [
            self._line_of[frozenset(pair)] for pair in combinations(zero_fractions, 2)
        ], contribs


class PairedSums(ShapleySums):
    """Apply :class:`ShapleySums` to two concatenated feature vectors and stack the outputs."""

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return np.vstack([*map(super().__call__, np.split(x, 2))])


class ApproxShapleySums:
    """Like :class:`ShapleySums`, but exact only at nodes with ``min_share`` of the training rows.

    Below those nodes, only the row's decision path is followed, and each change in node value is
    attributed to the split feature (the Saabas method). That takes one lookup per tree, so the
    cost depends on ``min_share`` and very little on tree size. The estimates still sum to the
    row's exact total.
    """

    def __init__(self, trees: FlatTrees, min_share: float):
        root_cover = np.repeat(
            trees.cover[trees.roots], np.diff([*trees.roots, len(trees.cover)])
        )
        is_low_cover = trees.cover < min_share * root_cover
        self._trees = trees
        self._top_sums = ShapleySums(trees.ended_at(is_low_cover))
        self._steps = np.zeros((len(is_low_cover), trees.n_features))
        for level in trees.levels:
            parents = level[is_low_cover[level]]
            for child in trees.children[parents].T:
                self._steps[child] = self._steps[parents]
                self._steps[child, trees.feature[parents]] += (
                    trees.value[child] - trees.value[parents]
                )

    def __call__(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(x.shape[1])
        path_contribs = np.zeros(x.shape[::-1])
        for leaf in self._trees.leaves(x):
            total += _take(self._trees.value, leaf)
            path_contribs += self._steps.take(leaf, axis=0, mode="wrap")
        return np.vstack([total, self._top_sums(x)[1:] + path_contribs.T])
