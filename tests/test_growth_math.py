"""Node assignment and label counts for bootstrap samples, checked against row-by-row traversal."""

import numpy as np
import pytest

from staylens.operators import growth_math
from staylens.operators.growth_math import NODE_DTYPE, SplitRules, BootstrapSample


def compute_reference_counts(tree, sample, rules):
    index = {node_no: i for i, node_no in enumerate(tree["node_no"])}
    candidate_features = rules.tried(tree)
    counts = np.zeros((*candidate_features.shape, rules.n_bins, 2), int)
    for cells, weight in zip(sample.cells.T[sample.rows], sample.times):
        node_idx = 0
        while (node := tree[node_idx])["position"] >= 0:
            node_idx = index[
                2 * node["node_no"] + 1 + (cells[node["position"]] // 2 > node["cut"])
            ]
        for i, position in enumerate(candidate_features[node_idx]):
            counts[node_idx, i, *divmod(cells[position], 2)] += weight
    return counts


@pytest.mark.parametrize("n_bins", [8, 128, 200])
def test_only_deep_levels_use_per_row_split_lookups(n_bins, monkeypatch):
    rng = np.random.default_rng(5)
    bins = rng.integers(n_bins, size=(5, 2000))
    labels = bins[0] + bins[1] + rng.integers(n_bins, size=2000) > 1.5 * n_bins
    cells = (2 * bins + labels).astype(np.min_scalar_type(2 * n_bins - 1))
    rules = SplitRules((0, 1, 2, 3, 4), n_bins, 30, 1, (1, 1), seed=1)
    lookups = []
    goes_right = BootstrapSample.goes_right
    monkeypatch.setattr(
        BootstrapSample,
        "goes_right",
        lambda *args: lookups.append(1) or goes_right(*args),
    )

    tree = np.array([(0, 0, -1, 0, 0, 0)], NODE_DTYPE)
    frontier = [0]
    for depth in range(8):
        lookups.clear()
        (sample,) = growth_math.iter_bootstrap_samples(tree, {0: cells}, rules.seed)
        assert len(lookups) == max(depth - 4, 0)
        counts = growth_math.count_labels(tree, [sample], rules)
        assert np.array_equal(counts, compute_reference_counts(tree, sample, rules))
        tree[frontier], children = rules.split(tree[frontier], counts[frontier])
        tree, frontier = np.concatenate([tree, children]), len(tree) + np.arange(
            len(children)
        )
