"""Brute-force reference implementations of the library's computations, based on their definitions."""

import math
import re
from itertools import combinations

import numpy as np

_TRIM_CHARS = "".join(map(chr, range(0x21)))


def number(raw_value: str | None) -> float | None:
    text = (raw_value or "").strip(_TRIM_CHARS)
    match = re.fullmatch(r"([+-]?)(?:([0-9]+)[.]?[0-9]*|[.][0-9]+)", text)
    if match and -(2**31) <= int(match[1] + (match[2] or "0")) < 2**31:
        return float(text)
    return None


def roc_area(labels, probabilities) -> float:
    labels = np.asarray(labels, bool)
    probabilities = np.asarray(probabilities)
    pairwise_diffs = probabilities[labels][:, None] - probabilities[~labels]
    return float((np.sign(pairwise_diffs) + 1).mean() / 2)


class ReferenceForest:
    """A random forest built from a node table. Input rows map each feature to a value or None."""

    def __init__(self, nodes):
        self._nodes = {
            (tree_no, node_no): fields for tree_no, node_no, *fields in nodes
        }
        self._trees = sorted({tree_no for tree_no, _ in self._nodes})

    def _expected(self, tree_no: int, node_no: int, observed: dict) -> float:
        feature, threshold, left_no, right_no, n0, n1 = self._nodes[tree_no, node_no]
        if left_no < 0:
            return n1 / (n0 + n1)
        n_left, n_right = (
            sum(self._nodes[tree_no, child][-2:]) for child in (left_no, right_no)
        )
        if feature in observed:
            goes_left = (
                n_left > n_right
                if observed[feature] is None
                else observed[feature] <= threshold
            )
            return self._expected(tree_no, left_no if goes_left else right_no, observed)
        p_left, p_right = (
            self._expected(tree_no, child, observed) for child in (left_no, right_no)
        )
        return (n_left * p_left + n_right * p_right) / (n_left + n_right)

    def probability(self, observed: dict) -> float:
        return sum(
            self._expected(tree_no, 0, observed) for tree_no in self._trees
        ) / len(self._trees)

    def shapley_values(self, row: dict) -> list[float]:
        n = len(row)
        payoffs = {
            frozenset(subset): self.probability({name: row[name] for name in subset})
            for size in range(n + 1)
            for subset in combinations(row, size)
        }
        return [
            sum(
                (payoffs[subset | {feature}] - payoffs[subset])
                / (n * math.comb(n - 1, len(subset)))
                for subset in payoffs
                if feature not in subset
            )
            for feature in row
        ]

    def interaction(self, row: dict, a: str, b: str) -> float:
        def payoff(*names: str) -> float:
            return self.probability({name: row[name] for name in names})

        other_features = [name for name in row if name not in (a, b)]
        return sum(
            (
                payoff(*subset, a, b)
                - payoff(*subset, a)
                - payoff(*subset, b)
                + payoff(*subset)
            )
            / ((len(other_features) + 1) * math.comb(len(other_features), size))
            for size in range(len(other_features) + 1)
            for subset in combinations(other_features, size)
        )
