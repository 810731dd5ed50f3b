"""Multi-probe LSH index over one shard of vectors, with per-query probe sequences.

Each hash function quantises a Gaussian projection of the unit vector into equal-width slots (Datar
et al., 2004), and a bucket is defined by one slot from each of a table's hash functions. A
neighbour outside the query's bucket has most likely crossed the slot boundaries closest to the
query, so buckets are probed in order of the summed squared distance to the crossed boundaries (Lv
et al., *Multi-Probe LSH*, 2007).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

# sigmoid(_NORMAL_SLOPE * x) approximates the standard normal CDF to within 0.01.
_NORMAL_SLOPE = 1.702


@dataclass(frozen=True)
class LSHConfig:
    """Hash table and probing parameters.

    A query probes up to ``max_probes`` buckets per table. It stops early once a vector as close as
    its k-th best result would have been found with an estimated probability of ``success``.
    """

    n_tables: int = 64
    n_hashes: int = 14
    width: float = 3.0
    max_probes: int = 256
    success: float = 0.95
    seed: int = 42


def perturbation_sets(n_hashes: int, n_sets: int) -> np.ndarray:
    """Return the most likely perturbation sets as 0/1 columns over slot boundaries, nearest first.

    Ranks ``j`` and ``2 * n_hashes - 1 - j`` are the two boundaries of the same slot, so they are
    mutually exclusive.
    """
    n_boundaries = 2 * n_hashes
    ranks = np.arange(1, n_hashes + 1)
    near_scores = ranks * (ranks + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    scores = np.concatenate(
        [near_scores, (1 - ranks / (n_hashes + 1) + near_scores)[::-1]]
    ).tolist()
    valid_sets, heap = [()], [(scores[0], (0,))]
    while heap and len(valid_sets) < n_sets:
        _, boundaries = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in boundaries for boundary in boundaries
        ):
            valid_sets.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < n_boundaries:
            for candidate in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(
                    heap, (sum(scores[boundary] for boundary in candidate), candidate)
                )
    indicators = np.zeros((n_boundaries, len(valid_sets)))
    for column, boundaries in enumerate(valid_sets):
        indicators[list(boundaries), column] = 1
    return indicators


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


class ShardIndex:
    """An LSH index over the rows of ``vectors``, which must be finite and non-zero."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LSHConfig):
        self.ids = ids
        self.vectors = vectors
        self.lengths = _l2_norms(vectors)
        self.hashing = config
        rng = np.random.default_rng(config.seed)
        shape = (config.n_tables, config.n_hashes)
        self.directions = rng.standard_normal((*shape, vectors.shape[1])) / config.width
        self.shifts = rng.random(shape)
        # A bucket's hash code is linear in its slots and small enough to be exact in float64.
        self.factors = rng.integers(1, 2**40, shape).astype(float)
        self.table_codes = rng.integers(0, 2**48, config.n_tables).astype(float)
        self.crossed = perturbation_sets(config.n_hashes, config.max_probes)

        self.codes, self.starts, self.members = self._buckets(
            vectors / self.lengths[:, None]
        )
        self.units = np.divide(
            vectors, self.lengths[:, None], out=np.empty(vectors.shape, "f4")
        )
        self.most_per_id = int(np.unique_counts(ids).counts.max(initial=1))

    def _buckets(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted bucket codes, their start offsets and the row indices by bucket."""
        tables = zip(self.directions, self.shifts, self.factors, self.table_codes)
        codes = np.concatenate(
            [np.floor(unit_vectors @ a.T + b) @ f + code for a, b, f, code in tables]
        )
        order = codes.argsort()
        offsets = np.flatnonzero(np.diff(codes[order], prepend=np.nan, append=np.nan))
        return codes[order[offsets[:-1]]], offsets, order % len(unit_vectors)

    def _rows_in(self, codes: np.ndarray) -> np.ndarray:
        codes = np.sort(codes)
        bucket_idx = self.codes.searchsorted(codes).clip(max=len(self.codes) - 1)
        bucket_idx = bucket_idx[self.codes[bucket_idx] == codes]
        sizes = self.starts[bucket_idx + 1] - self.starts[bucket_idx]
        offsets = np.repeat(self.starts[bucket_idx + 1] - sizes.cumsum(), sizes)
        return self.members[offsets + np.arange(len(offsets))]

    def _contenders(
        self, rows: np.ndarray, unit_query: np.ndarray, k: int, min_score: float
    ) -> np.ndarray:
        """Filter ``rows`` to those that could be among their top k ids and reach ``min_score``.

        Pruning uses float32 cosine similarity, with a tolerance of more than twice the maximum
        rounding error.
        """
        approx_scores = self.units.take(rows, axis=0) @ unit_query.astype(np.float32)
        tolerance = (len(unit_query) + 8) * np.finfo(np.float32).eps
        is_candidate = approx_scores >= min_score - tolerance
        rows = rows[is_candidate]
        approx_scores = approx_scores[is_candidate]
        if len(rows) > (n_top := k * self.most_per_id):
            rows = rows[
                approx_scores >= np.partition(approx_scores, -n_top)[-n_top] - tolerance
            ]
        return rows

    def _best(
        self, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k rows and scores, deduplicated by id. Ties go to the smaller id."""
        order = np.lexsort((self.ids[rows], -scores))
        _, first_idx = np.unique(self.ids[rows[order]], return_index=True)
        top_k = order[np.sort(first_idx)[:k]]
        return rows[top_k], scores[top_k]

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top k ids found, their exact cosine similarities and the comparison count.

        Buckets across all tables are probed best first, in batches that grow by 50%. If all probes
        together find fewer than k rows, the search falls back to scanning the remaining rows.
        """
        query_norm = _l2_norms(query)
        unit_query = query / query_norm
        probes = _ProbeSequence(self, unit_query)
        unseen = self.ids != query_id
        rows = np.empty(0, int)
        scores = np.empty(0)
        n_compared = 0
        n_probed, n_total = 0, len(probes.codes)
        while unseen.any():
            if len(rows) == k:
                if (
                    n_probed >= n_total
                    or probes.success(n_probed, scores[-1]) >= self.hashing.success
                ):
                    break
            batch = probes.codes[
                n_probed : n_probed + max(n_probed // 2, self.hashing.n_tables)
            ]
            n_probed += len(batch)
            is_hit = np.full(len(unseen), not len(batch))
            is_hit[self._rows_in(batch)] = True
            new_rows = np.flatnonzero(is_hit & unseen)
            unseen[new_rows] = False
            n_compared += len(new_rows)
            candidates = self._contenders(
                new_rows, unit_query, k, scores[-1] if len(rows) == k else -np.inf
            )
            if len(candidates):
                dot_products = np.einsum("ij,j->i", self.vectors[candidates], query)
                cosines = dot_products / (self.lengths[candidates] * query_norm)
                rows, scores = self._best(
                    np.append(rows, candidates), np.append(scores, cosines), k
                )
        return self.ids[rows], scores, n_compared


class _ProbeSequence:
    """The buckets to probe for one query across all tables, ordered by estimated hit probability."""

    def __init__(self, index: ShardIndex, unit_query: np.ndarray):
        self.crossed = index.crossed
        self.width = index.hashing.width
        self.projected = index.directions @ unit_query
        slots, self.inside = np.divmod(self.projected + index.shifts, 1)
        distances = np.hstack([self.inside, 1 - self.inside])
        table_offsets = np.arange(0, distances.size, distances.shape[1])
        self.near_first = table_offsets[:, None] + distances.argsort(axis=1)
        self.order = self._per_set(distances**2).argsort(axis=None)
        query_codes = (slots * index.factors).sum(axis=1) + index.table_codes
        codes = query_codes[:, None] + self._per_set(
            np.hstack([-index.factors, index.factors])
        )
        self.codes = codes.ravel()[self.order]
        self._cosine = self._log_chances = None

    def _per_set(self, boundary_values: np.ndarray) -> np.ndarray:
        return boundary_values.take(self.near_first) @ self.crossed

    def _log_chances_at(self, cosine: float) -> np.ndarray:
        """Return the log probability that a vector at ``cosine`` hashes to each bucket, per table."""
        std = np.sqrt(max(1 - cosine**2, 1e-9)) / self.width
        mean = self.inside - (1 - cosine) * self.projected
        z_scores = (np.arange(-1, 3)[:, None, None] - mean) / std
        cdf = 0.5 + 0.5 * np.tanh(_NORMAL_SLOPE * z_scores / 2)
        below, same, above = np.log(np.diff(cdf, axis=0) + 1e-12)
        return same.sum(axis=1)[:, None] + self._per_set(
            np.hstack([below - same, above - same])
        )

    def success(self, n_probed: int, cosine: float) -> float:
        """Estimate the probability that the first ``n_probed`` probes find a vector at ``cosine``."""
        if cosine != self._cosine:
            self._cosine, self._log_chances = cosine, self._log_chances_at(cosine)
        probed = self.order[:n_probed]
        bucket_probs = np.exp(self._log_chances.take(probed))
        table_probs = np.bincount(probed // self.crossed.shape[1], bucket_probs)
        return 1 - (1 - np.minimum(table_probs, 1)).prod()
