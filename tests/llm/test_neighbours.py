"""Test multi-probe LSH against brute-force nearest neighbour search."""

import math
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from staylens.llm.multiprobe import (
    LSHConfig,
    ShardIndex,
    _ProbeSequence,
    perturbation_sets,
)
from staylens.llm.neighbours import nearest_neighbours
from staylens.llm.queries import nearest_vectors
from staylens.llm.tables import read_corpus_table
from tests.compare import collect_rows
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarities(vectors, query_id):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(
        np.arange(len(unit_vectors)) == query_id,
        -2,
        unit_vectors @ unit_vectors[query_id],
    )


def compute_recall(result_df, vectors, k):
    """Return recall@k and verify every score and rank. IDs are row indices into ``vectors``."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(collect_rows(result_df)):
        neighbours_by_query[query_id].append((rank, vec_id, score))
    for query_id, rows in neighbours_by_query.items():
        (ranks, ids, scores), cosines = zip(*rows), cosine_similarities(
            vectors, query_id
        )
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(cosines[list(ids)], abs=1e-14)
        hits += len(set(ids) & set(np.argsort(-cosines)[:k]))
    return hits / (k * len(neighbours_by_query))


def test_recall_across_multiple_shards_and_blocks(table):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 48)) * rng.uniform(0.1, 10, (3000, 1))
    vectors_df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, 5, shard_rows=1000, block_queries=25
    )
    assert result_df.count() == 300 and compute_recall(result_df, vectors, 5) >= 0.9


def test_recall_on_sample_table(spark, medium_dir):
    rows = (
        read_corpus_table(spark, medium_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert compute_recall(nearest_vectors(spark, medium_dir), vectors, 5) >= 0.9


def test_multiprobe_improves_recall_while_scanning_few_rows():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((400, 32)), 10, axis=0)
    vectors += 0.35 * rng.standard_normal(vectors.shape)

    def measure_recall_and_scan_fraction(max_probes):
        index = ShardIndex(
            np.arange(4000), vectors, LSHConfig(n_tables=4, max_probes=max_probes)
        )
        metrics = []
        for query_id in range(0, 4000, 50):
            ids, _, n_compared = index.search(query_id, vectors[query_id], 5)
            expected_ids = np.argsort(-cosine_similarities(vectors, query_id))[:5]
            metrics.append((np.isin(expected_ids, ids).mean(), n_compared / 4000))
        return np.mean(metrics, axis=0)

    recall, scan_fraction = measure_recall_and_scan_fraction(256)
    assert recall >= 0.9 and scan_fraction < 0.1
    assert measure_recall_and_scan_fraction(1)[0] < recall - 0.1


def test_few_candidates_require_exact_cosine(monkeypatch):
    vectors = np.random.default_rng(2).standard_normal((4000, 32))
    ranked_counts = []
    original_best = ShardIndex._best

    def best_spy(index, rows, scores, k):
        ranked_counts.append(len(rows))
        return original_best(index, rows, scores, k)

    monkeypatch.setattr(ShardIndex, "_best", best_spy)
    _, _, n_compared = ShardIndex(np.arange(4000), vectors, LSHConfig()).search(
        0, vectors[0], 5
    )
    assert sum(ranked_counts) < 50 and n_compared > 500


@pytest.mark.parametrize("dims", [2, 64, 1500])
@pytest.mark.parametrize("spread", [0, 1e-7, 1e-4, 1])
@pytest.mark.parametrize("per_id", [1, 7])
def test_single_precision_prefilter_drops_no_neighbours(
    monkeypatch, dims, spread, per_id
):
    rng = np.random.default_rng(3)
    ids = np.arange(420) // per_id
    offsets = rng.standard_normal((420, dims))[ids] + 0.01 * rng.standard_normal(
        (420, dims)
    )
    vectors = rng.standard_normal(dims) + spread * offsets
    index = ShardIndex(ids, vectors, LSHConfig())

    def run_searches():
        results = (index.search(ids[row], vectors[row], 5) for row in range(0, 420, 60))
        return [
            (list(neighbour_ids), list(scores), n)
            for neighbour_ids, scores, n in results
        ]

    prefiltered_results = run_searches()
    monkeypatch.setattr(index, "_contenders", lambda rows, *_: rows)
    assert prefiltered_results == run_searches()


def test_bucket_probabilities_are_cached_until_cosine_changes(monkeypatch):
    vectors = np.random.default_rng(4).standard_normal((50, 16))
    index = ShardIndex(np.arange(50), vectors, LSHConfig())
    unit_vector = vectors[0] / np.linalg.norm(vectors[0])
    probe_rounds = [(64, 0.3), (128, 0.3), (192, 0.4), (288, 0.4), (432, 0.4)]
    uncached = [
        _ProbeSequence(index, unit_vector).success(*args) for args in probe_rounds
    ]
    probes = _ProbeSequence(index, unit_vector)
    monkeypatch.setattr(probes, "_per_set", Mock(wraps=probes._per_set))
    assert (
        [probes.success(*args) for args in probe_rounds]
        == uncached
        == sorted(set(uncached))
    )
    assert probes._per_set.call_count == 2


def test_perturbations_start_at_nearest_boundary_and_never_cross_both_slot_boundaries():
    perturbations = [
        tuple(np.flatnonzero(column)) for column in perturbation_sets(3, 100).T
    ]
    assert perturbations[:3] == [(), (0,), (1,)]
    assert len(perturbations) == len(set(perturbations)) == 3**3


def test_edge_case_vectors_and_ties(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0])] * 2 + [
        (4, [1e300, 0.0]),
        (3, [1e-300, 0.0]),
        (3, [0.0, 1.0]),
    ]
    rows += [(2, [-1.0, 0.0])] * 9 + [(None, [1.0, 0.0]), (50, [1.0, 0.0, 0.0])]
    rows += [(100 + 50 * i, vector) for i, vector in enumerate(invalid_vectors)]
    vectors_df = with_conflicting_columns(table(rows, VECTORS_SCHEMA))
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5)
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 3, 1.0),
        (0, 2, 4, 1.0),
        (0, 3, 2, -1.0),
    ]


def test_identical_vectors_break_ties_by_smallest_id(table):
    vectors_df = table([(i, [0.3, 0.1, -0.7]) for i in range(900)], VECTORS_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, shard_rows=200
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 2, 3]


def test_empty_input_returns_no_neighbours(table):
    assert (
        nearest_neighbours(
            table([], VECTORS_SCHEMA), table([], VECTORS_SCHEMA), 5
        ).count()
        == 0
    )
