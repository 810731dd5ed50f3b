"""Test the Jaccard join and connected components against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from staylens.llm import jaccard_join
from staylens.llm.components import connected_components
from staylens.llm.jaccard_join import JaccardJoin, SimilarityConfig
from tests.compare import collect_column, get_executed_plan, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    document,
    replace_words,
    edge_case_documents,
    prose,
    split_words,
)


def make_shingles(text, n):
    words = [word.lower() for word in split_words(text)]
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, threshold):
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * (len(a) + len(b) - len(a & b))
    }


def expected_groups(rows, similarity):
    """Return each group as a list of ``(doc_id, n_shingles)``, sorted by ID with nulls last."""
    shingle_sets = [make_shingles(row[1], similarity.n_words) for row in rows]
    group_ids = list(range(len(rows)))
    for i, j in brute_force_similar_pairs(shingle_sets, similarity.threshold):
        group_ids = [
            group_ids[i] if group == group_ids[j] else group for group in group_ids
        ]
    members = [(row[0], len(shingles)) for row, shingles in zip(rows, shingle_sets)]
    groups = (
        [m for m, group_id in zip(members, group_ids) if group_id == group]
        for group in set(group_ids)
    )
    return [sorted(group, key=lambda m: (m[0] is None, m[0] or 0)) for group in groups]


def assert_expected_groups(join, rows, similarity):
    expected = [
        (*m, group[0][0]) for group in expected_groups(rows, similarity) for m in group
    ]
    assert Counter(collect_rows(join.groups())) == Counter(expected)


def near_duplicate_documents():
    """Generate near-duplicates around the threshold, a transitive chain, and texts sharing a passage."""
    rng = random.Random(5)
    base = prose("base", 150)
    passage = prose("passage", 60)
    edits = (rng.sample(range(150), rng.randint(1, 5)) for _ in range(80))
    texts = [replace_words(base, positions, i % 9) for i, positions in enumerate(edits)]
    texts += [
        replace_words(prose("chain", 120), range(0, 8 * i, 8), "c") for i in range(12)
    ]
    texts += [f"{passage} {prose(i, i // 2)}" for i in range(60)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(60)]
    rng.shuffle(texts)
    return [document(i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9),
        SimilarityConfig(5, 0.8, n_fragments=3),
        SimilarityConfig(2, 0.5, 1),
    ],
)
def test_groups_and_links_match_brute_force(table, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "_HOLDERS_PER_LOT", 7)
    rows = near_duplicate_documents()
    join = JaccardJoin(table(rows, DOCUMENTS_SCHEMA), similarity)
    assert_expected_groups(join, rows, similarity)

    shingle_sets = [make_shingles(row[1], similarity.n_words) for row in rows]
    class_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    links = brute_force_similar_pairs(shingle_sets, similarity.threshold)
    assert collect_column(join.classes().orderBy("doc_id"), "class_id") == class_ids
    assert sorted(collect_rows(join.links())) == [
        (a, b, jaccard) for (a, b), jaccard in links.items() if {a, b} <= set(class_ids)
    ]


def test_similarity_threshold_is_inclusive(table):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    texts = [
        make_text("a", 100),
        make_text("a", 90),
        make_text("b", 100),
        make_text("b", 89),
    ]
    join = JaccardJoin(
        table(list(map(document, range(4), texts)), DOCUMENTS_SCHEMA),
        SimilarityConfig(3, 0.9),
    )
    assert sorted(collect_rows(join.groups())) == [
        (0, 100, 0),
        (1, 90, 0),
        (2, 100, 2),
        (3, 89, 3),
    ]


def test_edge_cases_deduplicate_to_one_row_per_group(odd_docs):
    join = JaccardJoin(odd_docs)
    assert_expected_groups(join, edge_case_documents(), SimilarityConfig())
    deduplicated_df = join.representatives()
    groups = expected_groups(edge_case_documents(), SimilarityConfig())
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(collect_column(deduplicated_df, "doc_id")) == Counter(
        group[0][0] for group in groups
    )


def test_large_cluster_avoids_pairwise_expansion(table, monkeypatch):
    base, link_counts = prose("family", 300), []
    original_linked = JaccardJoin._linked

    def linked_spy(join, candidates):
        links = original_linked(join, candidates)
        link_counts.append(links.count())
        return links

    monkeypatch.setattr(JaccardJoin, "_linked", linked_spy)
    docs = table([document(i, f"{base} tail{i}") for i in range(600)], DOCUMENTS_SCHEMA)
    assert collect_column(JaccardJoin(docs).groups(), "component_id") == [0] * 600
    assert link_counts == [599, 0]


def test_shingle_sets_are_filtered_to_candidates_before_shuffle(spark, table, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [f"{prose(i // 2, 80)} tail{i}" for i in range(6)]
    links = JaccardJoin(
        table(list(map(document, range(6), texts)), DOCUMENTS_SCHEMA)
    ).links()
    plan, scan_pattern = get_executed_plan(links), r".*FileScan.*segments#"
    shuffle_free_semi_joins = re.findall(
        rf"LeftSemi.*\n(?:(?!.*Exchange).*\n)*?{scan_pattern}", plan
    )
    assert len(shuffle_free_semi_joins) == len(re.findall(scan_pattern, plan)) == 2
    assert sorted(collect_rows(links.drop("jaccard"))) == [(0, 1), (2, 3), (4, 5)]
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("staylens_")
    ]


def test_edge_case_groups_are_independent_of_bucket_count(table, setting):
    base = prose("odd", 80)
    rows = [
        document(doc_id, f"{base} tail{i}")
        for i, doc_id in enumerate([None, None, 7, 7, 9])
    ]
    rows += [
        rows[2],
        document(7, prose("other", 80)),
        document(3, None),
        document(None, ""),
    ]
    setting("spark.sql.shuffle.partitions", "3")
    join = JaccardJoin(table(rows, DOCUMENTS_SCHEMA))
    setting("spark.sql.shuffle.partitions", "5")
    assert_expected_groups(join, rows, SimilarityConfig())


def test_empty_input_returns_no_groups(no_docs):
    assert JaccardJoin(no_docs).groups().count() == 0


def test_connected_components_on_long_paths(table):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [*pairwise(range(40)), *pairwise(shuffled), (7, 7), (1, 0), (500, 500)]
    actual = sorted(
        collect_rows(connected_components(table(edges, "a bigint, b bigint")))
    )
    assert actual == [(i, 0) for i in range(1, 40)] + [
        (i, 100) for i in range(101, 160)
    ]
