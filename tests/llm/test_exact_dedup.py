"""Tests for exact deduplication, checked against a reference that groups by the full text."""

from collections import Counter, defaultdict

import pytest

from staylens.llm.exact_dedup import (
    FingerprintConfig,
    drop_exact_duplicates,
    compute_fingerprints,
    mark_exact_duplicates,
)
from tests.compare import collect_column, get_executed_plan, collect_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, document, edge_case_documents, prose


def expected_duplicate_flags(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    flags = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        flags.update((doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids))
    return flags


def test_edge_case_flags_match_full_text_grouping(odd_docs):
    assert Counter(
        collect_rows(mark_exact_duplicates(odd_docs))
    ) == expected_duplicate_flags(edge_case_documents())


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(table, chunk_bytes):
    text = prose(0, 60) + "é日"
    config = FingerprintConfig(chunk_bytes=chunk_bytes)
    expected_hashes = [
        sum(byte * base**i for i, byte in enumerate(text.encode())) % prime
        for base, prime in zip(config.bases, config.moduli)
    ]
    result_df = compute_fingerprints(
        table([document(1, text)] * 2, DOCUMENTS_SCHEMA), config
    )
    assert collect_column(result_df, "fingerprint") == [
        [len(text.encode()), *expected_hashes]
    ]


def test_resolves_fingerprint_collisions_by_comparing_chunks(table):
    texts = ["aaaaaaaaab", "aaaaaaaaba", "baaaaaaaaa"]
    rows = [document(i, texts[i % 3]) for i in range(8)]
    docs_df = table(rows, DOCUMENTS_SCHEMA)
    byte_sum_config = FingerprintConfig(bases=(1,), moduli=(251,), chunk_bytes=4)
    assert (
        compute_fingerprints(docs_df, byte_sum_config)
        .select("fingerprint")
        .distinct()
        .count()
        == 1
    )
    assert Counter(
        collect_rows(mark_exact_duplicates(docs_df, polynomial=byte_sum_config))
    ) == expected_duplicate_flags(rows)


def test_hot_key_duplicates_form_a_single_group(table, many_tasks):
    rows = [document(i, prose(i if i % 3 else "hot", 12)) for i in range(1500)]
    assert Counter(
        collect_rows(mark_exact_duplicates(table(rows, DOCUMENTS_SCHEMA)))
    ) == expected_duplicate_flags(rows)


def test_drops_duplicates_and_preserves_columns(odd_docs, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
    expected_ids = [
        row[0]
        for row in expected_duplicate_flags(edge_case_documents()).elements()
        if row[-1]
    ]
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(collect_column(deduplicated_df, "doc_id")) == Counter(expected_ids)


def test_empty_input_returns_no_rows(no_docs):
    assert mark_exact_duplicates(no_docs).count() == 0


def test_distinguishes_large_documents_differing_in_last_byte(spark):
    text_expr = "concat(repeat('0123456789', 2000000), if(id = 2, 'x', 'y')) AS text"
    flags_df = mark_exact_duplicates(
        spark.range(3, numPartitions=3).selectExpr("id AS doc_id", text_expr)
    )
    assert sorted(collect_rows(flags_df)) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
    ]
