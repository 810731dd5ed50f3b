"""Test best-fit bin packing against a brute-force scan of all bins."""

import os
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm.packing import best_fit, pack_documents, build_sequence_texts
from staylens.llm.words import token_count
from tests.compare import collect_rows
from tests.llm.corpus import edge_case_documents, split_words

LABEL_STRATEGY = st.sampled_from([None, *"abcde"])


@given(
    st.lists(
        st.tuples(st.integers(0, 10), LABEL_STRATEGY, LABEL_STRATEGY),
        min_size=1,
        max_size=60,
    )
)
def test_best_fit_selects_fullest_compatible_bin(chunks):
    bins, expected = [], []
    for size, source, cluster in chunks:
        labels = {label for label in enumerate([source, cluster]) if label[1]}
        candidates = [
            i
            for i, (n, bin_labels) in enumerate(bins)
            if n + size <= 10 and not bin_labels & labels
        ]
        best_bin = max(candidates, key=lambda i: bins[i][0], default=len(bins))
        used_capacity, bin_labels = bins[best_bin] if candidates else (0, set())
        bins[best_bin : best_bin + 1] = [(used_capacity + size, bin_labels | labels)]
        expected.append((best_bin, used_capacity))
    assert best_fit(*zip(*chunks), capacity=10) == expected


def assert_valid_bins(chunks, capacity):
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.bin_offset, chunk.size)):
        bins[chunk.bin_id].append(chunk)
    assert sorted(bins) == list(range(len(bins)))
    for bin_chunks in bins.values():
        *offsets, used_capacity = accumulate(
            (chunk.size for chunk in bin_chunks), initial=0
        )
        assert [
            chunk.bin_offset for chunk in bin_chunks
        ] == offsets and used_capacity <= capacity
        for column in ("source", "cluster"):
            values = [
                chunk[column] for chunk in bin_chunks if chunk[column] is not None
            ]
            assert len(values) == len(set(values))


def test_edge_case_packing_is_complete_and_independent_of_partitioning(odd_docs):
    chunks = pack_documents(odd_docs, 128, pool_pieces=300).collect()
    assert_valid_bins(chunks, 128)
    word_counts = [
        (doc_id, len(split_words(text))) for doc_id, text, *_ in edge_case_documents()
    ]
    assert Counter(
        (chunk.doc_id, chunk.start, chunk.size) for chunk in chunks
    ) == Counter(
        (doc_id, start, min(n - start, 128))
        for doc_id, n in word_counts
        for start in range(0, n or 1, 128)
    )
    repartitioned_df = pack_documents(odd_docs.repartition(5), 128, pool_pieces=300)
    assert Counter(collect_rows(repartitioned_df)) == Counter(map(tuple, chunks))


def test_bin_utilization_is_high_when_conflicts_allow(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "1 + pmod(hash(id), 400) AS tokens"
    )
    source = F.expr("doc_id % 40")
    cluster = F.expr("doc_id DIV 3")
    chunks = pack_documents(docs, 512, F.col("tokens"), source, cluster).collect()
    assert_valid_bins(chunks, 512)
    assert sum(chunk.size for chunk in chunks) > 0.99 * 512 * len(
        {chunk.bin_id for chunk in chunks}
    )


def test_every_duplicate_row_is_packed(spark):
    docs = spark.range(25_000).selectExpr(
        "7L AS doc_id", "'a b' AS text", "'web' AS source"
    )
    counts = pack_documents(docs, 2).agg(
        F.count_distinct("copy"), F.max("copy"), F.count_distinct("bin_id")
    )
    assert collect_rows(counts) == [(25_000, 24_999, 25_000)]


def test_empty_input_returns_no_bins(no_docs):
    assert pack_documents(no_docs, 16).count() == 0


def test_sequence_texts_match_packed_chunks(odd_docs):
    chunks_df = pack_documents(odd_docs, 128)
    expected = defaultdict(list)
    hashed_texts = odd_docs.selectExpr("xxhash64(coalesce(text, ''))", "text").collect()
    words_by_hash = {text_hash: split_words(text) for text_hash, text in hashed_texts}
    for chunk in chunks_df.orderBy("bin_offset", "size").collect():
        chunk_words = words_by_hash[chunk.cluster][
            chunk.start : chunk.start + chunk.size
        ]
        expected[chunk.bin_id].append(b" ".join(chunk_words).decode())
    assert dict(build_sequence_texts(odd_docs, chunks_df).collect()) == expected


def test_packs_by_token_count(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    chunks = pack_documents(odd_docs, 2048, token_count(path)).collect()
    encoded = Tokenizer.from_file(path).encode_batch(
        [row[1] or "" for row in edge_case_documents()]
    )
    assert_valid_bins(chunks, 2048)
    assert sum(chunk.size for chunk in chunks) == sum(map(len, encoded))
