"""Test the corpus pipeline end to end."""

from collections import Counter

import corpus_pipeline
from staylens.llm.queries import SEQUENCE_WORDS
from staylens.llm.steps import materialize
from tests.compare import collect_column
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    document,
    replace_words,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_packing import assert_valid_bins


def test_each_stage_drops_exactly_the_expected_rows(spark, table, tmp_path):
    texts = {i: prose(i, 100 + i) for i in range(200)} | {200: prose("long", 20_000)}
    rejected = {i: junk(i, i - 200) for i in range(300, 360)} | {398: None, 399: ""}
    duplicates = {400 + i: texts[i] for i in range(10)}
    near_duplicates = {
        500 + i: replace_words(texts[i], {50}, "new") for i in range(20, 30)
    }
    all_texts = (
        texts | rejected | duplicates | near_duplicates | {None: prose("no id", 150)}
    )
    sources = ["a", None, "b", "b"]
    rows = [document(i, text, sources[(i or 0) % 4]) for i, text in all_texts.items()]
    labels = [(i, int(i in texts)) for i in texts | rejected if i % 7 < 4]
    table(labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    results = [with_conflicting_columns(table(rows + rows[50:55], DOCUMENTS_SCHEMA))]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path)), name))
    *doc_dfs, packed_df = results
    assert all(df.dtypes == doc_dfs[0].dtypes for df in doc_dfs)
    raw, filtered, exact_deduped, fuzzy_deduped, mixed = (
        Counter(collect_column(df, "doc_id")) for df in doc_dfs
    )
    assert filtered + Counter(list(rejected)) == raw
    assert exact_deduped + Counter([*range(10), *range(50, 55)]) == filtered
    assert fuzzy_deduped + Counter(list(near_duplicates)) == exact_deduped
    assert set(mixed) < set(fuzzy_deduped) and 1 < max(mixed.values()) <= 3

    chunks = packed_df.collect()
    assert_valid_bins(chunks, SEQUENCE_WORDS)
    assert Counter(chunk.doc_id for chunk in chunks if chunk.piece_no == 0) == mixed
    n_words = sum(
        len(split_words(text)) for text in collect_column(doc_dfs[-1], "text")
    )
    assert sum(chunk.size for chunk in chunks) == n_words


def test_empty_corpus_returns_no_sequences(spark, table, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    table([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
