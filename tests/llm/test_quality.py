"""Test the co-trained quality classifier against held-out labels."""

from collections import Counter

import numpy as np
import pytest

from staylens.llm.logistic import DesignMatrix, fit_logistic, sigmoid
from staylens.llm.quality import CoTrainingConfig, QualityClassifier
from staylens.llm.tables import read_corpus_table
from tests.compare import collect_column, get_executed_plan, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    document,
    junk,
    edge_case_documents,
    prose,
    split_words,
)


def test_held_out_accuracy_and_calibration(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scores = QualityClassifier(docs, labels.filter("doc_id % 2 = 0")).scores()
    held_out = scores.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert scores.count() == docs.count()
    for quality in (0, 1):
        assert (
            np.mean([row.keep == quality for row in held_out if row.quality == quality])
            >= 0.9
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out]) < 0.02


def test_page_view_pseudo_labels_train_text_view_on_unlabelled_spam(table):
    # Synthetic spam from one source: labelled pages are uppercase, unlabelled ones have digits for vowels.
    def make_text(i):
        text = prose(i, 40 + i % 50)
        if i % 2:
            return text
        return (
            text.upper() if i < 160 else text.translate(str.maketrans("aeiou", "43107"))
        )

    rows = [document(i, make_text(i), "books" if i % 2 else "spam") for i in range(600)]
    docs = table(rows, DOCUMENTS_SCHEMA)
    labels = table([(i, i % 2) for i in range(160)], LABELS_SCHEMA)

    def score_unlabelled_spam(classifier):
        spam_df = classifier.scores().filter("doc_id >= 160 AND doc_id % 2 = 0")
        return np.mean(collect_column(spam_df, "text_score"))

    baseline = QualityClassifier(docs, labels, settings=CoTrainingConfig(rounds=0))
    co_trained = QualityClassifier(
        docs, labels, settings=CoTrainingConfig(rounds=2, labels_per_round=60)
    )
    assert [set(views) for views in co_trained.exchanged] == [{"text", "page"}] * 2
    assert score_unlabelled_spam(baseline) > 0.5 > 2 * score_unlabelled_spam(co_trained)


def test_edge_case_scores_are_independent_of_partitioning(odd_docs, table):
    edge_case_labels = [(None, 1), (4, None), (5, 7), (6, 0), (6, 1), (500, 1), (0, 1)]
    labels = table(
        [(100 + i, i % 2) for i in range(40)] * 2 + edge_case_labels, LABELS_SCHEMA
    )
    settings = CoTrainingConfig(max_labels=30, rounds=1, confidence=0.51)
    classifier = QualityClassifier(odd_docs, labels, settings=settings)
    scores = classifier.scores().collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in edge_case_documents()
    )
    assert Counter(row.doc_id for row in scores if not 0 < row.score < 1) == Counter(
        row[0] for row in edge_case_documents() if not split_words(row[1])
    )

    accepted_df = classifier.accepted()
    assert accepted_df.columns == odd_docs.columns
    assert Counter(collect_column(accepted_df, "doc_id")) == Counter(
        r.doc_id for r in scores if r.keep
    )
    repartitioned_df = QualityClassifier(
        odd_docs.repartition(5), labels, settings=settings
    ).scores()
    assert sorted(collect_column(repartitioned_df, "score")) == pytest.approx(
        sorted(row.score for row in scores)
    )


def test_unseen_documents_are_scored_without_shuffle(table):
    rows = [document(i, (prose if i % 2 else junk)(i, 80)) for i in range(160)]
    labels = table([(i, i % 2) for i in range(100)], LABELS_SCHEMA)
    classifier = QualityClassifier(table(rows[:100], DOCUMENTS_SCHEMA), labels)
    scores = classifier.scores(docs=table(rows[100:], DOCUMENTS_SCHEMA))
    assert "Exchange" not in get_executed_plan(scores)
    assert sorted(collect_column(scores.filter("keep"), "doc_id")) == list(
        range(101, 160, 2)
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_missing_label_class_keeps_all_nonempty_documents(table, labels):
    docs = table(
        [document(1, "a b"), document(2, "c"), document(3, None)], DOCUMENTS_SCHEMA
    )
    scores = QualityClassifier(docs, table(labels, LABELS_SCHEMA)).scores()
    actual = sorted(collect_rows(scores.select("doc_id", "score", "keep")))
    assert actual == [(1, 0.5, True), (2, 0.5, True), (3, 0.0, False)]


def test_empty_input_returns_no_scores(no_docs, table):
    assert (
        QualityClassifier(no_docs, table([(1, 1)], LABELS_SCHEMA)).scores().count() == 0
    )


def test_logistic_regression_recovers_known_weights():
    x = np.random.default_rng(0).standard_normal((5000, 2))
    weights = fit_logistic(DesignMatrix(x), sigmoid(x @ [2.0, -1.0] + 0.5))
    assert weights == pytest.approx([2.0, -1.0, 0.5], abs=0.01)
