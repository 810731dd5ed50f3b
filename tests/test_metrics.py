"""Tests for confusion matrices and ranking metrics."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pytest import approx

from staylens.operators.metrics import confusion_matrix, compute_ranking_metrics
from tests.brute_force import roc_area
from tests.compare import collect_rows

SCHEMA = "model string, exited int, prediction int, probability double"


def test_confusion_matrix_fills_empty_cells_with_zero(table):
    rows = [("m", 0, 0, 0.1), ("m", 0, 0, 0.1), ("m", 1, 0, 0.2), ("m", None, 1, 0.9)]
    scored = table(rows, SCHEMA)
    cells = [(0, 0, 2), (0, 1, 0), (1, 0, 1), (1, 1, 0)]
    assert sorted(collect_rows(confusion_matrix(scored))) == [
        (*cell, 2 / 3) for cell in cells
    ]


def test_accuracy_is_null_for_empty_input(table):
    assert [row[2:] for row in collect_rows(confusion_matrix(table([], SCHEMA)))] == [
        (0, None)
    ] * 4


def test_roc_auc_gives_ties_half_credit_and_matches_mllib(table, many_tasks):
    rng = random.Random(6)
    probabilities = [
        rng.choice([0.0, 0.25, 1.0, round(rng.random(), 4)]) for _ in range(3000)
    ]
    labels = [int(rng.random() < 0.1 + p / 2) for p in probabilities]
    scored = table(
        [("m", y, int(p > 0.5), p) for y, p in zip(labels, probabilities)], SCHEMA
    )
    auc = compute_ranking_metrics(scored, ["model"]).first().roc_area
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="exited", numBins=0
    )
    assert auc == approx(roc_area(labels, probabilities))
    assert auc == approx(evaluator.evaluate(scored))


def test_roc_auc_is_null_for_single_class(table):
    scored = table([("leavers", 1, 1, 0.7), ("stayers", 0, 1, 0.7)], SCHEMA)
    assert sorted(collect_rows(compute_ranking_metrics(scored, ["model"]))) == [
        ("leavers", 1, 0, 1.0, None, 1.0),
        ("stayers", 0, 1, 0.0, None, None),
    ]
