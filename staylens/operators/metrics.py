"""Exact model evaluation metrics, computed from a binary label, prediction and probability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.cells import quoted
from staylens.operators.ordering import with_running_totals
from staylens.schema import LABEL
from staylens.sources.workspace import materialize

# Scale factor for comparing probabilities as integers, to nine decimal places.
RISK_STEPS = 10**9

# Maps each confusion matrix cell to its (label, prediction) pair.
OUTCOMES = {"tp": (1, 1), "fn": (1, 0), "fp": (0, 1), "tn": (0, 0)}

_STEPS_PER_RANGE = 10**6


def quantize_risk() -> Column:
    """Round the probability to nine decimals and scale it to an integer in [0, ``RISK_STEPS``]."""
    return F.expr(f"CAST(CAST(probability AS DECIMAL(10, 9)) * {RISK_STEPS} AS BIGINT)")


def outcome_counts(label_col: str = LABEL) -> list[Column]:
    """Return the ``tp``, ``fn``, ``fp`` and ``tn`` aggregates. Null labels are not counted."""
    return [
        F.expr(
            f"count_if({quoted(label_col)} = {actual} AND prediction = {predicted}) AS {name}"
        )
        for name, (actual, predicted) in OUTCOMES.items()
    ]


def accuracy_from_counts() -> Column:
    return F.expr("try_divide(tp + tn, tp + fn + fp + tn)")


def as_confusion_matrix(counts_df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Unpivot each row of :func:`outcome_counts` into four rows, one per (label, prediction)."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {name}"
        for name, (actual, predicted) in OUTCOMES.items()
    )
    return counts_df.select(
        *counts_df.drop(*OUTCOMES).columns,
        F.expr(f"stack(4, {stack_args}) AS ({quoted(label_col)}, prediction, n_rows)"),
        accuracy_from_counts().alias("accuracy"),
    )


def confusion_matrix(
    scored_df: DataFrame, label_col: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Return four rows per group, with ``n_rows`` (0 if empty) and the group's ``accuracy``."""
    return as_confusion_matrix(
        scored_df.groupBy(*by).agg(*outcome_counts(label_col)), label_col
    )


def compute_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute class counts, ``accuracy``, ``roc_area`` and ``average_precision`` per group.

    Rows are aggregated to label counts per probability. Running totals in descending order give
    the number of positives ranked above each negative, avoiding a pairwise join or binning.
    """
    quoted_label = quoted(label_col)
    counts_df = materialize(
        scored_df.groupBy(*by, quantize_risk().alias("step")).agg(
            F.expr(f"count_if({quoted_label} = 1) AS leavers"),
            F.expr(f"count_if({quoted_label} = 0) AS stayers"),
            F.expr(f"count_if({quoted_label} = prediction) AS correct"),
        )
    )
    cumulative_df = with_running_totals(
        counts_df,
        by,
        F.desc("step"),
        F.expr(f"-(step DIV {_STEPS_PER_RANGE})"),
        {"leavers_so_far": "leavers", "stayers_so_far": "stayers"},
    )
    totals_df = cumulative_df.groupBy(*by).agg(
        F.expr("sum(leavers) AS n_leavers"),
        F.expr("sum(stayers) AS n_stayers"),
        F.expr("sum(correct) AS n_correct"),
        F.expr("sum(stayers * (leavers_so_far - leavers / 2)) AS pairs_in_order"),
        F.expr(
            "sum(leavers * (leavers_so_far / (leavers_so_far + stayers_so_far))) AS precisions"
        ),
    )
    return totals_df.selectExpr(
        *by,
        "n_leavers",
        "n_stayers",
        "n_correct / (n_leavers + n_stayers) AS accuracy",
        "try_divide(pairs_in_order, 1D * n_leavers * n_stayers) AS roc_area",
        "try_divide(precisions, n_leavers) AS average_precision",
    )
