"""Evaluation reports for the saved models on labelled data.

Feed rows are scored before any shuffle. Deduplication runs afterwards, once each row is projected
to its id, label and score, which makes the single shuffle several times smaller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.cells import label, null_if_placeholder
from staylens.operators.cleaning import cells
from staylens.operators.grids import fill_missing_combinations
from staylens.operators.metrics import (
    OUTCOMES,
    RISK_STEPS,
    accuracy_from_counts,
    as_confusion_matrix,
    outcome_counts,
    compute_ranking_metrics,
    quantize_risk,
)
from staylens.operators.model import Model, load_models, with_model_scores
from staylens.operators.ordering import number_rows
from staylens.operators.records import filter_labelled, deduplicate_records
from staylens.schema import CANDIDATE, LABEL, LIVE
from staylens.sources.tables import read_table
from staylens.sources.workspace import materialize


def score_labelled_records(feed: DataFrame, model: Model, *columns: str) -> DataFrame:
    """Return label, prediction, probability and ``columns`` for deduplicated labelled records."""
    return deduplicate_records(
        model.score(filter_labelled(feed)), LABEL, "prediction", "probability", *columns
    )


def score_labelled_records_by_model(
    feed: DataFrame, models: Mapping[str, Model], *columns: str
) -> DataFrame:
    """Like :func:`score_labelled_records`, with one row per record and ``model_name``."""
    scored = deduplicate_records(
        with_model_scores(filter_labelled(feed), models), LABEL, "scores", *columns
    )
    return scored.select(LABEL, *columns, F.inline("scores"))


def confusion_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix and accuracy on the labelled customers."""
    models = load_models(spark, data_dir)
    scored = with_model_scores(
        filter_labelled(read_table(spark, data_dir, "churn_source")), models
    )
    counts = (
        scored.select(LABEL, F.inline("scores"))
        .groupBy("model_name")
        .agg(*outcome_counts())
    )
    return as_confusion_matrix(
        fill_missing_combinations(counts, OUTCOMES, model_name=list(models))
    )


def segment_error_rates(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Compute error rates by geography and by gender to find where the model underperforms."""
    segment_columns = ["geography", "gender"]
    feed = read_table(spark, data_dir, "scoring_feed")
    scored = score_labelled_records(
        feed, Model.load(spark, data_dir, model_name), *segment_columns
    )
    counts = (
        cells(scored, segment_columns, [LABEL, "prediction"])
        .groupBy("feature", null_if_placeholder("cell").alias("category"))
        .agg(F.count("*").alias("n_records"), *outcome_counts())
    )
    return counts.withColumn("accuracy", accuracy_from_counts()).selectExpr(
        "feature",
        "category",
        "n_records",
        "accuracy",
        "(tp + fp) / n_records AS flagged_share",
        "try_divide(fp, fp + tn) AS false_positive_rate",
        "try_divide(fn, fn + tp) AS false_negative_rate",
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Compute the confusion matrix at each threshold from 1% to 99%, for threshold selection.

    Records are pre-aggregated into 1% buckets, so the thresholds are applied to at most 101 rows.
    """
    feed = read_table(spark, data_dir, "scoring_feed")
    scored = score_labelled_records(feed, Model.load(spark, data_dir, model_name))
    bucket_counts = scored.groupBy(
        F.ceil(quantize_risk() / (RISK_STEPS // 100)).alias("up_to_pct")
    ).agg(
        F.expr(f"count_if({LABEL} = 1) AS leavers"),
        F.expr(f"count_if({LABEL} = 0) AS stayers"),
    )
    counts = (
        bucket_counts.withColumn("threshold_pct", F.expr("explode(sequence(1, 99))"))
        .withColumn("flagged", F.expr("up_to_pct > threshold_pct"))
        .groupBy("threshold_pct")
        .agg(
            F.expr("sum(if(flagged, leavers, 0)) AS tp"),
            F.expr("sum(if(flagged, stayers, 0)) AS fp"),
            F.expr("sum(if(flagged, 0, leavers)) AS fn"),
            F.expr("sum(if(flagged, 0, stayers)) AS tn"),
        )
    )
    return fill_missing_combinations(
        counts, OUTCOMES, threshold_pct=range(1, 100)
    ).selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision_rate",
        "try_divide(tp, tp + fn) AS recall_rate",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for each saved model."""
    models = load_models(spark, data_dir)
    scored = score_labelled_records_by_model(
        read_table(spark, data_dir, "scoring_feed"), models
    )
    metrics = compute_ranking_metrics(scored, ["model_name"]).drop("accuracy")
    return fill_missing_combinations(
        metrics, ["n_leavers", "n_stayers"], model_name=list(models)
    )


def lift_deciles(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Compute lift and cumulative gain per decile of labelled customers, by descending risk."""
    customers = filter_labelled(read_table(spark, data_dir, "churn_source"))
    scored = Model.load(spark, data_dir, model_name).score(customers)
    risk_scores = materialize(
        scored.select("customer_id", LABEL, quantize_risk().alias("step"))
    )
    ranked, n_rows = number_rows(risk_scores, [F.desc("step"), "customer_id"])
    deciles = ranked.groupBy(
        F.expr(f"CAST(10 * row_no DIV {max(n_rows, 1)} + 1 AS INT) AS decile")
    ).agg(F.count("*").alias("n_customers"), F.sum(LABEL).alias("n_leavers"))

    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    churned_sum = F.sum("n_leavers")
    totals = {
        "reached": churned_sum.over(cumulative_window),
        "total": churned_sum.over(full_window),
    }
    return deciles.withColumns(totals).selectExpr(
        *deciles.columns,
        "n_leavers / n_customers AS churn_rate",
        f"try_divide(n_leavers / n_customers * {n_rows}, total) AS lift",
        "try_divide(reached, total) AS captured_share",
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn for each model in ten equal-width probability bins."""
    feed = read_table(spark, data_dir, "scoring_feed")
    scored = score_labelled_records_by_model(feed, load_models(spark, data_dir))
    bin_no = F.least(F.floor(quantize_risk() / (RISK_STEPS // 10)), F.lit(9)).cast(
        "int"
    )
    return scored.groupBy("model_name", bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_records"),
        F.avg(LABEL).alias("churn_rate"),
        F.avg("probability").alias("mean_probability"),
        F.expr(f"avg(power(probability - {LABEL}, 2)) AS brier_score"),
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate live and candidate predictions, with label counts for each combination."""
    models = load_models(spark, data_dir, [LIVE, CANDIDATE])
    scored = with_model_scores(read_table(spark, data_dir, "scoring_feed"), models)
    records = deduplicate_records(
        scored,
        label(LABEL).alias(LABEL),
        F.expr("scores[0].prediction AS live_prediction"),
        F.expr("scores[1].prediction AS candidate_prediction"),
        F.expr("abs(scores[0].probability - scores[1].probability) AS gap"),
    )
    crosstab = records.groupBy("live_prediction", "candidate_prediction").agg(
        F.count("*").alias("n_records"),
        F.expr(f"count_if({LABEL} = 0) AS n_stayers"),
        F.expr(f"count_if({LABEL} = 1) AS n_leavers"),
        F.avg("gap").alias("mean_abs_gap"),
    )
    count_columns = ["n_records", "n_stayers", "n_leavers"]
    return fill_missing_combinations(
        crosstab, count_columns, live_prediction=[0, 1], candidate_prediction=[0, 1]
    )
