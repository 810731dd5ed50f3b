"""Explainability reports for the saved models.

A feature's *contribution* to a row is its SHAP value for the predicted probability. A row's
*reasons* are its features ranked by descending absolute contribution.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.cells import null_if_placeholder
from staylens.functions.literals import complex_literal
from staylens.functions.reasons import (
    validate_reason_count,
    feature_names_array,
    with_reason_order,
)
from staylens.operators.model import N_REASONS, Model
from staylens.operators.preparation import FEATURE_VALUES
from staylens.operators.records import filter_labelled, deduplicate_records
from staylens.operators.splitting import sample_exactly, with_shuffled
from staylens.schema import CANDIDATE, LABEL, LIVE
from staylens.sources.tables import read_table

# Features with low enough cardinality to report contributions per distinct value.
DISCRETE_FEATURES = (
    "credit_score",
    "age",
    "tenure",
    "num_of_products",
    "is_active_member",
)


def _per_feature_array(template: str, features: Sequence[str]) -> Column:
    """Build an array of one SQL expression per feature, replacing ``{i}`` with its index."""
    return F.expr(
        f"array({', '.join(template.format(i=i) for i in range(len(features)))})"
    )


def _mean_abs_contributions(features: Sequence[str]) -> Column:
    """Return an aggregate expression for each feature's mean absolute contribution."""
    return _per_feature_array(
        "coalesce(avg(abs(get(contributions, {i}))), 0)", features
    )


def _explode_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each row by feature, with the name in ``feature`` and the index in ``i``."""
    return df.select(
        "*", F.posexplode(feature_names_array(features)).alias("i", "feature")
    )


def explode_contributions(rows: DataFrame, model: Model, key: str) -> DataFrame:
    """Return one row per input row and feature, with its preprocessed value and contribution."""
    explained = model.explain(rows).select(
        key,
        feature_names_array(model.features).alias("feature"),
        F.col(FEATURE_VALUES).alias("feature_value"),
        F.col("contributions").alias("contribution"),
    )
    return explained.select(
        key, F.inline(F.arrays_zip("feature", "feature_value", "contribution"))
    )


def explode_reasons(
    explained: DataFrame, features: Sequence[str], key: str, k: int
) -> DataFrame:
    """Explode each explained row into its top ``k`` reasons, ranked from 1."""
    validate_reason_count(k, features)
    ordered = with_reason_order(explained, "contributions", len(features), k, "reasons")
    reasons = F.posexplode_outer("reasons").alias("place", "i")
    return ordered.select(key, "contributions", reasons).select(
        key,
        F.expr("place + 1 AS reason_rank"),
        F.get(feature_names_array(features), "i").alias("feature"),
        F.get("contributions", "i").alias("contribution"),
    )


def top_k_reasons(
    spark: SparkSession, data_dir: str, model_name: str = LIVE, k: int = N_REASONS
) -> DataFrame:
    """Return each customer's top ``k`` reasons, one per row."""
    model = Model.load(spark, data_dir, model_name)
    explained = model.explain(read_table(spark, data_dir, "churn_source"))
    return explode_reasons(explained, model.features, "customer_id", k)


def shap_values(
    spark: SparkSession, data_dir: str, model_name: str = CANDIDATE
) -> DataFrame:
    """Compute SHAP values per customer and feature. With the base value they sum to the score."""
    model = Model.load(spark, data_dir, model_name)
    contributions = explode_contributions(
        read_table(spark, data_dir, "churn_source"), model, "customer_id"
    )
    return contributions.withColumn("base_value", F.lit(model.forest.base_value))


def approx_shap_values(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CANDIDATE,
    min_share: float = 0.01,
) -> DataFrame:
    """Return each record's exact probability and approximate SHAP values (cheaper on deep trees).

    Splits reached by less than ``min_share`` of the training rows are approximated. Higher values
    run faster. Trees with hundreds of leaves need a lower value to keep the error within 10%.
    """
    model = Model.load(spark, data_dir, model_name)
    records = deduplicate_records(
        read_table(spark, data_dir, "scoring_feed"), *model.inputs
    )
    explained = model.forest.explain(
        model.preparation.with_feature_values(records), min_share
    )
    base_value = F.lit(model.forest.base_value).alias("base_value")
    return explained.select("record_id", "probability", base_value, "contributions")


def feature_interactions(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Summarize the SHAP interaction values of each feature pair across all customers.

    A strong interaction suggests a derived feature. Pairs that never share a tree path get zeros.
    """
    model = Model.load(spark, data_dir, model_name)
    prepared = model.preparation.with_feature_values(
        read_table(spark, data_dir, "churn_source")
    )
    pair_names = complex_literal(
        list(combinations(model.features, 2)), "array<array<string>>"
    )
    pairs = spark.range(1).select(F.posexplode(pair_names).alias("pair_no", "names"))
    interaction_stats = (
        model.forest.with_interactions(prepared)
        .select(F.posexplode_outer("interactions").alias("pair_no", "interaction"))
        .groupBy("pair_no")
        .agg(
            F.expr("avg(interaction) AS mean_interaction"),
            F.expr("avg(abs(interaction)) AS mean_abs_interaction"),
            F.expr("max(abs(interaction)) AS max_abs_interaction"),
        )
    )
    all_pairs = pairs.join(interaction_stats, "pair_no", "left").fillna(0.0)
    return all_pairs.selectExpr(
        "names[0] feature_a", "names[1] feature_b", *interaction_stats.columns[1:]
    )


def contribution_by_value(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Summarize each discrete feature's contribution by feature value, across all customers."""
    model = Model.load(spark, data_dir, model_name)
    contributions = explode_contributions(
        read_table(spark, data_dir, "churn_source"), model, "customer_id"
    )
    return (
        contributions.filter(F.col("feature").isin(*DISCRETE_FEATURES))
        .groupBy("feature", "feature_value")
        .agg(
            F.count("*").alias("n_customers"),
            F.avg("contribution").alias("mean_contribution"),
            F.min("contribution").alias("min_contribution"),
            F.max("contribution").alias("max_contribution"),
        )
    )


def global_feature_importance(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Rank features by mean absolute contribution and count how often each is a top reason."""
    model = Model.load(spark, data_dir, model_name)
    features = model.features
    records = deduplicate_records(
        read_table(spark, data_dir, "scoring_feed"), *model.inputs
    )
    n_features = len(features)
    explained = model.explain(records)
    ordered = with_reason_order(
        explained, "contributions", n_features, N_REASONS, "reasons"
    )
    summary = ordered.agg(
        _mean_abs_contributions(features).alias("means"),
        _per_feature_array("count_if(array_contains(reasons, {i}))", features).alias(
            "counts"
        ),
    )
    ranked = with_reason_order(summary, "means", n_features, n_features, "ranking")
    return _explode_features(ranked, features).selectExpr(
        "feature",
        "means[i] AS mean_abs_contribution",
        "counts[i] AS n_top_five",
        "CAST(array_position(ranking, i) AS INT) AS importance_rank",
    )


def sampled_feature_importance(
    spark: SparkSession,
    data_dir: str,
    model_name: str = CANDIDATE,
    sample_size: int = 2000,
) -> DataFrame:
    """Estimate mean absolute contributions from a random sample when a full run is too costly."""
    model = Model.load(spark, data_dir, model_name)
    sample = sample_exactly(
        read_table(spark, data_dir, "scoring_feed"), "record_id", sample_size
    )
    summary = model.explain(deduplicate_records(sample, *model.inputs)).agg(
        F.count("*").alias("n_sampled"),
        _mean_abs_contributions(model.features).alias("means"),
    )
    return _explode_features(summary, model.features).selectExpr(
        "feature", "n_sampled", "means[i] AS mean_abs_contribution"
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Compute accuracy on the labelled customers before and after permuting each feature.

    One permutation is reused for all features: each row is scored once unchanged, and once per
    feature with that feature's value taken from the row it is paired with in the permutation.
    """
    model = Model.load(spark, data_dir, model_name)
    customers = filter_labelled(read_table(spark, data_dir, "churn_source"))
    prepared = model.preparation.with_feature_values(customers)
    prepared = prepared.select("customer_id", LABEL, FEATURE_VALUES)
    paired = with_shuffled(
        prepared, "customer_id", FEATURE_VALUES, "dealt", customers.count()
    )
    permuted_values = _per_feature_array(
        "if(swapped = {i}, dealt, feature_values)[{i}]", model.features
    )
    trials = paired.withColumn(
        "swapped", F.explode(F.sequence(F.lit(-1), F.lit(len(model.features) - 1)))
    ).select(LABEL, "swapped", permuted_values.alias(FEATURE_VALUES))

    accuracy_template = (
        f"avg(if(swapped = {{i}}, CAST(prediction = {LABEL} AS INT), NULL))"
    )
    summary = model.forest.score(trials).agg(
        F.expr(accuracy_template.format(i=-1)).alias("accuracy"),
        _per_feature_array(accuracy_template, model.features).alias("shuffled"),
    )
    return _explode_features(summary, model.features).selectExpr(
        "feature", "accuracy", "shuffled[i] AS shuffled_accuracy"
    )


def reasons_by_geography(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Aggregate the top reasons by geography and rank for records predicted to churn.

    Contributions are computed only for those records.
    """
    model = Model.load(spark, data_dir, model_name)
    prepared = model.preparation.with_feature_values(
        read_table(spark, data_dir, "scoring_feed")
    )
    flagged = model.forest.score(prepared).filter("prediction = 1")
    flagged = deduplicate_records(
        flagged, null_if_placeholder("geography").alias("geography"), FEATURE_VALUES
    )
    counts = (
        explode_reasons(
            model.forest.explain(flagged), model.features, "geography", N_REASONS
        )
        .groupBy("geography", "reason_rank", "feature")
        .agg(
            F.count("*").alias("n_records"),
            F.avg("contribution").alias("mean_contribution"),
        )
    )
    n_flagged = F.sum("n_records").over(Window.partitionBy("geography", "reason_rank"))
    return counts.withColumn("record_share", F.col("n_records") / n_flagged).select(
        "geography",
        "reason_rank",
        "feature",
        "n_records",
        "record_share",
        "mean_contribution",
    )
