"""Data drift reports that compare new data with the training data, to decide when to retrain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.cells import null_if_placeholder
from staylens.functions.literals import complex_literal
from staylens.operators.cleaning import cells, parse_inputs
from staylens.operators.lookups import lookup_join
from staylens.operators.model import load_models
from staylens.operators.preparation import read_category_codes
from staylens.operators.quantiles import BinEdges, exact_quantiles, with_bins
from staylens.operators.records import (
    filter_labelled,
    deduplicate_records,
    union_tables,
)
from staylens.plans.features import learn_dictionary
from staylens.schema import CATEGORIES, CHURN_SPEC, INPUTS, LABEL, LIVE, NUMERIC_INPUTS
from staylens.session import run_concurrently
from staylens.sources.tables import read_table

DRIFT_BINS = 10
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def unseen_categories(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Return feed categories the model has no code for, with their counts and first batch date."""
    feed = read_table(spark, data_dir, "scoring_feed")
    values = cells(feed, CATEGORIES, ["record_id", "customer_id", "batch_date"])
    values = values.filter(null_if_placeholder("cell").isNotNull()).withColumnRenamed(
        "cell", "category"
    )
    codes = read_category_codes(spark, data_dir, model_name).select(
        "feature", "category", "code"
    )
    unseen = lookup_join(values, codes, ["feature", "category"]).filter("code IS NULL")
    return (
        unseen.distinct()
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.min("batch_date").alias("first_batch"),
        )
    )


def dictionary_refit_changes(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Report which category codes a dictionary refit would add, remove, reassign or keep."""
    join_keys = ["feature", "category"]
    old_codes = read_category_codes(spark, data_dir, model_name).selectExpr(
        *join_keys, "code AS old_code"
    )
    new_codes = learn_dictionary(spark, data_dir).codes.selectExpr(
        *join_keys, "code AS new_code"
    )
    status = (
        F.when(F.isnull("old_code"), "added")
        .when(F.isnull("new_code"), "removed")
        .when(F.expr("old_code = new_code"), "same")
        .otherwise("moved")
    )
    return old_codes.join(new_codes, join_keys, "full").withColumn("status", status)


def _most_frequent_values(inputs: DataFrame) -> dict[str, list[str]]:
    """Return the ``DRIFT_BINS`` most frequent non-null values of each categorical feature."""
    counts = (
        cells(inputs, CATEGORIES)
        .filter("cell IS NOT NULL")
        .groupBy("feature", "cell")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("feature").orderBy(F.desc("count"), "cell")
    )
    top_rows = (
        counts.withColumn("rank", rank).filter(F.col("rank") <= DRIFT_BINS).collect()
    )
    return {
        name: [row.cell for row in top_rows if row.feature == name]
        for name in CATEGORIES
    }


def _binned(
    inputs: DataFrame, edges: BinEdges, top_values: Mapping[str, list[str]]
) -> DataFrame:
    """Replace each input value with its bin index, preserving nulls."""
    categorical_bins = {
        name: F.array_position(
            complex_literal(values, "array<string>"), F.col(name)
        ).cast("int")
        for name, values in top_values.items()
    }
    numeric_bins = {name: F.expr(f"bins[{i}]") for i, name in enumerate(NUMERIC_INPUTS)}
    assembled = inputs.withColumn("numbers", F.array(*NUMERIC_INPUTS))
    return with_bins(assembled, "numbers", edges).withColumns(
        categorical_bins | numeric_bins
    )


def _bin_shares(binned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count and an array of bin shares for each group and feature."""
    shares_sql = ", ".join(
        f"greatest(sum(if(cell <=> {bin_no}, count, 0)) / sum(count), {MIN_BIN_SHARE}D)"
        for bin_no in [*range(DRIFT_BINS + 1), "NULL"]
    )
    counts = cells(binned, INPUTS, by).groupBy(*by, "feature", "cell").count()
    return counts.groupBy(*by, "feature").agg(
        F.sum("count").alias("n_records"), F.expr(f"array({shares_sql}) AS shares")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) per feature and batch against the training data.

    Numeric features are binned at the training table's exact deciles. Categorical features use the
    ten most frequent training values, plus one bin for all others. Nulls get a separate bin.
    """
    training = parse_inputs(read_table(spark, data_dir, "churn_source"), CHURN_SPEC)
    feed = parse_inputs(read_table(spark, data_dir, "scoring_feed"), CHURN_SPEC)
    compute_deciles = partial(exact_quantiles, training, NUMERIC_INPUTS, DRIFT_BINS)
    bin_specs = run_concurrently(
        spark, [compute_deciles, partial(_most_frequent_values, training)]
    )
    expected = _bin_shares(_binned(training, *bin_specs), []).selectExpr(
        "feature", "shares AS expected"
    )
    observed = _bin_shares(
        deduplicate_records(_binned(feed, *bin_specs), "batch_date", *INPUTS),
        ["batch_date"],
    )
    psi_terms = F.zip_with(
        "shares",
        "expected",
        lambda actual, baseline: (actual - baseline) * F.log(actual / baseline),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda total, term: total + term)
    return observed.join(expected, "feature").select(
        "batch_date", "feature", "n_records", psi.alias("psi")
    )


def recount_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved tree node's churn rate on the training data and the labelled feed."""
    feed = filter_labelled(read_table(spark, data_dir, "scoring_feed"))
    records = deduplicate_records(parse_inputs(feed, CHURN_SPEC), LABEL, *INPUTS)
    join_keys = ["tree_no", "node_no"]
    node_stats_by_model = {}
    for name, model in load_models(spark, data_dir).items():
        visit_counts = model.forest.count_visits(
            model.preparation.with_feature_values(records), LABEL
        )
        train_rates = model.forest.nodes.selectExpr(
            *join_keys, "n1 / (n0 + n1) AS train_rate"
        )
        node_stats_by_model[name] = visit_counts.join(train_rates, join_keys)
    return union_tables(node_stats_by_model, "model_name").selectExpr(
        "model_name",
        "tree_no",
        "node_no",
        "n0 AS new_n0",
        "n1 AS new_n1",
        "train_rate",
        "try_divide(n1, n0 + n1) AS new_rate",
    )
