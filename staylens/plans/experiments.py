"""Training experiments. Each trains several forests and evaluates them on held-out data.

Forests that use the same rows share one preprocessing pass; independent forests train concurrently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.literals import small_table
from staylens.operators.cleaning import parse_inputs
from staylens.operators.metrics import confusion_matrix, compute_ranking_metrics
from staylens.operators.model import Model
from staylens.operators.preparation import FEATURE_VALUES
from staylens.operators.records import (
    filter_labelled,
    latest_per_customer,
    deduplicate_records,
    union_tables,
)
from staylens.operators.splitting import Split, deal_folds, hold_out
from staylens.operators.training import (
    SHALLOW_SETTINGS,
    ForestSettings,
    TrainingSet,
    impurity_importance,
)
from staylens.plans.training import report_confusion
from staylens.schema import (
    CHURN_SPEC,
    FEATURES,
    INPUTS,
    LABEL,
    SATISFACTION,
    FeatureSpec,
)
from staylens.session import run_concurrently
from staylens.sources.tables import read_table, write_table
from staylens.sources.workspace import (
    materialize,
    new_scratch_path,
    resolve_output_folder,
)

# Features excluded from each ablation variant.
ABLATIONS = {
    "all": (),
    "no_ratios": ("age_tenure_ratio", "balance_salary_ratio"),
    "no_surname": ("surname",),
    "no_gender": ("gender",),
    "no_age": ("age", "age_tenure_ratio"),
}


def _split_customers(spark: SparkSession, data_dir: str) -> Split:
    return hold_out(
        filter_labelled(read_table(spark, data_dir, "churn_source")), "customer_id"
    )


def _compute_metrics(
    scored_dfs: Sequence[DataFrame], metadata: Sequence[tuple], schema: str
) -> DataFrame:
    """Return one row per scored test set with its metadata, accuracy and ROC AUC."""
    metrics = compute_ranking_metrics(
        union_tables(dict(enumerate(scored_dfs)), "trial"), ["trial"]
    )
    trial_rows = [(trial, *row) for trial, row in enumerate(metadata)]
    trials = small_table(metrics.sparkSession, trial_rows, f"trial int, {schema}")
    return trials.join(metrics.select("trial", "accuracy", "roc_area"), "trial").drop(
        "trial"
    )


def _score_held_out(split: Split, models: Sequence[Model]) -> list[DataFrame]:
    """Score the test set with each model. The models must share the same preprocessor."""
    prepared = models[0].preparation.with_feature_values(split.test)
    prepared = materialize(prepared.select(LABEL, FEATURE_VALUES))
    return [model.forest.score(prepared) for model in models]


def compare_feature_sets(
    split: Split, spec: FeatureSpec, variants: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Train and evaluate one forest per named feature set, using the same train/test split."""
    training_set = TrainingSet(split.train, "customer_id", spec=spec)
    train_tasks = [
        partial(training_set.grow, SHALLOW_SETTINGS, features)
        for features in variants.values()
    ]
    models = run_concurrently(split.rows.sparkSession, train_tasks)
    return _compute_metrics(
        _score_held_out(split, models),
        [
            (name, len(features), split.n_train, split.n_test)
            for name, features in variants.items()
        ],
        "variant string, n_features int, n_train bigint, n_test bigint",
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how excluding the ratio features or personal attributes affects model performance."""
    variants = {
        variant: [name for name in FEATURES if name not in excluded]
        for variant, excluded in ABLATIONS.items()
    }
    return compare_feature_sets(_split_customers(spark, data_dir), CHURN_SPEC, variants)


def satisfaction_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much target leakage from the satisfaction score inflates a forest's metrics.

    Only each customer's latest labelled record is used, so no customer is in both train and test.
    """
    feed = filter_labelled(read_table(spark, data_dir, "scoring_feed"))
    customers = materialize(latest_per_customer(feed, *INPUTS, SATISFACTION, LABEL))
    spec = replace(CHURN_SPEC, inputs=(*INPUTS, SATISFACTION))
    variants = {"without_score": FEATURES, "with_score": spec.features}
    split = hold_out(customers, "customer_id")
    return compare_feature_sets(split, spec, variants).drop("n_features")


def cross_validate_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_folds: int = 5
) -> DataFrame:
    """Return an out-of-fold prediction for each labelled customer.

    Imputation values, category codes and the forest are all fitted on the other folds.
    Each fold's confusion matrix and accuracy are logged and written to ``output_dir``.
    """
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "folds")
    parsed = parse_inputs(
        filter_labelled(read_table(spark, data_dir, "churn_source")), CHURN_SPEC
    )
    customers = write_table(parsed, new_scratch_path(spark, "parsed-customers"))

    def train_and_score_fold(split: Split) -> DataFrame:
        return (
            TrainingSet(split.train, "customer_id")
            .grow(SHALLOW_SETTINGS)
            .score(split.test)
        )

    fold_tasks = [
        partial(train_and_score_fold, split)
        for split in deal_folds(customers, "customer_id", n_folds)
    ]
    scored = union_tables(
        dict(enumerate(run_concurrently(spark, fold_tasks))), "fold_no"
    )
    columns = ["customer_id", LABEL, "fold_no", "probability", "prediction"]
    scored = materialize(scored.select(columns))
    matrices = confusion_matrix(scored, by=["fold_no"])
    report_confusion(matrices, output_dir)
    return scored


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_counts: Sequence[int] = (20, 100),
    depths: Sequence[int] = (4, 8, 12),
) -> DataFrame:
    """Grid-search tree count and depth, and save the most accurate forest (the smaller on ties)."""
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "best-model")
    split = _split_customers(spark, data_dir)
    training_set = TrainingSet(split.train, "customer_id")
    param_grid = list(product(tree_counts, depths))
    models = dict(
        zip(
            param_grid,
            training_set.grow_each([ForestSettings(*params) for params in param_grid]),
        )
    )
    results = _compute_metrics(
        _score_held_out(split, list(models.values())),
        [
            (*params, split.n_train, split.n_test, models[params].forest.n_leaves)
            for params in param_grid
        ],
        "n_trees int, max_depth int, n_train bigint, n_test bigint, n_leaves bigint",
    )
    results = materialize(results)
    best = results.orderBy(F.desc("accuracy"), "n_trees", "max_depth").first()
    models[best.n_trees, best.max_depth].save(output_dir)
    is_best = (F.col("n_trees") == best.n_trees) & (
        F.col("max_depth") == best.max_depth
    )
    return results.withColumn("is_best", is_best)


def eliminate_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fewest: int = 5,
    drop_at_once: int = 2,
) -> DataFrame:
    """Run recursive feature elimination by impurity-based importance, and save the final model.

    Importance is computed from the trees, so the test set does not influence feature selection.
    """
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "small-model")
    split = _split_customers(spark, data_dir)
    training_set = TrainingSet(split.train, "customer_id")
    feature_sets = [list(FEATURES)]
    models = [training_set.grow(SHALLOW_SETTINGS)]
    while len(feature_sets[-1]) - drop_at_once >= fewest:
        importance = impurity_importance(models[-1].forest)
        least_important = sorted(feature_sets[-1], key=importance.get)[:drop_at_once]
        feature_sets.append(
            [name for name in feature_sets[-1] if name not in least_important]
        )
        models.append(training_set.grow(SHALLOW_SETTINGS, feature_sets[-1]))
    models[-1].save(output_dir)
    return _compute_metrics(
        _score_held_out(split, models),
        [
            (round_no, len(names), names, split.n_test)
            for round_no, names in enumerate(feature_sets, 1)
        ],
        "round_no int, n_features int, features array<string>, n_test bigint",
    )


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: score each month with a model trained on all prior months."""
    feed = filter_labelled(read_table(spark, data_dir, "scoring_feed"))
    records = deduplicate_records(
        feed, *INPUTS, LABEL, F.trunc("batch_date", "month").alias("month")
    )
    parsed = parse_inputs(records, CHURN_SPEC)
    records = write_table(parsed, new_scratch_path(spark, "labelled-records"), "month")
    monthly_counts = sorted(
        records.groupBy("month").agg(F.count("*"), F.sum(LABEL)).collect()
    )
    cumulative_counts = accumulate(n_records for _, n_records, _ in monthly_counts)
    metadata = [
        (month, n_train, n_test, max(n_churned, n_test - n_churned) / n_test)
        for (month, n_test, n_churned), n_train in zip(
            monthly_counts[1:], cumulative_counts
        )
    ]
    schema = "month_start date, n_train bigint, n_test bigint, majority_share double"
    if not metadata:
        return small_table(spark, [], f"{schema}, accuracy double, roc_area double")

    def train_and_score_month(month: date) -> DataFrame:
        model = TrainingSet(records.filter(F.col("month") < month), "record_id").grow(
            SHALLOW_SETTINGS
        )
        return model.score(records.filter(F.col("month") == month))

    scored_dfs = run_concurrently(
        spark, [partial(train_and_score_month, month) for month, *_ in metadata]
    )
    return _compute_metrics(scored_dfs, metadata, schema)
