"""Reports for the retention team: call lists, balance at risk and prediction changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.reasons import feature_names_array, with_reason_order
from staylens.operators.cleaning import parse_inputs
from staylens.operators.forest import Forest
from staylens.operators.lookups import lookup_join
from staylens.operators.metrics import quantize_risk
from staylens.operators.model import Model
from staylens.operators.ordering import KeyRanges, with_previous_row
from staylens.operators.preparation import FEATURE_VALUES
from staylens.operators.records import (
    latest_per_customer,
    deduplicate_records,
    recency_key,
    utc_day,
)
from staylens.schema import LABEL, LIVE
from staylens.sources.tables import read_table
from staylens.sources.workspace import materialize


def retention_call_list(
    spark: SparkSession, data_dir: str, model_name: str = LIVE, per_geography: int = 100
) -> DataFrame:
    """Return each geography's highest-risk customers by latest record, with three reasons each.

    Spark applies the top-N limit within each task before shuffling by geography, and explanations
    are computed only for the selected customers.
    """
    model = Model.load(spark, data_dir, model_name)
    feed = read_table(spark, data_dir, "scoring_feed")
    latest = latest_per_customer(feed, "record_id", *model.inputs)
    scored = model.forest.score(model.preparation.with_feature_values(latest))
    risk_window = Window.partitionBy("geography").orderBy(
        quantize_risk().desc(), "customer_id"
    )
    top_customers = (
        model.preparation.fill(scored.filter("prediction = 1"))
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .filter(F.col("risk_rank") <= per_geography)
    )
    return model.forest.score(top_customers, n_reasons=3).select(
        "geography",
        "risk_rank",
        "customer_id",
        "record_id",
        "probability",
        "top_1_feat",
        "top_2_feat",
        "top_3_feat",
    )


def segment_risk_summary(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Aggregate expected churn and balance at risk by geography and gender. Null marks a total."""
    model = Model.load(spark, data_dir, model_name)
    latest = latest_per_customer(
        read_table(spark, data_dir, "scoring_feed"), *model.inputs
    )
    segments = materialize(
        model.preparation.fill(model.score(latest))
        .groupBy("geography", "gender")
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("prediction").alias("n_flagged"),
            F.sum("probability").alias("expected_leavers"),
            F.expr("sum(probability * balance) AS balance_at_risk"),
        )
    )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in segments.columns[2:]]
    subtotals = segments.groupingSets(
        [["geography"], ["gender"]], "geography", "gender"
    ).agg(*sums)
    return segments.union(subtotals).unionByName(
        segments.agg(*sums), allowMissingColumns=True
    )


def _with_largest_change(df: DataFrame, forest: Forest) -> DataFrame:
    """Find the feature contribution that changed most between each row and its ``previous`` row.

    The feature name and the change are added as the struct column ``largest``.
    """
    explained = forest.explain_changes(df, F.col(f"previous.{FEATURE_VALUES}"))
    n_features = len(forest.features)
    top_index = F.col("by_size")[0]
    largest = F.struct(
        F.get(feature_names_array(forest.features), top_index).alias("feature"),
        F.get("changes", top_index).alias("change"),
    )
    return with_reason_order(explained, "changes", n_features, 1, "by_size").withColumn(
        "largest", largest
    )


def prediction_flips(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Return the records whose prediction differs from the customer's previous snapshot.

    Each includes the feature whose contribution changed most; no other records are explained.
    Histories are evenly range-partitioned to avoid skew, so a very long one spans many tasks.
    """
    model = Model.load(spark, data_dir, model_name)
    snapshots = (
        read_table(spark, data_dir, "scoring_feed")
        .filter("customer_id IS NOT NULL AND as_of IS NOT NULL")
        .withColumn("moment", F.unix_micros("as_of"))
    )
    key_ranges = KeyRanges(snapshots, ["customer_id", "moment", "record_id"])
    records = deduplicate_records(snapshots, "customer_id", "moment", *model.inputs)
    scored = model.forest.score(model.preparation.with_feature_values(records))
    lag_columns = [
        "customer_id",
        "record_id",
        "prediction",
        "probability",
        FEATURE_VALUES,
    ]
    flips = with_previous_row(
        scored.select("moment", *lag_columns), key_ranges, lag_columns
    ).filter("previous.customer_id = customer_id AND previous.prediction != prediction")
    return _with_largest_change(flips, model.forest).selectExpr(
        "record_id",
        "customer_id",
        "previous.record_id AS previous_record_id",
        "prediction",
        "probability",
        "previous.probability AS previous_probability",
        "largest.feature AS driver_feature",
        "largest.change AS driver_change",
    )


def what_if_activation(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Compare each inactive customer's churn probability with what it would be if active."""
    model = Model.load(spark, data_dir, model_name)
    customers = parse_inputs(
        read_table(spark, data_dir, "churn_source"), model.preparation.spec
    )
    inactive = customers.filter("is_active_member = 0")
    baseline = model.score(inactive).withColumn(
        "as_is", F.struct("prediction", "probability")
    )
    return model.score(baseline.withColumn("is_active_member", F.lit(1))).selectExpr(
        "customer_id",
        "as_is.probability AS probability",
        "probability AS probability_if_active",
        "as_is.prediction = 1 AND prediction = 0 AS no_longer_flagged",
    )


def warning_lead_time(
    spark: SparkSession, data_dir: str, model_name: str = LIVE
) -> DataFrame:
    """Backtest the model's warning count and lead time in days for each churned customer.

    ``left_at`` is the time of the customer's first churned record. Only earlier records are scored.
    """
    model = Model.load(spark, data_dir, model_name)
    snapshots = read_table(spark, data_dir, "scoring_feed").dropna(
        subset=["customer_id", "as_of"]
    )
    churned = snapshots.filter(F.col(LABEL) == "1").groupBy("customer_id")
    churned = materialize(churned.agg(F.min("as_of").alias("left_at")))
    pre_churn = model.score(
        lookup_join(snapshots, churned, ["customer_id"]).filter("as_of < left_at")
    )
    warning_stats = (
        deduplicate_records(
            pre_churn, "customer_id", "as_of", "prediction", "probability"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_earlier"),
            F.sum("prediction").alias("n_warnings"),
            F.expr("min(if(prediction = 1, as_of, NULL)) AS warned_at"),
            F.max_by("probability", recency_key()).alias("last_probability"),
        )
    )
    return churned.join(warning_stats, "customer_id", "left").select(
        "customer_id",
        "left_at",
        F.zeroifnull("n_earlier").alias("n_earlier"),
        F.zeroifnull("n_warnings").alias("n_warnings"),
        F.date_diff(utc_day("left_at"), utc_day("warned_at")).alias("lead_days"),
        "last_probability",
    )
