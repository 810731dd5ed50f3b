"""Data quality and profiling reports, to review before training on or scoring the data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.cells import (
    is_invalid_label,
    is_placeholder,
    is_unreadable,
    number,
    null_if_placeholder,
)
from staylens.functions.literals import small_table
from staylens.operators.cleaning import cells
from staylens.operators.grids import fill_missing_combinations
from staylens.operators.quantiles import exact_quantiles
from staylens.operators.records import (
    filter_labelled,
    deduplicate_records,
    union_tables,
)
from staylens.schema import CATEGORIES, INPUTS, LABEL, NUMERIC_INPUTS
from staylens.sources.tables import read_table, write_table
from staylens.sources.workspace import materialize, resolve_output_folder

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A sketch of 2^14 hashes estimates a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14
_TASKS_PER_SHARD = 1000

_NULL, _PLACEHOLDER, _UNREADABLE = range(3)


def _with_shard_id(df: DataFrame) -> DataFrame:
    """Group partitions into shards, so sketches merge in two stages instead of in a single task."""
    return df.withColumn(
        "shard", F.expr(f"spark_partition_id() DIV {_TASKS_PER_SHARD}")
    )


def _unpivot_as_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    string_df = df.withColumn("customer_id", F.col("customer_id").cast("string"))
    return cells(string_df, columns, keep).withColumnRenamed("feature", "column_name")


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate value counts for the ID, categorical and label columns of both tables."""
    tables = ["churn_source", "scoring_feed"]
    columns = ["customer_id", *CATEGORIES, LABEL]
    long_dfs = {
        name: _unpivot_as_text(read_table(spark, data_dir, name), columns)
        for name in tables
    }
    counts = (
        union_tables(long_dfs, "table_name")
        .groupBy("table_name", "column_name", "cell")
        .count()
    )
    audit = counts.groupBy("table_name", "column_name").agg(
        F.expr("sum(count) FILTER (WHERE cell IS NULL) AS n_null"),
        F.expr("count(cell) AS n_distinct"),
        F.expr("count(cell) FILTER (WHERE count > 1) AS n_repeated"),
        F.expr("max(count) FILTER (WHERE cell IS NOT NULL) AS top_count"),
    )
    return fill_missing_combinations(
        audit, audit.columns[2:], table_name=tables, column_name=columns
    )


def churn_rate_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, churn rate and lift per category, and overall as feature ``all``."""
    customers = filter_labelled(read_table(spark, data_dir, "churn_source"))
    churn_aggs = [
        F.expr(f"count_if({LABEL} = 0) AS n_stayers"),
        F.expr(f"count_if({LABEL} = 1) AS n_leavers"),
        F.avg(LABEL).alias("churn_rate"),
    ]
    overall = materialize(customers.agg(*churn_aggs))
    by_value = (
        cells(customers, CATEGORIES, [LABEL])
        .groupBy("feature", null_if_placeholder("cell").alias("category"))
        .agg(*churn_aggs)
    )
    lift = F.try_divide("churn_rate", overall.select("churn_rate").scalar())
    return by_value.union(overall.selectExpr("'all'", "NULL", "*")).withColumn(
        "lift", lift
    )


def _missing_reason_code(name: str) -> Column:
    """Return an integer code for why a value needs imputation, or null if it does not."""
    reason = F.when(F.isnull(name), _NULL).when(is_placeholder(name), _PLACEHOLDER)
    return (
        reason.when(is_unreadable(name), _UNREADABLE)
        if name in NUMERIC_INPUTS
        else reason
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that need imputation per batch and input column, broken down by reason."""
    feed = read_table(spark, data_dir, "scoring_feed")
    reason_codes = deduplicate_records(
        feed, "batch_date", *(_missing_reason_code(name).alias(name) for name in INPUTS)
    )
    return (
        cells(reason_codes, INPUTS, ["batch_date"])
        .groupBy("batch_date", "feature")
        .agg(
            F.count("*").alias("n_records"),
            F.expr(f"count_if(cell = {_NULL}) AS n_null"),
            F.expr(f"count_if(cell = {_PLACEHOLDER}) AS n_placeholder"),
            F.expr(f"count_if(cell = {_UNREADABLE}) AS n_unreadable"),
        )
        .withColumn(
            "filled_share",
            F.expr("(n_null + n_placeholder + n_unreadable) / n_records"),
        )
    )


def _validation_rules() -> list[tuple[str, str, Column]]:
    """Return the validation rules as (column name, error type, failure condition) tuples."""
    return [
        ("customer_id", "no_id", F.isnull("customer_id")),
        *((name, "unreadable", is_unreadable(name)) for name in NUMERIC_INPUTS),
        (LABEL, "bad_label", is_invalid_label(LABEL)),
    ]


def list_validation_errors(records: DataFrame) -> DataFrame:
    """Return one row per record and invalid column, with the error type and raw value."""
    error_exprs = [
        F.when(condition, F.expr(f"array('{name}', '{error_type}', string({name}))"))
        for name, error_type, condition in _validation_rules()
    ]
    return (
        records.withColumn("fault", F.explode(F.array(*error_exprs)))
        .filter("fault IS NOT NULL")
        .selectExpr(
            "record_id",
            "fault[0] AS column_name",
            "batch_date",
            "fault[1] AS problem",
            "fault[2] AS raw_value",
        )
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split records into a valid table and a quarantine table, and return the validation errors.

    A record is invalid if it has a null customer ID, an unparseable number, or a label other than 0
    or 1. The tables are the partitions ``quarantined=false`` and ``quarantined=true``.
    """
    output_dir = resolve_output_folder(spark, data_dir, output_dir, "checked-records")
    is_invalid = reduce(or_, (condition for *_, condition in _validation_rules()))
    feed = read_table(spark, data_dir, "scoring_feed")
    records = feed.distinct().withColumn("quarantined", is_invalid)
    stored = write_table(records, output_dir, "quarantined")
    return list_validation_errors(stored.filter("quarantined"))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers and category values in each batch.

    Each batch is sketched once, and the sketches are merged into feed totals, which have a null
    ``batch_date``. Theta sketches keep the smallest hashes seen, so duplicates and row order do not
    affect the estimates.
    """
    columns = ["customer_id", *CATEGORIES]
    values = _unpivot_as_text(
        read_table(spark, data_dir, "scoring_feed"), columns, ["batch_date"]
    )
    by_shard = _with_shard_id(values).groupBy("batch_date", "column_name", "shard")
    shard_sketches = by_shard.agg(
        F.count(null_if_placeholder("cell")).alias("n_present"),
        F.theta_sketch_agg(null_if_placeholder("cell"), _SKETCH_BITS).alias("sketch"),
    )
    merge_aggs = [
        F.sum("n_present").alias("n_present"),
        F.theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"),
    ]
    batch_sketches = materialize(
        shard_sketches.groupBy("batch_date", "column_name").agg(*merge_aggs)
    )
    merged = batch_sketches.groupBy("column_name").agg(*merge_aggs)
    feed_sketches = fill_missing_combinations(
        merged, ["n_present"], column_name=columns
    )
    estimate = F.zeroifnull(F.theta_sketch_estimate("sketch"))
    all_sketches = batch_sketches.unionByName(feed_sketches, allowMissingColumns=True)
    return all_sketches.withColumn("approx_distinct", estimate).drop("sketch")


def approx_frequent_categories(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find category values with at least ``min_share`` of the feed, using fixed-size sketches.

    The count error is under 10% of that share. The cutoff is 90% of it, so that no frequent value
    is missed.
    """
    feed = read_table(spark, data_dir, "scoring_feed")
    k = math.ceil(1 / (0.8 * min_share))
    max_tracked = math.ceil(40 / min_share)
    sketch_sql = f"approx_top_k_accumulate(cell, {max_tracked})"
    shard_sketches = (
        _with_shard_id(
            cells(feed, CATEGORIES).filter(null_if_placeholder("cell").isNotNull())
        )
        .groupBy("feature", "shard")
        .agg(F.count("*").alias("n"), F.expr(f"{sketch_sql} AS sketch"))
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    top_k = shard_sketches.groupBy("feature").agg(
        F.sum("n").alias("n_present"), F.expr(f"{top_k_sql} AS top")
    )
    return (
        top_k.select(
            "feature", "n_present", F.inline("top").alias("category", "approx_count")
        )
        .filter(F.col("approx_count") >= 0.9 * min_share * F.col("n_present"))
        .select("feature", "category", "n_present", "approx_count")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of each numeric input in the feed, without interpolation.

    Percentiles are located from bin counts, so no stage has to merge a summary from every task.
    """
    feed = read_table(spark, data_dir, "scoring_feed")
    numeric_df = materialize(
        feed.select(*(number(name).alias(name) for name in NUMERIC_INPUTS))
    )
    counts = numeric_df.agg(*map(F.count, NUMERIC_INPUTS)).first()
    quantiles = exact_quantiles(numeric_df, NUMERIC_INPUTS, 100)
    rows = [
        (name, pct, n_numbers, values[pct - 1] if values else None)
        for name, n_numbers, values in zip(NUMERIC_INPUTS, counts, quantiles)
        for pct in PERCENTILES
    ]
    schema = "feature string, pct int, n_numbers bigint, approx_value double"
    return small_table(spark, rows, schema)
