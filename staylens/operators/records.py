"""Customer record selection: filter by label, deduplicate, and get the latest per customer.

Redelivered records are exact duplicates. Deduplication and latest-record selection use
aggregations, so map-side partial aggregation reduces skewed keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.cells import field_label, is_string_field, quoted
from staylens.schema import ARRIVAL_ORDER, INPUTS, LABEL
from staylens.sources.versioned import KeyedTable
from staylens.sources.workspace import materialize


def is_labelled(df: DataFrame, label_col: str = LABEL) -> Column:
    """Check whether the label is 0 or 1. Supports predicate pushdown for string labels."""
    field = df.schema[label_col]
    return (
        F.col(quoted(label_col)).isin("0", "1")
        if is_string_field(field)
        else field_label(field).isNotNull()
    )


def filter_labelled(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return the labelled rows, with the label cast to an integer."""
    return df.filter(is_labelled(df, label_col)).withColumn(
        label_col, field_label(df.schema[label_col])
    )


def deduplicate_records(feed_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate records, selecting only ``record_id`` and ``columns`` to reduce shuffle size."""
    return feed_df.select("record_id", *columns).distinct()


def union_tables(tables: Mapping[str | int, DataFrame], source_col: str) -> DataFrame:
    """Union tables with the same columns, recording each row's table key in ``source_col``."""
    tagged_dfs = (df.withColumn(source_col, F.lit(key)) for key, df in tables.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def recency_key() -> Column:
    """Return the sort key for a customer's records: ``as_of`` (nulls first), then ``record_id``."""
    return F.struct("as_of", "record_id")


def utc_day(timestamp_col: str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({quoted(timestamp_col)}) / 86400) AS INT))"
    )


def latest_per_customer(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Return each non-null ``customer_id`` with ``columns`` from its latest record."""
    return (
        feed_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.max_by(F.struct(*columns), recency_key()).alias("latest"))
        .select("customer_id", "latest.*")
    )


def newer_records(
    feed_df: DataFrame, target_table: KeyedTable, *columns: str
) -> DataFrame:
    """Return each customer's latest record, unless ``target_table`` has the same or a newer one.

    ``target_table`` has one row per customer. The result has the IDs, ``as_of`` and ``columns``.
    """
    latest_df = materialize(
        latest_per_customer(feed_df, "record_id", "as_of", *columns)
    )
    existing_df = target_table.rows_for(latest_df).select(
        "customer_id", recency_key().alias("_known")
    )
    is_newer = F.col("_known").isNull() | (recency_key() > F.col("_known"))
    return (
        latest_df.join(existing_df, "customer_id", "left")
        .filter(is_newer)
        .drop("_known")
    )


def upsert_latest_labels(
    customers_df: DataFrame, feed: DataFrame | KeyedTable
) -> DataFrame:
    """Upsert each customer's latest labelled record into the training table.

    ``origin`` marks each row as ``kept``, ``updated`` or ``inserted``. A feed keyed by
    ``customer_id`` already holds only the latest records, so the extra sort is skipped.
    """
    value_cols = [*INPUTS, LABEL]
    records_df, key = (
        (feed.read(), feed.key) if isinstance(feed, KeyedTable) else (feed, ())
    )
    records_df = records_df.filter(is_labelled(records_df)).filter(
        "customer_id IS NOT NULL"
    )
    latest_df = (
        records_df
        if key == ("customer_id",)
        else latest_per_customer(records_df, *value_cols)
    )
    existing_df = customers_df.select("customer_id", F.struct(*value_cols).alias("old"))
    updates_df = latest_df.select("customer_id", F.struct(*value_cols).alias("new"))
    origin = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    return (
        existing_df.join(updates_df, "customer_id", "full")
        .withColumns({"cells": F.coalesce("new", "old"), "origin": origin})
        .select("customer_id", "cells.*", "origin")
    )


def first_records(feed_df: DataFrame, n_records: int) -> DataFrame:
    """Return the first ``n_records`` distinct records in arrival order.

    Their IDs are found using only the two key columns, without a shuffle. Additional scans are
    needed only if the earliest rows contain many duplicates.
    """
    keys_df = feed_df.select(*ARRIVAL_ORDER)
    record_ids = []
    while len(record_ids) < n_records:
        remaining_df = keys_df.filter(~F.col("record_id").isin(record_ids))
        rows = remaining_df.orderBy(*ARRIVAL_ORDER).take(4 * n_records)
        if not rows:
            break
        record_ids += dict.fromkeys(row.record_id for row in rows)
    return feed_df.filter(F.col("record_id").isin(record_ids[:n_records])).distinct()
