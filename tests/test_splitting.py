"""Tests for exact-size random splits, folds, samples and shuffles."""

import math

import numpy as np
import pytest
from staylens.plans.rows import row_numbers, train_test_split
from staylens.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows


def test_train_test_split_writes_all_rows_and_columns(spark, odd_dir, tmp_path):
    assignments = train_test_split(spark, odd_dir, str(tmp_path))
    train, test = (
        spark.read.parquet(f"{tmp_path}/held_out={flag}") for flag in ("false", "true")
    )
    assert_same_rows(train.union(test), read_table(spark, odd_dir, "churn_source"))
    assert_same_rows(
        assignments.filter("held_out").select("customer_id"), test.select("customer_id")
    )
    assert test.count() == 48


def test_numbered_rows_are_written_in_order(spark, odd_dir, tmp_path, many_tasks):
    n_rows = row_numbers(spark, odd_dir, str(tmp_path)).count()
    parts = [spark.read.parquet(str(part)) for part in sorted(tmp_path.glob("part-*"))]
    assert len(parts) > 1
    assert [row[0] for part in parts for row in collect_rows(part)] == list(
        range(n_rows)
    )
