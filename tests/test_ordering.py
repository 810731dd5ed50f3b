"""Tests for distributed row numbering, running totals, lag and quantiles."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.operators import ordering
from staylens.operators.deliveries import with_row_no
from staylens.operators.ordering import (
    KeyRanges,
    number_rows,
    with_previous_row,
    with_running_totals,
)
from staylens.operators.quantiles import exact_quantiles
from tests.compare import (
    assert_same_rows,
    collect_column,
    max_partition_rows,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_number_rows_follows_sort_order_and_overwrites_row_no(table):
    rng = random.Random(1)
    values = [rng.choice([None, 3, rng.randrange(500)]) for _ in range(900)]
    numbered, n_rows = number_rows(
        table([(v, -1) for v in values], "v int, row_no int"), ["v"]
    )
    sorted_values = sorted(values, key=lambda v: -1 if v is None else v)
    assert n_rows == 900
    assert collect_rows(numbered) == [
        (v, row_no) for row_no, v in enumerate(sorted_values)
    ]


def test_number_rows_spreads_skewed_key_across_partitions(spark):
    df = spark.range(0, 16_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 77, id) AS v"
    )
    numbered = number_rows(df, ["v"]).rows
    assert collect_column(numbered, "row_no") == list(range(16_000))
    assert max_partition_rows(numbered) < 16_000 / 4


def test_number_rows_handles_empty_input(table):
    numbered, n_rows = number_rows(table([], "v int"), ["v"])
    assert (collect_rows(numbered), n_rows) == ([], 0)


def test_running_totals_match_window_sum(spark):
    df = spark.range(-500, 1500).selectExpr(
        "if(id % 7 = 0, id % 3, 9) AS g", "id", "id % 11 AS v"
    )
    actual = with_running_totals(df, ["g"], "id", F.expr("id DIV 100"), {"total": "v"})
    expected = df.withColumn(
        "total", F.sum("v").over(Window.partitionBy("g").orderBy("id"))
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("n_rows", [0, 1, 6000])
def test_previous_row_matches_window_lag(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "if(id % 2 = 0, 4, id % 90) AS g", "xxhash64(id) AS t", "*"
    )
    actual = with_previous_row(df, KeyRanges(df, ["g", "t"]), ["id"])
    expected = df.withColumn(
        "previous", F.lag(F.struct("id")).over(Window.orderBy("g", "t"))
    )
    assert sorted(collect_rows(actual)) == sorted(collect_rows(expected))
    assert n_rows < 100 or max_partition_rows(actual) < n_rows / 3


def test_previous_row_with_many_ranges_sampled_from_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 20)
    df = spark.range(50_000)
    duplicated = df.union(df).union(spark.range(30_000).selectExpr("77L AS id"))
    actual = with_previous_row(df, KeyRanges(duplicated, ["id"]), ["id"])
    assert (
        actual.filter("id - 1 = coalesce(previous.id, -1)").count()
        == actual.count()
        == 50_000
    )


@pytest.mark.parametrize("n_rows", [3, 10, 5003])
def test_quantiles_match_nearest_rank_values(table, n_rows):
    rng = random.Random(n_rows)
    skewed_values = [rng.choice([0, 0, 1, None, rng.random()]) for _ in range(n_rows)]
    rows = [(rng.gauss(0, 1e6), value, 5, None) for value in skewed_values]
    df = table(rows, "spread double, lumpy double, same double, absent double")
    for quantiles, column in zip(
        exact_quantiles(df, df.columns, 10), zip(*rows), strict=True
    ):
        values = sorted(value for value in column if value is not None)
        ranks = [math.ceil(k * len(values) / 10) for k in range(1, 10) if values]
        assert quantiles == [values[rank - 1] for rank in ranks]


def test_sparse_line_numbers_are_renumbered_across_partitions(spark, many_tasks):
    lines = spark.range(4000).selectExpr(
        "id",
        "if(id < 10, 'a', 'b') AS file_name",
        "id * id * 1000000000 - 5 AS line_no",
    )
    numbered = with_row_no(lines)
    assert numbered.filter("row_no = if(id < 10, id, id - 10)").count() == 4000
    assert max_partition_rows(numbered) < 1000
