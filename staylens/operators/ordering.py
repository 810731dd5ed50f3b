"""Distributed row numbering, running totals and lag for data too large to sort in one task.

A plain window moves an entire table or group into a single partition. These operators split the
sort order into ranges, process each separately, and pass only a summary between ranges.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.literals import complex_literal, small_table
from staylens.sources.workspace import materialize

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 100_000

_SAMPLES_PER_RANGE = 20
_RANGE_COLUMN = "_range"

# monotonically_increasing_id() stores the row's position within its partition in the lower bits
# and the partition ID in the upper bits.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    n_rows: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "row_no"
) -> NumberedRows:
    """Add consecutive zero-based row numbers, replacing any existing column called ``name``.

    Ties get consecutive numbers and are broken by source partition ID, so even a heavily skewed
    sort key is spread across many tasks. The result is sorted by ``order_by``.
    """
    sorted_df = materialize(
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*order_by, "_source")
        .drop("_source")
        .withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"CAST(shiftright(_id, {_POSITION_BITS}) AS INT)")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    n_partitions = max(row_counts, default=0) + 1
    offsets = list(
        accumulate((row_counts.get(i, 0) for i in range(n_partitions)), initial=0)
    )
    row_number = F.get(
        complex_literal(offsets, "array<bigint>"), partition_id
    ) + F.expr(f"_id % {2**_POSITION_BITS}")
    return NumberedRows(sorted_df.withColumn(name, row_number).drop("_id"), offsets[-1])


def restore_file_order(
    materialized_df: DataFrame, order_col: str, max_rows: int
) -> DataFrame:
    """Restore materialized rows to source file order, with at most ``max_rows`` per partition.

    ``order_col`` holds each row's ``file_order_key`` and is dropped. It is converted to a row
    number using per-block row counts, which avoids shuffling or sorting rows by file path.
    """
    keyed_df = materialized_df.withColumns(
        {
            f"_{field}": F.col(order_col)[field]
            for field in ("file_path", "file_block_start", "id")
        }
    )
    block_cols = ["_file_path", "_file_block_start"]
    id_ranges = keyed_df.groupBy(block_cols).agg(F.min("_id"), F.max("_id")).collect()
    offsets, n_rows = [], 0
    for *block_key, min_id, max_id in sorted(id_ranges):
        offsets.append((*block_key, n_rows - min_id))
        n_rows += max_id - min_id + 1
    spark = materialized_df.sparkSession
    n_rows = max(n_rows, 1)
    offsets_df = small_table(
        spark, offsets, "_file_path string, _file_block_start bigint, _shift bigint"
    )
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(n_rows / max_rows / n_cores)
    return (
        keyed_df.join(F.broadcast(offsets_df), block_cols)
        .withColumn(order_col, F.expr("_id + _shift"))
        .drop(*block_cols, "_id", "_shift")
        .repartitionById(
            n_partitions,
            (F.col(order_col) / math.ceil(n_rows / n_partitions)).cast("int"),
        )
        .sortWithinPartitions(order_col)
        .drop(order_col)
    )


class KeyRanges:
    """Contiguous sort key ranges with approximately equal row counts.

    Key columns must be numeric and non-null. Every range except the last has an upper bound
    sampled from the table; the sample size depends only on the number of ranges.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self.key = list(key)
        keys_df = df.select(*key)
        n_rows = keys_df.count()
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_ranges = min(max(4 * n_partitions, n_rows // ROWS_PER_RANGE), MAX_RANGES)
        fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(n_rows, 1))
        sample = (
            keys_df.sample(fraction, seed=0)
            .toArrow()
            .sort_by([(name, "ascending") for name in key])
        )
        candidates = sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].to_pylist()
        upper_bounds = [
            bound
            for i, bound in enumerate(candidates)
            if i == 0 or bound != candidates[i - 1]
        ]
        self._ends = complex_literal(
            upper_bounds, f"array<{keys_df.schema.simpleString()}>"
        )
        self._steps = [
            2**power for power in reversed(range(len(upper_bounds).bit_length()))
        ]

    def with_index(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's range index, using a binary search with one projection per step."""
        df = df.withColumns(
            {name: F.lit(0), "_key": F.struct(*self.key), "_ends": self._ends}
        )
        for step in self._steps:
            exceeds_bound = f"get(_ends, {name} + {step - 1}) < _key"
            df = df.withColumn(name, F.expr(f"{name} + if({exceeds_bound}, {step}, 0)"))
        return df.drop("_key", "_ends")

    def is_end_of(self, index: Column) -> Column:
        return F.get(self._ends, index).eqNullSafe(F.struct(*self.key))


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Column | str,
    range_index: Column,
    totals: Mapping[str, Column | str],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    ``range_index`` must be non-decreasing in sort order and should bound the number of rows per
    group in each range. Grouping columns must be non-null.
    """
    keys = [*group_by, _RANGE_COLUMN]
    indexed_df = df.withColumn(_RANGE_COLUMN, range_index)
    offset_cols = {name: f"_before_{name}" for name in totals}

    offset_window = Window.partitionBy(*group_by).orderBy(_RANGE_COLUMN)
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        indexed_df.groupBy(*keys)
        .agg(*(F.sum(value).alias(offset_cols[name]) for name, value in totals.items()))
        .withColumns(
            {name: F.sum(name).over(offset_window) for name in offset_cols.values()}
        )
    )

    range_window = Window.partitionBy(*keys).orderBy(order_by)
    range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(value).over(range_window) + F.zeroifnull(offset_cols[name])
        for name, value in totals.items()
    }
    return (
        indexed_df.join(offsets_df, keys)
        .withColumns(running_totals)
        .drop(_RANGE_COLUMN, *offset_cols.values())
    )


def with_previous_row(
    df: DataFrame, ranges: KeyRanges, columns: Sequence[str], name: str = "previous"
) -> DataFrame:
    """Add a struct of the previous row's ``columns``, ordered by the sort key of ``ranges``.

    Keys must be unique in ``df``, and ``ranges`` must be sampled from the same keys. The last row
    of each range is replicated into the next range, so only one shuffle is needed.
    """
    source_range = F.col("_home")
    target_ranges = F.when(
        ranges.is_end_of(source_range), F.array(source_range, source_range + 1)
    ).otherwise(F.array(source_range))
    range_window = Window.partitionBy(_RANGE_COLUMN).orderBy(*ranges.key)
    return (
        ranges.with_index(df, "_home")
        .withColumn(_RANGE_COLUMN, F.explode(target_ranges))
        .withColumn(name, F.lag(F.struct(*columns)).over(range_window))
        .filter(source_range == F.col(_RANGE_COLUMN))
        .drop("_home", _RANGE_COLUMN)
    )
