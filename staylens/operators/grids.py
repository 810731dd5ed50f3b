"""Helpers for reports that list every key combination, including those with no data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from staylens.functions.literals import small_table


def fill_missing_combinations(
    summary: DataFrame, zero_fill_cols: Sequence[str] = (), **keys: Sequence
) -> DataFrame:
    """Return the summary with one row for each combination of the given key values.

    In the added rows, ``zero_fill_cols`` are 0 and the other non-key columns are null.
    """
    schema = summary.select(*keys).schema.simpleString()
    grid = small_table(summary.sparkSession, product(*keys.values()), schema)
    return grid.join(summary, list(keys), "left").fillna(0, list(zero_fill_cols))
