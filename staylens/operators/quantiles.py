"""Binning and exact quantiles for numeric columns, without a global sort."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.cells import quoted
from staylens.operators.lookups import estimate_max_bytes, lookup_join

# For each array position, the inclusive upper bound of every bin except the last.
BinEdges = Sequence[Sequence[float]]

ROWS_PER_BIN = 50_000_000
MIN_BINS = 64

_SAMPLES_PER_BIN = 30


def compute_quantile_edges(
    df: DataFrame, array_col: str, array_length: int, n_rows: int
) -> BinEdges:
    """Compute approximate equal-frequency bin edges for each position of an array column.

    Edges are estimated from a sample whose size depends only on the number of bins.
    """
    n_bins = max(MIN_BINS, n_rows // ROWS_PER_BIN)
    fraction = min(1.0, n_bins * _SAMPLES_PER_BIN / max(n_rows, 1))
    sample_df = df.sample(fraction, seed=0).selectExpr(
        *(f"{array_col}[{i}]" for i in range(array_length))
    )
    sorted_columns = (
        np.sort(column.drop_null()) for column in sample_df.toArrow().columns
    )
    return [np.unique(column[::_SAMPLES_PER_BIN]).tolist() for column in sorted_columns]


def with_bins(df: DataFrame, array_col: str, edges: BinEdges) -> DataFrame:
    """Add a ``bins`` array with each value's right-inclusive bin index. Nulls are preserved."""
    # Bucketizer uses [lower, upper) intervals and requires at least two buckets.
    splits = [
        sorted(
            {
                -math.inf,
                -sys.float_info.max,
                *np.nextafter(upper_bounds, math.inf),
                math.inf,
            }
        )
        for upper_bounds in edges
    ]
    input_cols = {f"_value_{i}": F.expr(f"{array_col}[{i}]") for i in range(len(edges))}
    output_cols = [f"_bin_{i}" for i in range(len(edges))]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(input_cols), outputCols=output_cols
    )
    binned_df = bucketizer.transform(df.withColumns(input_cols))
    return binned_df.withColumn("bins", F.array(output_cols).cast("array<int>")).drop(
        *input_cols, *output_cols
    )


def explode_bins(
    binned_df: DataFrame, array_col: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode :func:`with_bins` output into rows of ``position``, ``value`` and ``bin``."""
    exploded_df = binned_df.select(
        *passthrough_cols,
        "bins",
        F.posexplode_outer(array_col).alias("position", "value"),
    )
    return exploded_df.withColumn("bin", F.get("bins", "position")).drop("bins")


def _rows_containing_cuts(
    counts_df: DataFrame, group_by: Sequence[str], order_by: str, n_parts: int
) -> DataFrame:
    """Keep rows whose rank range contains quantile cut points, counting them in ``n_cuts``."""
    last_rank = F.col("n_below") + F.sum("count").over(
        Window.partitionBy(*group_by).orderBy(order_by)
    )
    cut_count_sql = f"least(({{}}) * {n_parts} DIV n_values, {n_parts - 1})".format
    n_cuts = F.expr(
        f"{cut_count_sql('last_rank')} - {cut_count_sql('last_rank - count')}"
    )
    ranked_df = counts_df.withColumn("last_rank", last_rank)
    return ranked_df.withColumn("n_cuts", n_cuts).filter("n_cuts > 0")


def exact_quantiles(df: DataFrame, columns: Sequence[str], n_parts: int) -> BinEdges:
    """Compute exact quantile cut points for each double column, ignoring nulls.

    For ``m`` values, the k-th cut point is the ``ceil(k * m / n_parts)``-th smallest. Per-bin
    counts identify the bins containing cut points, and only those bins' values are sorted.
    """
    array_df = df.select(F.array(*map(quoted, columns)).alias("numbers"))
    edges = compute_quantile_edges(array_df, "numbers", len(columns), df.count())
    exploded_df = explode_bins(with_bins(array_df, "numbers", edges), "numbers").filter(
        "value IS NOT NULL"
    )

    n_values = F.sum("count").over(Window.partitionBy("position"))
    bin_counts_df = exploded_df.groupBy("position", "bin").count()
    bin_counts_df = bin_counts_df.withColumns(
        {"n_values": n_values, "n_below": F.lit(0)}
    )
    target_bins_df = _rows_containing_cuts(
        bin_counts_df, ["position"], "bin", n_parts
    ).selectExpr("position", "bin", "n_values", "last_rank - count AS n_below")
    max_bytes = estimate_max_bytes(target_bins_df, len(columns) * n_parts)
    joined_df = lookup_join(exploded_df, target_bins_df, ["position", "bin"], max_bytes)
    value_counts_df = (
        joined_df.filter("n_values IS NOT NULL")
        .groupBy(*target_bins_df.columns, "value")
        .count()
    )
    quantile_rows = _rows_containing_cuts(
        value_counts_df, ["position", "bin"], "value", n_parts
    ).collect()
    return [
        sorted(
            row.value
            for row in quantile_rows
            if row.position == i
            for _ in range(row.n_cuts)
        )
        for i in range(len(columns))
    ]
