"""Aggregate tree outputs for a forest that is too large to broadcast.

Row blocks are cross joined with forest slices, then the partial sums are combined per block.
Each task processes one block and one slice at a time, and nothing is collected to the driver. Even
a single block runs on many cores, so blocks can be large to amortize the cost of node traversal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from staylens.operators import parcels, tree_math
from staylens.operators.parcels import pack, single_row_batch, records, unpack
from staylens.operators.preparation import FEATURE_VALUES

for _module in (parcels, tree_math):
    cloudpickle.register_pickle_by_value(_module)


def build_slice_table(nodes_df: DataFrame, slice_starts: Sequence[int]) -> DataFrame:
    """Serialize nodes into ``pieces``, one row per slice. Slices start at the given tree numbers."""

    def serialize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = (
                np.searchsorted(slice_starts, batch["tree_no"].to_numpy(), "right") - 1
            )
            for slice_id in np.unique(slice_ids).tolist():
                yield single_row_batch(
                    slice_no=slice_id, piece=pack(batch.filter(slice_ids == slice_id))
                )

    return (
        nodes_df.mapInArrow(serialize_slices, "slice_no bigint, piece binary")
        .withColumn("slice_no", F.col("slice_no").cast("int"))
        .repartitionById(len(slice_starts), F.col("slice_no"))
        .groupBy("slice_no")
        .agg(F.collect_list("piece").alias("pieces"))
    )


def _build_block_table(df: DataFrame, rows_per_block: int) -> DataFrame:
    """Return one row per block, containing its ID and serialized record batches."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for block_no, first_batch in enumerate(batches):
            block = [first_batch]
            while (
                sum(map(len, block)) < rows_per_block
                and (next_batch := next(batches, None)) is not None
            ):
                block.append(next_batch)
            yield single_row_batch(
                block=f"{TaskContext.get().partitionId()}-{block_no}", rows=pack(block)
            )

    # Sort so that the position of each feature vector is deterministic across task retries.
    return df.sortWithinPartitions(FEATURE_VALUES).mapInArrow(
        serialize_blocks, "block string, rows binary"
    )


def with_tree_means(
    df: DataFrame,
    slices_df: DataFrame,
    make_sum_fn: Callable,
    features: Sequence[str],
    n_trees: int,
    rows_per_block: int,
) -> DataFrame:
    """Add the ``_means`` array: tree outputs summed over all slices and divided by ``n_trees``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, packed_rows, slice_id, packed_nodes in records(batches):
            trees = tree_math.FlatTrees(
                pa.Table.from_batches(map(unpack, packed_nodes)), features
            )
            values = pa.concat_arrays(
                [batch[FEATURE_VALUES] for batch in unpack(packed_rows)]
            )
            sums = pack(make_sum_fn(trees)(tree_math.to_matrix(values, len(values[0]))))
            yield single_row_batch(
                block=block_id,
                slice_no=slice_id,
                rows=b"" if slice_id else packed_rows,
                sums=sums,
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, partials in groupby(records(batches), itemgetter(0)):
            *_, packed_rows, first_sums = next(partials)
            means = (
                sum((unpack(sums) for *_, sums in partials), unpack(first_sums))
                / n_trees
            )
            for batch in unpack(packed_rows):
                batch_means, means = np.hsplit(means, [len(batch)])
                yield batch.append_column(
                    "_means", tree_math.to_list_array(batch_means)
                )

    schema = StructType([*df.schema, StructField("_means", ArrayType(DoubleType()))])
    return (
        _build_block_table(df, rows_per_block)
        .repartition("block")
        .crossJoin(slices_df.hint("shuffle_replicate_nl"))
        .mapInArrow(
            compute_partial_sums,
            "block string, slice_no bigint, rows binary, sums binary",
        )
        .repartition("block")
        .sortWithinPartitions("block", "slice_no")
        .mapInArrow(merge_partial_sums, schema)
    )
