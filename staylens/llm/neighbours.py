"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

Every vector is indexed. Vectors are hash-partitioned into shards of bounded size, so a skewed LSH
bucket is spread across all shards. Queries are sent to each shard in blocks. Within a shard, the
candidates from all hash tables are merged and ranked by exact cosine similarity, and only the top k
per query and shard are shuffled.

Edge cases: a vector is dropped if it is null, empty or zero, has a null or non-finite component, or
has a null id. Only vectors of the same dimension are compared. Rows with the query's id are
excluded from its neighbours. Duplicate rows count once; if different vectors share an id, the
nearest is used. Other columns are ignored, and empty input gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.multiprobe import LSHConfig, ShardIndex
from staylens.llm.steps import materialize
from staylens.schema import InputError

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_IS_VALID_VECTOR = """id IS NOT NULL
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(vector, x -> x != 0)"""


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr("CAST(vec_id AS BIGINT) AS id", "embedding AS vector")
    return materialize(
        vectors.filter(_IS_VALID_VECTOR)
        .distinct()
        .withColumn("dims", F.size("vector")),
        "vectors",
    )


def _matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a float64 matrix.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when squaring.
    """
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = values.reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _partition_and_replicate(n_partitions: int) -> tuple[Column, Column]:
    """Return expressions for a row's hash partition id and for replicating it to all partitions."""
    partition_id = F.pmod(F.hash("id", "vector"), F.lit(n_partitions))
    return partition_id, F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: LSHConfig = LSHConfig(),
    shard_rows: int = 32_768,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return the approximate k nearest neighbours of each query.

    Both inputs must have ``vec_id`` and ``embedding`` columns. The result has ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, the cosine similarity in double precision. Ties go
    to the smaller id. A query gets fewer than k rows only if there are no more candidates.
    """
    if min(k, shard_rows, block_queries) < 1:
        raise InputError("k, shards and blocks must be positive")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    # Every shard is replicated once per query block, so create only enough blocks to use all cores.
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(max(queries.count() / block_queries, parallelism / n_shards))
    shard_id, all_shard_ids = _partition_and_replicate(n_shards)
    block_id, all_block_ids = _partition_and_replicate(n_blocks)
    shards = vectors.withColumn("shard", shard_id).withColumn("block", all_block_ids)
    query_blocks = queries.withColumn("shard", all_shard_ids).withColumn(
        "block", block_id
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [_RESULT_SCHEMA.empty_table()]
        if len(shard) and len(query_block):
            index = ShardIndex(shard["id"].to_numpy(), _matrix(shard), config)
            for query_id, query in zip(
                query_block["id"].to_numpy(), _matrix(query_block)
            ):
                ids, scores, _ = index.search(query_id, query, k)
                results.append(
                    pa.table(
                        [np.full(len(ids), query_id), ids, scores], _RESULT_SCHEMA.names
                    )
                )
        return pa.concat_tables(results).combine_chunks()

    group_keys = ("dims", "shard", "block")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        shards.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
