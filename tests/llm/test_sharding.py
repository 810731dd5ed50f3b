"""Test histogram-sort sharding against a global sort."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from staylens.llm.sharding import ShardLayout, assign_shards, write_shards
from tests.compare import max_partition_rows, get_executed_plan, collect_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, document, edge_case_documents


def collect_shards(sharded_df):
    """Collect each shard's rows in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_splitters_meet_tolerance_on_skewed_keys(spark, many_tasks):
    docs = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, id, id * id * id * id) AS doc_id",
        "repeat('é', int(id % 97)) AS text",
    )
    sharded_df = assign_shards(
        docs, ShardLayout(5, tolerance=0.01, part_bytes=50_000), F.col("doc_id")
    )
    assert len(re.findall("Exchange|Python|Arrow", get_executed_plan(sharded_df))) == 1
    assert max_partition_rows(sharded_df) < 7000

    shards = collect_shards(sharded_df)
    ids = [row.doc_id for shard in range(5) for row in shards[shard]]
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert len(ids) == 20_000 and ids == sorted(ids)
    assert max(abs(size - sum(sizes) / 5) for size in sizes) <= 2 * 0.01 * 50_000


def test_hot_key_is_split_across_shards_and_tasks(spark, many_tasks):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'the same' AS text", "if(id % 2 = 0, 5001, id) AS day"
    )
    sharded_df = assign_shards(docs, ShardLayout(12, tolerance=0.01), F.col("day"))
    shards = collect_shards(sharded_df)
    days = [row.day for shard in range(12) for row in shards[shard]]
    assert len(days) == 12_000 and days == sorted(days)
    assert all(980 <= len(shards[shard]) <= 1020 for shard in range(12))
    assert max_partition_rows(sharded_df) < 6000


def test_edge_case_sharding_is_complete_and_independent_of_partitioning(odd_docs):
    sharded_df = assign_shards(odd_docs, ShardLayout(24))
    shards = collect_shards(sharded_df)
    assert set(shards) <= set(range(24))
    assert Counter(sharded_df.columns) == Counter({*odd_docs.columns, "shard", "slot"})
    assert Counter(
        (r.doc_id, r.text, r.size) for rows in shards.values() for r in rows
    ) == Counter(
        (doc_id, text, len((text or "").encode()) + 8)
        for doc_id, text, *_ in edge_case_documents()
    )
    repartitioned_df = assign_shards(odd_docs.repartition(7), ShardLayout(24))
    assert Counter(collect_rows(repartitioned_df)) == Counter(collect_rows(sharded_df))


def test_null_extreme_and_duplicate_keys_are_sorted(odd_docs):
    shards = collect_shards(assign_shards(odd_docs, ShardLayout(3), F.col("doc_id")))
    keys = [
        -(2**63) if r.doc_id is None else r.doc_id
        for rows in shards.values()
        for r in rows
    ]
    assert len(keys) == len(edge_case_documents()) and keys == sorted(keys)


def test_shards_round_trip_through_parquet(spark, table, tmp_path):
    rows = [document(i, f"text {i:03}") for i in range(300)]
    write_shards(table(rows, DOCUMENTS_SCHEMA), f"{tmp_path}/shards", ShardLayout(3))
    shards = collect_shards(spark.read.parquet(f"{tmp_path}/shards"))
    assert [len(shards[shard]) for shard in range(3)] == [100] * 3
    assert (
        sorted(tuple(row)[:5] for shard_rows in shards.values() for row in shard_rows)
        == rows
    )


def test_empty_input_returns_no_shards(no_docs):
    assert assign_shards(no_docs, ShardLayout(24)).count() == 0
