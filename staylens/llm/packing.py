"""Pack documents into training sequences using best-fit decreasing with conflict constraints.

Only documents longer than a sequence are split, into full-size pieces plus a remainder. Pieces are
placed in descending size order. Bins are sorted by remaining capacity and track their sources and
duplicate clusters in bitmaps. The search starts at the fullest bin that fits the piece and scans
forward to the first bin that contains neither the piece's source nor its cluster.

Pieces are hash-partitioned into pools of bounded size, which are packed independently. Each pool is
a uniform sample of the corpus, so a dominant source or cluster is spread across all pools.

Edge cases: a null or empty text yields one piece of size 0. A null source or cluster never
conflicts. Duplicate rows are numbered by ``copy`` and all packed. Other columns are ignored, and
empty input produces an empty result.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.llm.steps import (
    null_safe_join,
    number_duplicates,
    materialize,
    text_or_empty,
)
from staylens.llm.words import WORD_PATTERN, word_count
from staylens.operators.ordering import with_running_totals
from staylens.schema import InputError

_IDENTITY = ("doc_id", "cluster", "source", "copy", "piece_no")
_POOLS_PER_RANGE = 10_000


def _build_conflict_bitmaps(values: Sequence) -> list[int]:
    """Return a bitmask per value. Nulls and values that occur once cannot conflict and map to 0."""
    repeated = [
        value for value, n in Counter(values).items() if n > 1 and value is not None
    ]
    masks = {value: 1 << position for position, value in enumerate(repeated)}
    return [masks.get(value, 0) for value in values]


def best_fit(
    sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int
) -> list[tuple[int, int]]:
    """Return the bin number and offset of each piece. Ties go to the bin created first."""
    bins, placements = [], []
    for size, source_bit, cluster_bit in zip(
        sizes, _build_conflict_bitmaps(sources), _build_conflict_bitmaps(clusters)
    ):
        best_bin = (capacity, len(bins), 0, 0)
        for idx in range(bisect_left(bins, (size,)), len(bins)):
            _, _, source_mask, cluster_mask = bins[idx]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                best_bin = bins.pop(idx)
                break
        remaining, bin_no, source_mask, cluster_mask = best_bin
        insort(
            bins,
            (
                remaining - size,
                bin_no,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            ),
        )
        placements.append((bin_no, capacity - remaining))
    return placements


def _pack_pools(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack each ``pool`` independently, adding a pool-local ``bin_no`` and ``bin_offset``."""
    sort_keys = [("size", "descending"), *((name, "ascending") for name in _IDENTITY)]

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(sort_keys)
        columns = (pool[name].to_pylist() for name in ("size", "source", "cluster"))
        for name, values in zip(
            ("bin_no", "bin_offset"), zip(*best_fit(*columns, capacity))
        ):
            pool = pool.append_column(name, pa.array(values, pa.int64()))
        return pool

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("bin_no bigint, bin_offset bigint")]
    )
    return pieces.groupBy("pool").applyInArrow(pack_pool, schema)


def pack_documents(
    docs: DataFrame,
    capacity: int,
    size: Column | None = None,
    source: Column | None = None,
    cluster: Column | None = None,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Return one row per piece with its bin. Pieces in a bin never share a source or cluster.

    By default, ``size`` is the word count, ``source`` is the column of that name, and ``cluster``
    groups identical texts. A piece covers ``size`` units of its document from ``start`` and is
    placed at ``bin_offset`` in bin ``bin_id``. Bin IDs are deterministic and contiguous from 0.
    """
    if min(capacity, pool_pieces) < 1:
        raise InputError("bins and pools need a positive size")
    items = docs.select(
        "doc_id",
        (F.col("source") if source is None else source).cast("string").alias("source"),
        (F.xxhash64(text_or_empty()) if cluster is None else cluster).alias("cluster"),
        F.greatest(word_count() if size is None else size.cast("long"), F.lit(0)).alias(
            "total"
        ),
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(capacity)
    )
    pieces = materialize(
        number_duplicates(items, "copy")
        .select("*", F.posexplode(starts).alias("piece_no", "start"))
        .withColumn("size", F.least(F.col("total") - F.col("start"), F.lit(capacity)))
        .drop("total"),
        "pieces",
    )
    n_pools = max(1, math.ceil(pieces.count() / pool_pieces))
    pooled = pieces.withColumn("pool", F.pmod(F.xxhash64(*_IDENTITY), F.lit(n_pools)))
    packed = materialize(_pack_pools(pooled, capacity), "packed")

    bin_counts = packed.groupBy("pool").agg((F.max("bin_no") + 1).alias("n_bins"))
    pool_range = F.expr(f"pool DIV {_POOLS_PER_RANGE}")
    bin_counts = with_running_totals(
        bin_counts, [], "pool", pool_range, {"bins_so_far": "n_bins"}
    )
    return null_safe_join(packed, bin_counts, ["pool"]).selectExpr(
        "doc_id",
        "copy",
        "piece_no",
        "start",
        "size",
        "bins_so_far - n_bins + bin_no AS bin_id",
        "bin_offset",
        f"{capacity}L AS capacity",
        "source",
        "cluster",
    )


def build_sequence_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the ordered piece ``texts`` for each ``bin_id``, with words joined by single spaces.

    ``pieces`` must be the output of :func:`pack_documents` for ``docs``, using the default size
    and cluster.
    """
    join_keys = ["doc_id", "cluster"]
    texts = docs.select("doc_id", text_or_empty().alias("text")).distinct()
    texts = texts.withColumn("cluster", F.xxhash64("text"))
    spans = pieces.groupBy(*join_keys, "source", "copy").agg(
        F.collect_list(F.struct("bin_id", "bin_offset", "start", "size")).alias("spans")
    )
    slice_expr = """transform(array(words), all -> transform(spans, span -> struct(
        span.bin_id AS bin_id,
        span.bin_offset AS bin_offset,
        array_join(slice(all, int(span.start) + 1, int(span.size)), ' ') AS text)))[0]"""
    return (
        null_safe_join(spans, texts, join_keys)
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .selectExpr(f"inline({slice_expr})")
        .groupBy("bin_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("bin_offset", "text")))["text"].alias(
                "texts"
            )
        )
    )
