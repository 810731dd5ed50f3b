"""Partition documents into shards of nearly equal byte size using histogram sort.

Each pass computes exact byte and row counts below a set of probe keys. A probe within tolerance of
a target offset becomes a splitter; otherwise the range containing the target is subdivided. These
passes read only keys and sizes. The documents themselves are shuffled once, at the end.

Each shard is split into parts in the same way, and each part is sorted by a single task. The
histogram gives the row count below each splitter, so slots are numbered without moving a whole
shard into one partition.

A document hash is appended to the sort key as a tiebreaker, so a splitter can fall between rows
with equal keys. A skewed key holding a third of the corpus is then split like any other range.

Edge cases: a null text has zero bytes, and null keys sort first. Duplicate rows stay together in
consecutive slots; this and the largest document limit how evenly shards can be balanced. Existing
columns with the same names as added ones are replaced, and empty input produces an empty result.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.draws import SEED
from staylens.functions.literals import complex_literal
from staylens.llm.steps import (
    seeded_document_hash,
    materialize,
    text_or_empty,
    unpack_row_struct,
    row_as_struct,
)
from staylens.schema import InputError

# Size in bytes of the length prefix stored before each document's text.
RECORD_OVERHEAD = 8

# Caps the histogram size. A corpus that would exceed this limit uses larger parts instead.
MAX_PARTS = 100_000

_SUBRANGES = 16
_NEW_PROBES_PER_PASS = 3 * MAX_PARTS
_LOWEST_KEY = -(2**63)

# A composite key is the 64-bit sort key followed by these tiebreaker bits, and fits in 38 digits.
_TIE_BITS = 60
_EXTENDED_KEY = "decimal(38, 0)"


@dataclass(frozen=True)
class ShardLayout:
    """Shard settings. ``tolerance`` is the allowed splitter error as a fraction of part size."""

    n_shards: int
    tolerance: float = 0.001
    part_bytes: int = 128 * 2**20

    def __post_init__(self):
        if (
            not 1 <= self.n_shards <= MAX_PARTS
            or self.tolerance < 0
            or self.part_bytes < 1
        ):
            raise InputError(
                f"1 to {MAX_PARTS} shards are possible, in parts of a positive size"
            )

    def parts_per_shard(self, n_bytes: int, n_tasks: int) -> int:
        target_parts = math.ceil(
            max(n_bytes / self.part_bytes, n_tasks) / self.n_shards
        )
        return min(target_parts, MAX_PARTS // self.n_shards)


class _Bin(NamedTuple):
    """Histogram bin summarizing the rows between two adjacent probe keys."""

    low: int
    high: int
    n_bytes: int
    n_rows: int


def _composite_key(key: Column, tiebreaker: Column) -> Column:
    """Build a single numeric key that sorts by ``key`` and then by ``tiebreaker``."""
    prefix = F.coalesce(key.cast("long"), F.lit(_LOWEST_KEY)).cast(_EXTENDED_KEY)
    return prefix * 2**_TIE_BITS + F.shiftrightunsigned(tiebreaker, 64 - _TIE_BITS)


def _bucket_index(bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are at most the ``key`` column, using binary search."""
    bounds_array = complex_literal(list(bounds), f"array<{_EXTENDED_KEY}>")
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance(idx: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, idx + step - 1) <= F.col("key"), idx + step
        ).otherwise(idx)

    return F.aggregate(complex_literal(steps, "array<int>"), F.lit(0), advance)


def _compute_histogram(keys: DataFrame, probes: Sequence[int]) -> list[_Bin]:
    bins = keys.groupBy(_bucket_index(probes).alias("bin"))
    bin_stats = bins.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*")).drop(
        "bin"
    )
    return sorted(_Bin(*map(int, row)) for row in bin_stats.collect())


def _find_splitters(
    keys: DataFrame, bins: list[_Bin], n_parts: int, tolerance: float
) -> tuple[list[int], list[int]]:
    """Return the start key of each part after the first, and the row offset of every part."""
    while True:
        byte_offsets = [0, *accumulate(b.n_bytes for b in bins)]
        bytes_per_part = byte_offsets[-1] / n_parts
        split_indices, probes, bins_to_refine = [], set(), set()
        for target in (part * bytes_per_part for part in range(1, n_parts) if bins):
            idx = bisect_right(byte_offsets, target) - 1
            split_indices.append(
                min(idx, idx + 1, key=lambda edge: abs(byte_offsets[edge] - target))
            )
            probes.update(b.low for b in bins[idx : idx + 2])
            if (
                abs(byte_offsets[split_indices[-1]] - target)
                > tolerance * bytes_per_part
                and bins[idx].low < bins[idx].high
            ):
                bins_to_refine.add(bins[idx])
        if not bins_to_refine:
            row_offsets = [0, *accumulate(b.n_rows for b in bins)]
            splitters = [bins[i].low for i in split_indices if i < len(bins)]
            return splitters, [0, *(row_offsets[i] for i in split_indices)]
        n_steps = min(_SUBRANGES, _NEW_PROBES_PER_PASS // len(bins_to_refine))
        for low, high, *_ in bins_to_refine:
            probes.update(
                high - (high - low) * step // n_steps for step in range(n_steps)
            )
        bins = _compute_histogram(keys, sorted(probes))


def assign_shards(
    docs: DataFrame, layout: ShardLayout, key: Column | None = None, seed: int = SEED
) -> DataFrame:
    """Add each row's ``size`` in bytes, ``shard`` and ``slot`` (contiguous from 0 per shard).

    Rows are ordered by the integer ``key``, then by a seeded hash of ID and text. Without a key,
    only the hash is used, giving a reproducible pseudorandom order.
    """
    doc_hash = seeded_document_hash("shard", seed)
    key = _composite_key(F.lit(0) if key is None else key, doc_hash)
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD
    keyed_docs = docs.select(
        key.alias("key"), doc_hash.alias("draw"), size.alias("size"), row_as_struct()
    )

    keys = materialize(keyed_docs.select("key", "size"), "sort-keys")
    bins = _compute_histogram(keys, [])
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts_per_shard = layout.parts_per_shard(sum(b.n_bytes for b in bins), n_tasks)
    splitters, row_offsets = _find_splitters(
        keys, bins, layout.n_shards * parts_per_shard, layout.tolerance
    )

    slot_offsets = [
        n_rows - row_offsets[part - part % parts_per_shard]
        for part, n_rows in enumerate(row_offsets)
    ]
    position = (
        F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "draw"))
        - 1
    )
    sharded = (
        keyed_docs.withColumn("part", _bucket_index(splitters))
        .withColumn("shard", F.expr(f"CAST(part DIV {parts_per_shard} AS INT)"))
        .withColumn(
            "slot",
            F.get(complex_literal(slot_offsets, "array<bigint>"), "part") + position,
        )
    )
    return unpack_row_struct(sharded, ["size", "shard", "slot"])


def write_shards(
    docs: DataFrame,
    path: str,
    layout: ShardLayout,
    key: Column | None = None,
    seed: int = SEED,
) -> None:
    """Write documents to a new directory as Parquet, partitioned by shard."""
    assign_shards(docs, layout, key, seed).write.parquet(path, partitionBy="shard")
