"""Exact deduplication using composable polynomial fingerprints and byte-level verification.

A text's fingerprint is its length plus the polynomial hash of its UTF-8 bytes modulo two primes.
A chunk at byte offset ``k`` contributes its own hash times ``base ** k``, so the chunks of a large
document can be hashed by different tasks and summed.

A matching fingerprint only makes a document a duplicate candidate. Its chunks are then compared
with those of the canonical document (the one to keep), and candidates that differ are regrouped
among themselves.

Edge cases: null text is treated as empty, and empty texts are duplicates of each other. A null id
sorts lowest. Exactly one of a set of identical rows is kept. Other columns are ignored or passed
through unchanged, and empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.cells import quoted
from staylens.llm.steps import (
    document_key,
    exclude_documents,
    null_safe_join,
    materialize,
    text_or_empty,
    unpack_row_struct,
)


@dataclass(frozen=True)
class FingerprintConfig:
    """Bases, prime moduli and chunk size for the polynomial fingerprint."""

    bases: tuple[int, ...] = (1_000_000_007, 998_244_353)
    moduli: tuple[int, ...] = (2_147_483_647, 2_147_483_629)
    chunk_bytes: int = 2**16

    def __post_init__(self):
        if not 0 < self.chunk_bytes <= 2**24 or max(self.moduli) >= 2**31:
            raise ValueError("chunks hold 1 to 2^24 bytes, and moduli are below 2^31")

    def powers(self) -> np.ndarray:
        """Return the powers of the base for each byte position in a chunk, one row per modulus."""
        moduli = np.array(self.moduli)[:, None]
        table = np.ones_like(moduli)
        while table.shape[1] < self.chunk_bytes:
            table = np.hstack(
                [table, table * self.shift(table.shape[1])[:, None] % moduli]
            )
        return table

    def shift(self, offset: int) -> np.ndarray:
        """Return the multipliers that shift a chunk's hash to the given byte offset."""
        return np.array(
            [pow(base, offset, prime) for base, prime in zip(self.bases, self.moduli)]
        )


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), text_or_empty().cast("binary").alias("bytes"))


def _split_into_chunks(texts: DataFrame, size: int) -> DataFrame:
    """Explode ``bytes`` into ``n_bytes``, ``chunk_no`` and ``chunk``. Empty text has one chunk."""
    other_cols = texts.drop("bytes").columns
    split_sql = f"transform(sequence(1, greatest(length(b), 1), {size}), at -> substring(b, at, {size}))"
    # Spark copies a binary column on every reference, but does not copy a lambda argument.
    chunked = texts.selectExpr(
        *other_cols,
        "length(bytes) AS n_bytes",
        f"transform(array(bytes), b -> {split_sql})[0] AS chunks",
    )
    exploded = F.posexplode_outer("chunks").alias("chunk_no", "chunk")
    return chunked.select(*other_cols, "n_bytes", exploded)


def compute_fingerprints(
    docs: DataFrame, polynomial: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return ``(key, fingerprint)`` per document. Fingerprints do not depend on the chunk size."""

    @F.arrow_udf("array<bigint>")
    def hash_chunks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        powers = polynomial.powers()
        moduli = np.array(polynomial.moduli)

        def hash_chunk(chunk_no: int, chunk: pa.Scalar) -> np.ndarray:
            coefficients = np.frombuffer(chunk.as_py(), np.uint8)
            chunk_hash = powers[:, : len(coefficients)] @ coefficients % moduli
            return (
                chunk_hash
                * polynomial.shift(chunk_no * polynomial.chunk_bytes)
                % moduli
            )

        for indices, chunks in batches:
            yield pa.array(
                list(map(hash_chunk, indices.to_pylist(), chunks)), pa.list_(pa.int64())
            )

    chunks = _split_into_chunks(_select_text_bytes(docs), polynomial.chunk_bytes)
    is_multi_chunk = F.col("n_bytes") > polynomial.chunk_bytes
    redistributed = chunks.filter(~is_multi_chunk).union(
        chunks.filter(is_multi_chunk).distinct()
    )
    sums = (
        F.sum(F.col("value")[i]) % prime for i, prime in enumerate(polynomial.moduli)
    )
    return (
        redistributed.withColumn("value", hash_chunks("chunk_no", "chunk"))
        .drop("chunk")
        .distinct()
        .groupBy("key")
        .agg(F.array(F.max("n_bytes"), *sums).alias("fingerprint"))
    )


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Find documents sharing a fingerprint with a larger key; ``keeper`` is the largest such key.

    To limit skew, a group of n is salted into sqrt(n) buckets, each of which gets the canonical
    document's chunks. No task then handles more than about sqrt(n) of the group's texts.
    """
    groups = fingerprints.groupBy("fingerprint").agg(
        F.max("key").alias("keeper"), F.count("*").alias("n")
    )
    salt = F.pmod(F.xxhash64("key"), F.floor(F.sqrt("n")))
    return (
        null_safe_join(fingerprints, groups.filter("n > 1"), ["fingerprint"])
        .filter("key != keeper")
        .select("key", "keeper", "fingerprint", salt.alias("lot"))
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Add ``equal``, which is true if a candidate matches its canonical document byte for byte.

    Each canonical chunk sorts first in its salt bucket, so a running window can do the comparison.
    """
    texts = _select_text_bytes(docs).groupBy("key").agg(F.first("bytes").alias("bytes"))
    canonical = candidates.withColumn("key", F.col("keeper")).distinct()
    chunk_window = (
        Window.partitionBy("keeper", "lot", "chunk_no")
        .orderBy(F.desc("key"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _split_into_chunks(texts.join(candidates.union(canonical), "key"), chunk_bytes)
        .withColumn("same", F.col("chunk") == F.first("chunk").over(chunk_window))
        .filter("key != keeper")
        .groupBy("key", "keeper", "fingerprint")
        .agg(F.bool_and("same").alias("equal"))
    )


def find_exact_duplicates(
    docs: DataFrame, polynomial: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return ``(key, keeper)`` for each document that duplicates one with a larger id."""
    unresolved = materialize(compute_fingerprints(docs, polynomial), "fingerprints")
    duplicate_dfs = []
    while not duplicate_dfs or not unresolved.isEmpty():
        candidates = materialize(_find_duplicate_candidates(unresolved), "suspects")
        compared = materialize(
            _verify_candidates(docs, candidates, polynomial.chunk_bytes), "compared"
        )
        duplicate_dfs.append(compared.filter("equal").select("key", "keeper"))
        unresolved = compared.filter("NOT equal").select("key", "fingerprint")
    return reduce(DataFrame.union, duplicate_dfs)


def mark_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = (),
    polynomial: FingerprintConfig = FingerprintConfig(),
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept`` per row.

    Among rows with identical text, the one with the largest ``doc_id`` is marked as kept.
    """
    row_struct = F.struct("doc_id", *map(quoted, carry)).alias("row")
    row_no = F.monotonically_increasing_id().alias("row_no")
    rows = materialize(docs.select(document_key(), row_struct, row_no), "rows")
    members = rows.join(find_exact_duplicates(docs, polynomial), "key", "left")
    members = members.withColumn("keeper", F.coalesce("keeper", "key"))
    groups = members.groupBy("keeper").agg(
        F.count("*").alias("group_size"),
        F.expr("min(if(key = keeper, row_no, NULL))").alias("kept_row"),
    )
    dedup_cols = {
        "keep_id": F.col("keeper.doc_id"),
        "kept": F.col("row_no") == F.col("kept_row"),
    }
    marked = null_safe_join(members, groups, ["keeper"]).withColumns(dedup_cols)
    return unpack_row_struct(marked, ["keep_id", "group_size", "kept"])


def drop_exact_duplicates(
    docs: DataFrame, polynomial: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, with all their columns."""
    return exclude_documents(docs, find_exact_duplicates(docs, polynomial))
