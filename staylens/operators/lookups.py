"""Joins to lookup tables of any size, with handling for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.cells import quoted

MAX_BROADCAST_BYTES = 64 * 2**20

# Count and size limits for the entries broadcast from a table too large to broadcast in full.
MAX_FREQUENT_KEYS = 8192
MAX_FREQUENT_ENTRY_BYTES = MAX_BROADCAST_BYTES // MAX_FREQUENT_KEYS

# In a batch job, Spark splits a salted key further if it is still too large.
N_SALTS = 8

_ROW_OVERHEAD_BYTES = 48


def _estimate_row_bytes(columns: Sequence[str]) -> Column:
    return (
        F.octet_length(F.to_json(F.struct(*map(quoted, columns)))) + _ROW_OVERHEAD_BYTES
    )


def estimate_size_bytes(*columns: str) -> Column:
    """Return an aggregate that conservatively estimates the columns' size in a hash table."""
    return F.zeroifnull(F.sum(_estimate_row_bytes(columns)))


def estimate_max_bytes(df: DataFrame, max_rows: int) -> int:
    """Estimate the hash table size of up to ``max_rows`` numeric rows, without running a job."""
    return max_rows * (8 * len(df.columns) + _ROW_OVERHEAD_BYTES)


def is_broadcastable(size_bytes: int) -> bool:
    return size_bytes <= MAX_BROADCAST_BYTES


def _salted_join(
    rows: DataFrame, lookup: DataFrame, frequent_entries: DataFrame, on: list[str]
) -> DataFrame:
    """Left-join in one pass and one shuffle, salting keys so that none is confined to one task.

    Rows with a frequent or null key are resolved before the shuffle, and get a per-partition salt
    that matches no lookup entry. All other keys, matched or not, are spread over ``N_SALTS`` tasks.
    """
    entry = F.struct(*map(quoted, lookup.columns))
    small_entries = frequent_entries.filter(
        _estimate_row_bytes(lookup.columns) <= MAX_FREQUENT_ENTRY_BYTES
    )
    broadcast_lookup = small_entries.limit(MAX_FREQUENT_KEYS).select(
        *on, entry.alias("_near")
    )
    salts = F.expr(f"explode(sequence(0, {N_SALTS - 1})) AS _salt")
    salted_lookup = lookup.select(*on, salts, entry.alias("_far"))

    is_resolved = " OR ".join(["_near IS NOT NULL", *(f"{key} IS NULL" for key in on)])
    salt = F.expr(f"if({is_resolved}, _task + {N_SALTS}, _task % {N_SALTS})")
    joined = (
        rows.join(F.broadcast(broadcast_lookup), on, "left")
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_salt", salt)
        .join(salted_lookup, [*on, "_salt"], "left")
    )
    matched_entry = F.coalesce("_near", "_far")
    return joined.select(
        *on,
        *(quoted(name) for name in rows.columns if name not in on),
        *(matched_entry[name].alias(name) for name in lookup.columns if name not in on),
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    lookup_bytes: int | None = None,
    frequent_key_filter: str = "false",
) -> DataFrame:
    """Left-join ``rows``, in one lazy pass, to a lookup table with unique join keys.

    The table's size is estimated unless ``lookup_bytes`` is given. A small table is broadcast in
    full. A larger one uses a salted join, broadcasting only entries that match the SQL predicate
    ``frequent_key_filter``.
    """
    on = list(on)
    if lookup_bytes is None:
        lookup_bytes = lookup.agg(estimate_size_bytes(*lookup.columns)).first()[0]
    if is_broadcastable(lookup_bytes):
        return rows.join(F.broadcast(lookup), on, "left")
    return _salted_join(rows, lookup, lookup.filter(frequent_key_filter), on)
