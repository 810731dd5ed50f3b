"""Exact set membership over a known universe, using a Bloom filter cascade.

The first level holds the member keys. The second holds the first level's false positives from the
universe, the third holds the members that match the second, and so on until a level has no false
positives. A key in the universe is a member if it matches an odd number of consecutive levels,
starting from the first. Based on Larisch et al., *CRLite* (2017). Filters are built by aggregation
and probed with a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.literals import complex_literal
from staylens.llm.steps import materialize

# Minimum bits per level. This is cheap and lets the cascade terminate early for small sets.
MIN_BITS = 1024


def _bit_positions(key: Column, depth: int, n_hashes: int, n_bits: int) -> Column:
    seeds = complex_literal([f"{depth}:{i}" for i in range(n_hashes)], "array<string>")
    return F.transform(seeds, lambda seed: F.pmod(F.xxhash64(seed, key), F.lit(n_bits)))


@dataclass(frozen=True)
class _BloomLevel:
    depth: int
    n_hashes: int
    words: list[int]

    @classmethod
    def holding(
        cls, keys: DataFrame, n_keys: int, n_excluded: int, depth: int
    ) -> _BloomLevel:
        """Build a filter sized for about ``n_keys`` false positives, at a rate of at most 25%."""
        n_hashes = max(2, math.ceil(math.log2(max(n_excluded / n_keys, 1))))
        n_words = math.ceil(max(n_keys * n_hashes / math.log(2), MIN_BITS) / 64)
        bits = keys.select(
            F.explode(_bit_positions(F.col("key"), depth, n_hashes, 64 * n_words))
        )
        words = bits.groupBy(F.expr("col DIV 64")).agg(
            F.expr("bit_or(shiftleft(1L, col % 64))")
        )
        words_by_index = dict(words.collect())
        return cls(depth, n_hashes, [words_by_index.get(i, 0) for i in range(n_words)])

    def passes(self, key: Column) -> Column:
        words = complex_literal(self.words, "array<bigint>")
        return F.forall(
            _bit_positions(key, self.depth, self.n_hashes, 64 * len(self.words)),
            lambda pos: F.getbit(
                F.get(words, F.shiftright(pos, 6).cast("int")), pos % 64
            )
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter cascade using about 2-8 bytes per member, nearly regardless of universe size."""

    levels: Sequence[_BloomLevel]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade from two DataFrames, each with a non-null ``key`` column.

        The universe may contain duplicates and is only filtered. Only the distinct keys that pass
        the first level are anti-joined with ``members`` to find the false positives.
        """
        included = members.select("key")
        excluded = universe.select("key")
        n_included = included.count()
        n_excluded = excluded.count()
        levels = []
        while n_included:
            level = _BloomLevel.holding(included, n_included, n_excluded, len(levels))
            false_positives = excluded.filter(level.passes(F.col("key")))
            if not levels:
                false_positives = materialize(
                    false_positives.distinct(), "passed"
                ).join(included, "key", "left_anti")
            levels.append(level)
            included, excluded = (
                materialize(false_positives, "false-positives"),
                included,
            )
            n_included, n_excluded = included.count(), n_included
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for member and universe keys; others may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member
