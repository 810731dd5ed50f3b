"""Represent documents as sets of word n-grams, split into segments by a global n-gram ordering."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from staylens.llm.words import to_list_array, map_texts, hash_ngrams, hash_words

PARITY_WORDS = 4

_SCHEMA = (
    "n bigint, segments array<array<bigint>>, set_hash binary, parity array<bigint>"
)


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * PARITY_WORDS
    counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(counts & 1).view(np.int64)


def _shingle_texts(texts: pa.Array, n_words: int, n_fragments: int) -> list[pa.Array]:
    shingle_sets = [
        np.unique(hash_ngrams(words, n_words)) for words in hash_words(texts)
    ]
    pivots = np.array([2**64 * i // n_fragments for i in range(n_fragments)], np.uint64)
    set_offsets = np.cumsum([0, *map(len, shingle_sets)])
    segment_offsets = [
        start + shingles.searchsorted(pivots)
        for start, shingles in zip(set_offsets, shingle_sets)
    ]
    segments = pa.ListArray.from_arrays(
        np.concatenate([*segment_offsets, set_offsets[-1:]]).astype(np.int32),
        np.concatenate(shingle_sets).view(np.int64),
    )
    return [
        pa.array(np.diff(set_offsets)),
        pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1, dtype=np.int32) * n_fragments, segments
        ),
        pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
        ),
        to_list_array([_parity_bitmap(shingles) for shingles in shingle_sets]),
    ]


def build_shingle_sets(docs: DataFrame, n_words: int, n_fragments: int) -> DataFrame:
    """Replace ``text`` with its set of distinct shingles, each a 64-bit hash of ``n_words`` words.

    Shingles are globally ordered by hash, so equal-width hash ranges give balanced fragments.

    - ``n``: the number of distinct shingles.
    - ``segments``: the shingles that fall in each fragment.
    - ``set_hash``: a 128-bit fingerprint of the set.
    - ``parity``: a bitmap in which each shingle flips one bit. The Hamming distance between two
      bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    return map_texts(
        docs, partial(_shingle_texts, n_words=n_words, n_fragments=n_fragments), _SCHEMA
    )
