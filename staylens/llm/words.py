"""Tokenize, count and hash words. Words are delimited by spaces and U+0009 to U+000D."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from staylens.llm.steps import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Batch functions use about 20 bytes of memory per byte of text, so batches are sliced to this size.
_BYTES_PER_SLICE = 2 * 2**20

# The multipliers of the SplitMix64 mixing function.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def word_count(column: str = "text") -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD_PATTERN)).cast("long")


def token_count(tokenizer_file: str, column: str = "text") -> Column:
    """Return the number of tokens according to a ``tokenizers`` JSON file, or 0 for null.

    The file is read on the driver and shipped with the job. Special tokens count as ordinary text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            encoded = (
                tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            yield pa.array(list(map(len, encoded)), pa.int64())

    return count_tokens(text_or_empty(column))


def map_texts(
    df: DataFrame, transform_fn: Callable[[pa.Array], Sequence[pa.Array]], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``transform_fn`` computes from it.

    ``transform_fn`` receives complete texts, a few megabytes at a time, with nulls as empty strings.
    """
    passthrough_schema = df.drop("text").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    output_cols = output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = (
                pc.binary_length(batch["text"]).to_numpy().cumsum() // _BYTES_PER_SLICE
            )
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start, end in pairwise([*starts, len(batch)]):
                *passthrough_arrays, texts = batch.take(np.arange(start, end)).columns
                yield pa.record_batch(
                    [*passthrough_arrays, *transform_fn(texts)], output_cols
                )

    return df.select(
        *passthrough_schema.names, text_or_empty().alias("text")
    ).mapInArrow(map_batches, output_schema)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's ASCII-lowercased words, in order."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    word_offsets = np.concatenate([[0], is_word.cumsum()])
    return np.split(
        hashes[codes[is_word]], word_offsets[tokens.offsets.to_numpy()[1:-1]]
    )


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each word n-gram. Fewer than ``n`` words give one hash, and empty input gives none."""
    n_ngrams = max(len(word_hashes) - n + 1, min(len(word_hashes), 1))
    hashes = np.zeros(n_ngrams, np.uint64)
    for position in range(min(n, len(word_hashes))):
        hashes ^= word_hashes[position : position + n_ngrams]
        for multiplier in _HASH_MULTIPLIERS:
            hashes *= multiplier
            hashes ^= hashes >> np.uint64(31)
    return hashes


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Convert NumPy arrays of the same dtype to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
