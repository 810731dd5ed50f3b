"""Feature extraction for the two co-training views: text content and page metadata.

Each view consists of dense features between 0 and 1 (``shares``) and a set of hashed tokens.

- **Text content:** words, repetition ratios and character class frequencies.
- **Page metadata:** configured columns such as language and source, plus page statistics: length,
  line count, and average line and word length. This view uses no actual words or characters.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from staylens.functions.cells import quoted
from staylens.llm.steps import document_key
from staylens.llm.words import to_list_array, map_texts, hash_ngrams, hash_words

VIEWS = ("text", "page")
N_TOKENS = 2**15

_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    ".,",
    *string.punctuation,
)
_SYMBOLS = set(string.punctuation) - set(".,'\"-()")
_BYTE_CLASS_MASKS = np.array(
    [
        [chr(byte) in chars for chars in (*_CHAR_CLASSES, _SYMBOLS)]
        for byte in range(256)
    ]
)

# Page statistics are also bucketed on a log scale, with this many buckets per doubling.
_BUCKETS_PER_OCTAVE = np.array([1, 1, 1, 2, 6])
_BUCKETS_PER_MEASURE = 256

_SCHEMA = """text_shares array<float>, text_tokens array<smallint>,
    page_shares array<float>, page_tokens array<smallint>"""


def _repetition_ratios(words: np.ndarray) -> list[float]:
    """Return repetition ratios for the most frequent word, all words, bigrams and 4-grams."""
    n = max(len(words), 1)
    _, counts = np.unique(words, return_counts=True)
    ngram_hashes = (hash_ngrams(words, length) for length in (2, 4))
    repeat_counts = [
        len(words) - len(counts),
        *(len(ngrams) - len(np.unique(ngrams)) for ngrams in ngram_hashes),
    ]
    return [(counts.max(initial=1) - 1) / n, *(count / n for count in repeat_counts)]


def _featurize_texts(texts: pa.Array) -> list[pa.Array]:
    word_hashes = hash_words(texts)
    raw_bytes = texts.cast(pa.large_binary()).to_pylist()
    byte_counts = np.array(
        [np.bincount(np.frombuffer(b, np.uint8), minlength=256) for b in raw_bytes]
    )
    n_bytes = byte_counts.sum(axis=1).clip(1)
    n_lines = byte_counts[:, ord("\n")] + 1
    n_words = np.array([len(hashes) for hashes in word_hashes]).clip(1)

    char_features = np.sqrt(byte_counts / n_bytes[:, None] @ _BYTE_CLASS_MASKS)
    text_features = np.hstack(
        [char_features, [_repetition_ratios(hashes) for hashes in word_hashes]]
    )
    page_stats = np.column_stack(
        [n_bytes, n_words, n_lines, n_bytes / n_lines, n_bytes / n_words]
    )
    log_stats = np.log2(1 + page_stats)
    buckets = log_stats * _BUCKETS_PER_OCTAVE + _BUCKETS_PER_MEASURE * np.arange(
        page_stats.shape[1]
    )
    return [
        to_list_array(text_features.astype(np.float32)),
        to_list_array(
            [np.unique((hashes % N_TOKENS).astype(np.int16)) for hashes in word_hashes]
        ),
        to_list_array((log_stats / (log_stats + 8)).astype(np.float32)),
        to_list_array(buckets.astype(np.int16)),
    ]


def extract_document_features(
    docs: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    """Return each row's ``key`` and the dense features and hashed tokens of both views.

    Each column in ``metadata_cols`` is hashed to one token, using its value or, for numeric
    columns, its order of magnitude. Null is treated as a regular value.
    """
    tokens = []
    for name in metadata_cols:
        value = F.col(quoted(name))
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(F.log1p(F.abs(value.cast("double"))) / math.log(2))
        tokens.append(F.pmod(F.xxhash64(F.lit(name), value), F.lit(N_TOKENS)))
    metadata_tokens = F.array(*tokens).cast("array<smallint>").alias("declared")
    views = map_texts(
        docs.select(document_key(), metadata_tokens, "text"), _featurize_texts, _SCHEMA
    )
    return views.withColumn("page_tokens", F.concat("page_tokens", "declared")).drop(
        "declared"
    )
