"""Arrays and tables as single binary cells, in which one stage's tasks hand them to the next."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import Any

import pyarrow as pa

_SIZE_BYTES = 8


def pack(value: object) -> bytes:
    plain = pickle.dumps(value)
    return len(plain).to_bytes(_SIZE_BYTES) + pa.compress(plain, "zstd", asbytes=True)


def unpack(parcel: bytes) -> Any:
    size = int.from_bytes(parcel[:_SIZE_BYTES])
    return pickle.loads(pa.decompress(parcel[_SIZE_BYTES:], size, "zstd", asbytes=True))


def single_row_batch(**cells: int | str | bytes) -> pa.RecordBatch:
    """A batch of one row. Whole numbers become ``bigint``."""
    return pa.RecordBatch.from_pylist([cells])


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches, copied out one at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(cell.as_py() for cell in row)
