"""Documents dealt onto shelves, and hashes compared across shelves without moving the texts.

A shelf is a bounded group of documents that one task reads at a time. To find hashes that occur
on several shelves, each shelf sends every distinct hash once, in a packed array, to the bucket
that owns its range of hash values, and the bucket answers the shelves. A hash that a third of
all documents share thus travels once per shelf, never once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text on one shelf. Larger shelves send fewer repeats, smaller ones need less memory.
SHELF_BYTES = 4_000_000
_CODEC, _TEXT_CODEC = pa.Codec("zstd", compression_level=1), pa.Codec("zstd", compression_level=3)


def shelve(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           shelf_bytes: int = SHELF_BYTES) -> tuple[DataFrame, int]:
    """``(shelf, doc_id, text)`` and the number of shelves, which follows the total text length."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-total // shelf_bytes))
    return rows.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int").alias("shelf"),
                       "doc_id", "text"), count


def bucket_of(hashes: np.ndarray, count: int) -> np.ndarray:
    """The bucket (0 to ``count`` - 1) of each hash; grows with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)


def cut_by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of equal values in a sorted array of buckets: ``(bucket, low, high)``."""
    if len(buckets):
        cuts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True])
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield int(buckets[low]), low, high


def joined(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The packed arrays of a binary column in one array, and the row that each value is from."""
    parts = [np.frombuffer(x, dtype) for x in column.to_pylist()]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return (np.concatenate(parts) if parts else np.empty(0, dtype)), np.repeat(np.arange(len(parts)), sizes)


def squeezed(values: np.ndarray, ordered: bool = False) -> bytes:
    """The numbers in little space: high bytes, which mostly agree, side by side; steps between ``ordered`` ones."""
    steps = np.diff(values, prepend=values.dtype.type(0)) if ordered else values
    planes = np.ascontiguousarray(steps).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return np.uint32(len(values)).tobytes() + _CODEC.compress(planes.tobytes(), asbytes=True)


def unsqueezed(raw: bytes, dtype, ordered: bool = False) -> np.ndarray:
    """The numbers that :func:`squeezed` packed."""
    count, size = int(np.frombuffer(raw, np.uint32, 1)[0]), np.dtype(dtype).itemsize
    planes = np.frombuffer(_CODEC.decompress(raw[4:], count * size, asbytes=True), np.uint8).reshape(size, count)
    values = np.ascontiguousarray(planes.T).view(dtype).reshape(count)
    return np.cumsum(values, dtype=dtype) if ordered else values


def squeezed_text(text: bytes) -> bytes:
    return _TEXT_CODEC.compress(text, asbytes=True)


def unsqueezed_text(raw: bytes, size: int) -> bytes:
    return _TEXT_CODEC.decompress(raw, size, asbytes=True)


def first_of_runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts in a sorted array."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.empty(0, np.int64)
