"""Vectorised hashing of the words of many texts at once.

Words are the runs of characters other than space and ``\\x09-\\x0D``. Those separators are single
bytes that never occur inside another UTF-8 character, so all work is done on the UTF-8 bytes of
an Arrow string column without making one Python object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; one longer text forms a slice of its own.
SLICE_BYTES = 1_000_000

#: Words of this many bytes are hashed one by one: powers of one base confuse some long regular words.
LONG_WORD = 256

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[_SPACE] = 0
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers: tuple[np.ndarray, np.ndarray] | None = None


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        pair = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            row = np.full(size, base, dtype=np.uint64)
            row[0] = 1
            pair.append(np.multiply.accumulate(row))
        _powers = (pair[0], pair[1])
    return _powers[0][:n], _powers[1][:n]


class Words:
    """The words of a run of texts: where each starts, and how many each text has."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.space = _SPACE[data]
        begins = ~self.space
        begins[1:] &= self.space[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        begins[inner] = ~self.space[inner]
        self.starts = np.flatnonzero(begins)
        #: Index of the first word of each text, and the end.
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` ignores the case of A-Z."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        up, down = powers(len(self.data))
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data]
        values *= up
        found = mix(np.add.reduceat(values, self.starts) * down[self.starts])
        ends = np.r_[self.starts[1:], len(self.data)]
        for k in np.flatnonzero(ends - self.starts >= LONG_WORD).tolist():
            word = self.data[self.starts[k]:ends[k]].tobytes().rstrip(b" \t\n\x0b\x0c\r")
            if len(word) >= LONG_WORD:
                digest = hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest()
                found[k] = int.from_bytes(digest, "little")
        return found

    def ngrams(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words inside one text, and the index of each first word."""
        total = len(hashes) - n + 1
        if total <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        mixed = np.zeros(total, np.uint64)
        for k in range(n):
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            mixed += hashes[k:k + total]
        inside = np.ones(total, dtype=bool)
        for k in range(1, n):
            cut = self.first[1:-1] - k
            inside[cut[(cut >= 0) & (cut < total)]] = False
        at = np.flatnonzero(inside)
        return mix(mixed[at]), at


def string_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column: index of the first row, UTF-8 bytes, and text offsets.

    A null counts as an empty text.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        if not pa.types.is_large_string(chunk.type):
            chunk = chunk.cast(pa.large_string())
        if chunk.null_count:
            chunk = chunk.fill_null("")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        low = 0
        while low < len(chunk):
            high = int(np.searchsorted(ends, ends[low] + SLICE_BYTES, "right")) - 1
            high = min(max(high, low + 1), len(chunk))
            yield row + low, raw[ends[low]:ends[high]], ends[low:high + 1] - ends[low]
            low = high
        row += len(chunk)


def doc_ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An id column as int64; null becomes the smallest value, which sorts first."""
    filled = column.cast(pa.int64()).fill_null(-2**63)
    return filled.to_numpy() if isinstance(filled, pa.ChunkedArray) else filled.to_numpy(zero_copy_only=False)


def binary(array: np.ndarray) -> bytes:
    return np.ascontiguousarray(array).tobytes()
