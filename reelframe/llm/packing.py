"""Packing of token ids into sequences of a fixed capacity, by classes of length.

Documents are classed by the reciprocal of the capacity they fill: class ``k`` holds lengths above
``capacity / (k + 1)`` and up to ``capacity / k``. A sequence of class ``k`` takes ``k`` whole
documents and is filled up with the start of one more; the rest of that document falls into the
same class or a later one. Every task packs the documents it reads by itself, so no id is
shuffled, and what a task leaves over, less than one sequence, is cut at powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.byte_pairs import read_definition
from reelframe.llm.units import unit_encoder

#: Classes by length; shorter documents are laid end to end.
CLASSES = 16
#: Characters encoded at a time, and ids that are packed together.
_SLICE_CHARS, _WINDOW_IDS = 4_000_000, 8_000_000


def pack_lengths(lengths: np.ndarray, capacity: int, classes: int = CLASSES) -> dict[str, np.ndarray]:
    """The pieces of documents of these ``lengths``: ``doc`` (its index), ``start``, ``length``,
    ``sequence`` (from 0) and ``offset``.

    Sequences are full but for the last ones, whose lengths are different powers of two.
    """
    pieces, sequences = [], 0

    def lay(doc: np.ndarray, start: np.ndarray, length: np.ndarray, sequence: np.ndarray, offset: np.ndarray) -> None:
        pieces.append(np.stack([doc, start, length, sequence, offset]))

    # Whole sequences of long documents.
    full = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    lay(doc, nth * capacity, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), np.int64))
    sequences += len(doc)

    # What is left to place: document, start and length.
    left = np.stack([np.arange(len(lengths)), full * capacity, lengths - full * capacity])
    left = left[:, left[2] > 0]
    for k in range(1, classes + 1):
        while True:
            mine = np.flatnonzero((left[2] * (k + 1) > capacity) & (left[2] * k <= capacity))
            count = len(mine) // (k + 1)
            if not count:
                break
            taken = mine[:count * (k + 1)].reshape(count, k + 1)
            doc, start, length = left[:, taken]
            length[:, k] = capacity - length[:, :k].sum(1)
            number = np.repeat(np.arange(sequences, sequences + count), k + 1).reshape(count, k + 1)
            some = length > 0
            lay(doc[some], start[some], length[some], number[some], (np.cumsum(length, 1) - length)[some])
            sequences += count
            left[1, taken[:, k]] += length[:, k]
            left[2, taken[:, k]] -= length[:, k]
            left = np.delete(left, taken[:, :k].ravel(), axis=1)

    # Short documents and the few left in each class, end to end.
    ends = np.cumsum(left[2])
    total = int(ends[-1]) if len(ends) else 0
    rest, cuts = total % capacity, list(range(0, total + 1, capacity))
    for power in range(rest.bit_length() - 1, -1, -1):
        if rest >> power & 1:
            cuts.append(cuts[-1] + (1 << power))
    cuts = np.array(cuts)
    bounds = np.union1d(cuts, ends)
    low, length = bounds[:-1], np.diff(bounds)
    item, sequence = np.searchsorted(ends, low, "right"), np.searchsorted(cuts, low, "right") - 1
    lay(left[0, item], left[1, item] + low - (ends - left[2])[item], length, sequences + sequence, low - cuts[sequence])
    return dict(zip(("doc", "start", "length", "sequence", "offset"), np.concatenate(pieces, 1)))


def _windows(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Documents to pack together: their names, all their token ids, and where each one's end."""
    encoder = unit_encoder(definition)
    names, tokens, ends, size = [], [], [], 0
    for batch in batches:
        low = 0
        lengths = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
        while low < len(batch):
            before = int(lengths[low - 1]) if low else 0
            high = max(low + 1, int(np.searchsorted(lengths, before + _SLICE_CHARS, "right")))
            ids, stops = encoder.encode(batch.column(1).slice(low, high - low))
            tokens.append(np.insert(ids, stops, end_id))
            ends.append(stops + np.arange(1, len(stops) + 1) + size)
            names.append(batch.column(0).slice(low, high - low))
            size += len(tokens[-1])
            low = high
            if size >= _WINDOW_IDS:
                yield pa.concat_arrays(names), np.concatenate(tokens), np.concatenate(ends)
                names, tokens, ends, size = [], [], [], 0
    if names:
        yield pa.concat_arrays(names), np.concatenate(tokens), np.concatenate(ends)


def _pack(definition: str, capacity: int, end_id: int, classes: int, checksums: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead = TaskContext.get().partitionId() << 40
        for names, tokens, ends in _windows(batches, definition, end_id):
            starts = np.r_[0, ends[:-1]]
            lengths = ends - starts
            pieces = pack_lengths(lengths, capacity, classes)
            doc, size = pieces["doc"], pieces["length"]
            at = starts[doc] + pieces["start"]
            out = {"doc_id": names.take(pa.array(doc)), "start": pa.array(pieces["start"]), "length": pa.array(size),
                   "doc_tokens": pa.array(lengths[doc]), "sequence_id": pa.array(pieces["sequence"] + ahead),
                   "offset": pa.array(pieces["offset"])}
            ahead += int(pieces["sequence"].max()) + 1
            if checksums:
                tokens = tokens.astype("<u4", copy=False)
                out["ids_crc32"] = pa.array([zlib.crc32(tokens[i:i + n]) for i, n in zip(at.tolist(), size.tolist())], pa.int64())
                yield pa.record_batch(out)
                continue
            order = np.repeat(at - (np.cumsum(size) - size), size) + np.arange(len(tokens))
            out["ids"] = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(size)], pa.int32()), pa.array(tokens[order], pa.int32()))
            yield pa.record_batch(out)
    return pack


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text", classes: int = CLASSES, checksums: bool = False) -> DataFrame:
    """Every piece of every document: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids``.

    A document is its text's ids by the byte-level tokenizer ``definition``, then ``end_id``; null
    and empty texts are that id alone. Pieces fill a sequence without gaps. Of the documents that a task packs
    together, only the last sequences are shorter than ``capacity``, each as long as a power of
    two. Ids may be null or repeat: each row is packed as a document of its own. Other columns are
    ignored. An empty table has no pieces. With ``checksums``, ``ids_crc32`` replaces ``ids``.

    Sequences are numbered by task. Read ``docs`` from stored files, so that a task that runs
    again after a loss finds the same rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    return rows.mapInArrow(_pack(definition, capacity, end_id, classes, checksums),
                           schema + ("ids_crc32 long" if checksums else "ids array<int>"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 ids, with a checksum of its ids."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          read_definition(tokenizer_dir, "byte_bpe_50k.json"), checksums=True)
