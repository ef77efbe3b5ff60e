"""Removal of passages that an earlier document already has.

A passage is a window of ``window`` consecutive words. Each word covered by a window whose words
also occur, in the same order, in a document with a smaller id is removed.

Anchors come first: runs of 7 words, hashed only where their position modulo 7 is 0, 1 or 3.
These three residues are a difference cover: for any two positions some shift below 7 brings both
onto a residue of the cover, so two equal windows of 13 or more words always share an aligned
anchor. Only windows that hold an anchor found in several documents are then extended to their
full length and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelframe.llm import shelves
from reelframe.llm.words import Words, binary, doc_ids, string_slices

PERIOD, COVER, ANCHOR = 7, (0, 1, 3), 7


def _texts(table: pa.Table) -> Iterator[tuple[Words, np.ndarray]]:
    ids = doc_ids(table["doc_id"])
    for row, data, offsets in string_slices(table["text"]):
        yield Words(data, offsets), ids[row:row + len(offsets) - 1]


def _anchors(words: Words, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the anchors (bucket, then 32 bits of the hash) and the index of their first word."""
    keys, at = words.ngrams(ANCHOR, hashes)
    begins = np.repeat(words.first[:-1], words.counts)
    covered = np.isin((at - begins[at]) % PERIOD, COVER)
    keys, at = keys[covered], at[covered]
    return (shelves.bucket_of(keys, count) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF)), at


def _shared_locally(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest and the largest document id of each."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    runs = shelves.first_of_runs(keys)
    if not len(runs):
        return keys, ids, ids
    return keys[runs], np.minimum.reduceat(ids, runs), np.maximum.reduceat(ids, runs)


def _send_anchors(count: int):
    def send(table: pa.Table) -> pa.Table:
        keys, ids = [], []
        for words, docs in _texts(table):
            found, at = _anchors(words, words.hashes(), count)
            keys.append(found)
            ids.append(np.repeat(docs, words.counts)[at])
        keys, low, high = _shared_locally(np.concatenate(keys), np.concatenate(ids))
        cuts = list(shelves.cut_by_bucket(keys >> np.uint64(32)))
        short, several = keys.astype(np.uint32), (low != high).astype(np.uint8)
        return pa.table({
            "bucket": pa.array([b for b, _, _ in cuts], pa.int32()),
            "from_shelf": pa.array([table["shelf"][0].as_py()] * len(cuts), pa.int32()),
            "keys": pa.array([binary(short[i:j]) for _, i, j in cuts], pa.binary()),
            "several": pa.array([binary(np.packbits(several[i:j])) for _, i, j in cuts], pa.binary())})
    return send


def _answer_anchors(table: pa.Table) -> pa.Table:
    """For each shelf, which of its anchors occur in more than one document anywhere."""
    keys, row = shelves.joined(table["keys"], np.uint32)
    sizes = np.bincount(row, minlength=len(table))
    several = np.concatenate([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n)
                              for x, n in zip(table["several"], sizes)])
    _, index, times = np.unique(keys, return_inverse=True, return_counts=True)
    shared = (times + np.bincount(index, weights=several))[index] > 1
    ends = np.cumsum(sizes)
    found = [binary(keys[e - n:e][shared[e - n:e]]) for e, n in zip(ends, sizes)]
    return pa.table({"shelf": table["from_shelf"], "bucket": table["bucket"],
                     "keys": pa.array(found, pa.binary())})


def _send_windows(count: int, window: int):
    def send(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table) or not len(shared):
            return pa.table({"bucket": pa.array([], pa.int32()), "from_shelf": pa.array([], pa.int32()),
                             "keys": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())})
        short, row = shelves.joined(shared["keys"], np.uint32)
        anchors = np.sort((shared["bucket"].to_numpy().astype(np.uint64)[row] << np.uint64(32)) | short)
        keys, ids = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for words, docs in _texts(table):
            hashes = words.hashes()
            found, at = _anchors(words, hashes, count)
            hit = np.zeros(len(hashes) + 1, np.int64)
            if len(anchors):
                place = np.minimum(np.searchsorted(anchors, found), len(anchors) - 1)
                hit[at[anchors[place] == found] + 1] = 1
            hit = np.cumsum(hit)
            full, at = words.ngrams(window, hashes)
            near = hit[at + window - ANCHOR + 1] > hit[at]
            keys.append(full[near])
            ids.append(np.repeat(docs, words.counts)[at[near]])
        keys, low, _ = _shared_locally(np.concatenate(keys), np.concatenate(ids))
        cuts = list(shelves.cut_by_bucket(shelves.bucket_of(keys, count)))
        return pa.table({
            "bucket": pa.array([b for b, _, _ in cuts], pa.int32()),
            "from_shelf": pa.array([table["shelf"][0].as_py()] * len(cuts), pa.int32()),
            "keys": pa.array([binary(keys[i:j]) for _, i, j in cuts], pa.binary()),
            "ids": pa.array([binary(low[i:j]) for _, i, j in cuts], pa.binary())})
    return send


def _answer_windows(table: pa.Table) -> pa.Table:
    """For each shelf, its windows that a smaller document id elsewhere has."""
    keys, row = shelves.joined(table["keys"], np.uint64)
    ids, _ = shelves.joined(table["ids"], np.int64)
    distinct, index = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), 2**63 - 1, np.int64)
    np.minimum.at(least, index, ids)
    earlier = least[index] < ids
    ends = np.cumsum(np.bincount(row, minlength=len(table)))
    starts = np.r_[0, ends[:-1]]
    return pa.table({"shelf": table["from_shelf"],
                     "keys": pa.array([binary(keys[i:j][earlier[i:j]]) for i, j in zip(starts, ends)], pa.binary())})


def _remove(window: int, with_text: bool):
    def remove(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        known = np.sort(shelves.joined(elsewhere["keys"], np.uint64)[0])
        parts, keys, ids = [], [], []
        for words, docs in _texts(table):
            found, at = words.ngrams(window, words.hashes())
            parts.append((words, at))
            keys.append(found)
            ids.append(np.repeat(docs, words.counts)[at])
        keys, ids = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (keys, ids))
        order = np.argsort(keys, kind="stable")
        runs = shelves.first_of_runs(keys[order])
        repeated = np.zeros(len(keys), bool)
        if len(runs):
            least = np.repeat(np.minimum.reduceat(ids[order], runs), np.diff(np.r_[runs, len(keys)]))
            repeated[order] = ids[order] > least
        if len(known):
            repeated |= known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
        n_words, n_removed, digests, texts, done = [], [], [], [], 0
        for words, at in parts:
            cover = np.zeros(len(words.starts) + 1, np.int64)
            begins = at[repeated[done:done + len(at)]]
            done += len(at)
            cover[begins] += 1
            cover[begins + window] -= 1
            gone = np.cumsum(cover)[:-1] > 0
            n_words.append(words.counts)
            n_removed.append(np.diff(np.r_[0, np.cumsum(gone)][words.first]))
            for text in kept_texts(words, ~gone):
                digests.append(hashlib.sha256(text).hexdigest())
                if with_text:
                    texts.append(text.decode())
        out = {"doc_id": table["doc_id"], "n_words": pa.array(np.concatenate(n_words or [[]]), pa.int64()),
               "n_removed": pa.array(np.concatenate(n_removed or [[]]), pa.int64()),
               "kept_sha256": pa.array(digests, pa.string())}
        return pa.table(out | ({"kept_text": pa.array(texts, pa.string())} if with_text else {}))
    return remove


def kept_texts(words: Words, keep: np.ndarray) -> Iterator[bytes]:
    """The kept words of each text, joined by one space."""
    data, space = words.data.copy(), words.space
    data[space] = 0x20
    stay = np.zeros(len(data), bool)
    if len(words.starts):
        stay[words.starts[0]:] = np.repeat(keep, np.diff(np.r_[words.starts, len(data)]))
    stay[1:] &= ~(space[1:] & space[:-1])
    ends = np.r_[0, np.cumsum(stay)][words.offsets]
    # A text may start with a separator that follows the last word of the text before it.
    out = data[stay].tobytes()
    for low, high in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield out[low:high].strip(b" ")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13, with_text: bool = False,
                             shelf_bytes: int = shelves.SHELF_BYTES) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and, if asked
    for, ``kept_text``.

    Windows are judged on the input, not on what is left. Null and empty texts have no words. Of
    rows with the same id none removes from the other; a null id counts as the smallest. Other
    columns are ignored. ``window`` must be at least 13, as shorter windows may share no anchor.
    """
    if window < ANCHOR + PERIOD - 1:
        raise ValueError(f"window must be at least {ANCHOR + PERIOD - 1} words")
    shelved, count = shelves.shelve(docs, id_col, text_col, shelf_bytes)
    by_shelf = shelved.groupBy("shelf")
    shared = (by_shelf.applyInArrow(_send_anchors(count), "bucket int, from_shelf int, keys binary, several binary")
              .groupBy("bucket").applyInArrow(_answer_anchors, "shelf int, bucket int, keys binary"))
    repeated = (by_shelf.cogroup(shared.groupBy("shelf"))
                .applyInArrow(_send_windows(count, window), "bucket int, from_shelf int, keys binary, ids binary")
                .groupBy("bucket").applyInArrow(_answer_windows, "shelf int, keys binary"))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return by_shelf.cogroup(repeated.groupBy("shelf")).applyInArrow(_remove(window, with_text), schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of 13 words from earlier documents?"""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
