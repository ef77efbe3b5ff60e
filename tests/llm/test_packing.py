"""Packing: every id lies in one piece, and sequences have no gaps."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelframe.llm.byte_pairs import read_definition
from reelframe.llm.packing import pack_documents, pack_lengths


@pytest.mark.parametrize("capacity", [8, 100, 2048])
@pytest.mark.parametrize("count", [0, 1, 7, 2000])
def test_pieces_cover_documents_and_fill_sequences(capacity, count):
    lengths = np.maximum(1, np.random.default_rng(count).lognormal(np.log(capacity / 4), 1.3, count).astype(np.int64))
    pieces = pack_lengths(lengths, capacity)
    documents, sequences = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in zip(*(pieces[c].tolist() for c in ("doc", "start", "length", "sequence", "offset"))):
        documents[doc].append((start, length))
        sequences[sequence].append((offset, length))
    for parts, total in [*((documents[k], n) for k, n in enumerate(lengths)), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == total if total is not None else at == capacity or at < capacity and at.bit_count() == 1
    assert sum(sum(n for _, n in s) < capacity for s in sequences.values()) <= capacity.bit_length()


def test_most_documents_of_a_class_stay_whole():
    lengths = np.random.default_rng(2).integers(20, 2000, 5000)
    pieces = pack_lengths(lengths, 2048)
    assert len(pieces["doc"]) <= len(lengths) + lengths.sum() / 2048 + 40  # one cut a sequence


def test_pieces_hold_the_ids_of_the_library(spark):
    rng = random.Random(7)
    # Made up for the test: pieces at which tokenizers split, and characters that few texts hold.
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "a", "Word", "don't", "'s", "'sad", "é", "漢", "12", "3d", "(b)", "?!", "<|endoftext|>",
             "\0", "\U0001f600", "\r\n", ", ", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(800)] + [None, "", "long " * 9000, "a", "a"]
    rows = [(k if k else None, text, "x") for k, text in enumerate(texts)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    got = pack_documents(docs, read_definition(None, "byte_bpe_50k.json"), capacity=64).collect()
    ids, filled = defaultdict(list), defaultdict(int)
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids)
        ids[r.doc_id] += r.ids
        filled[r.sequence_id] += r.length
    assert set(ids) == {k for k, _, _ in rows}
    for k, text, _ in rows:
        assert ids[k] == library.encode(text or "", add_special_tokens=False).ids + [1]
    assert all(r.doc_tokens == len(ids[r.doc_id]) for r in got)
    assert all(n == 64 or n < 64 and n.bit_count() == 1 for n in filled.values())
    assert pack_documents(docs.limit(0), read_definition(None, "byte_bpe_50k.json")).count() == 0
