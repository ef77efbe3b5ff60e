"""Byte-level BPE encoding and decoding of whole texts, with a lexicon of frequent words.

One pass counts the words of all texts. The most frequent are encoded once and compiled into a
minimal acyclic transducer that every task maps into memory. Words it doesn't hold are merged by
the tokenizer itself, each distinct one once and many in one call. A word here is a run without
white space, with the space before it.
"""

from __future__ import annotations

import hashlib
import functools
import json
import os
import re
import struct
import tempfile
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelframe.llm.lexicon import Lexicon, compile_lexicon

#: Words in the lexicon at most: a few megabytes.
LEXICON_WORDS = 65_536
#: Characters encoded at a time, and words that a task remembers before it starts anew.
_SLICE_CHARS, _MEMORY = 500_000, 700_000
#: Words that the tokenizer encodes in one text.
_JOINED = 1000
#: Marks that often end a word.
_MARKS = ".,;:!?"

_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | set(map(chr, range(0x2000, 0x200B)))
_WORD = re.compile(rf" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, and the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def plain_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_joined(tokenizer: Tokenizer, words: list[str], widths: list[int], lengths: np.ndarray, glue: str = "") -> list[bytes]:
    """The ids of each word as little-endian 32-bit integers, many words being encoded as one text.

    ``widths`` are the bytes of each word and ``lengths`` the bytes that each id stands for, which
    tell where a word's ids end. No token may reach across two words.
    """
    out: list[bytes] = []
    starts = range(0, len(words), _JOINED)
    found = tokenizer.encode_batch_fast([glue.join(words[k:k + _JOINED]) for k in starts], add_special_tokens=False)
    for k, text in zip(starts, found):
        ids = np.array(text.ids, "<u4")
        ends, wanted = np.cumsum(lengths[ids]), np.cumsum(widths[k:k + _JOINED])
        cuts = np.searchsorted(ends, wanted) + 1
        if len(ids) != cuts[-1] or (ends[cuts - 1] != wanted).any():
            raise ValueError("the tokenizer joined two words")
        raw, cuts = ids.tobytes(), (4 * cuts).tolist()
        out += [raw[low:high] for low, high in zip([0, *cuts], cuts)]
    return out


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class Vocabulary:
    """A byte-level BPE vocabulary: exact encoding of words, and decoding of ids."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, before = spec["model"], spec["pre_tokenizer"]
        if (spec["normalizer"], model["type"], before["type"], before["add_prefix_space"], before["use_regex"]) != (
                None, "BPE", "ByteLevel", False, True) or model.get("unk_token") or model.get("ignore_merges"):
            raise ValueError("only a plain byte-level BPE vocabulary is supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in white space or word borders are not supported")
        ids = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        letters = byte_letters()
        size = max([*ids.values(), *self.added.values()]) + 1
        raw = [b""] * size
        for token, number in ids.items():
            raw[number] = bytes(letters[c] for c in token)
        for token, number in self.added.items():
            raw[number] = token.encode()
        self.lengths = np.fromiter(map(len, raw), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.tokenizer = plain_tokenizer(definition)
        self.letter_of = {byte: letter for letter, byte in letters.items()}

    def merge_stem(self, stem: str) -> bytes:
        """The ids of a run of ASCII letters, which may have one space before it."""
        letters = self.letter_of[0x20] + stem[1:] if stem[0] == " " else stem
        ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as bytes; no word may hold the string of an added token."""
        spaced = [k for k, w in enumerate(words) if w[0] == " " and len(w) > 1 and w[1] not in _SPACES]
        others = sorted(set(range(len(words))).difference(spaced))
        out = [b""] * len(words)
        run = [words[k] for k in spaced]
        for k, ids in zip(spaced, encode_joined(self.tokenizer, run, [len(w.encode()) for w in run], self.lengths)):
            out[k] = ids
        for k, text in zip(others, self.tokenizer.encode_batch_fast([words[k] for k in others], add_special_tokens=False)):
            out[k] = id_bytes(text.ids)
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, added tokens included; bytes that form no character become U+FFFD."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)
        return self.bytes[at].tobytes().decode("utf-8", "replace")


class Encoder:
    """Encodes texts, looking words up in a lexicon first and merging the rest."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.known: dict[str, bytes] = {}
        # Letters and the marks after them are never merged, so each is encoded once.
        self.stems: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = self.vocabulary.cut
        words = []
        for text in texts:
            pieces = cut.split(text) if cut is not None and cut.search(text) else [text]
            # Added tokens are the odd pieces; a NUL, which starts no other entry, marks them.
            words.append([w for k, piece in enumerate(pieces)
                          for w in (["\0added" + piece] if k % 2 else _WORD.findall(piece))])
        if len(self.known) > _MEMORY:
            self.known.clear()
        self._learn([w for w in set().union(*words) if w not in self.known])
        return [b"".join(map(self.known.__getitem__, row)) for row in words]

    def _learn(self, words: list[str]) -> None:
        numbers = self.lexicon.numbers([w.encode() for w in words]) if self.lexicon else np.full(len(words), -1)
        unseen = []
        for word, number in zip(words, numbers.tolist()):
            if number >= 0:
                self.known[word] = self.lexicon.ids_of(number).astype("<u4").tobytes()
            elif word.startswith("\0added") and word[6:] in self.vocabulary.added:
                self.known[word] = id_bytes([self.vocabulary.added[word[6:]]])
            else:
                stem = word.rstrip(_MARKS)
                if stem.isascii() and stem.removeprefix(" ").isalpha():
                    self.known[word] = self._stem(stem) + self._mark(word[len(stem):])
                else:
                    unseen.append(word)
        self.known.update(zip(unseen, self.vocabulary.encode_words(unseen)))

    def _stem(self, stem: str) -> bytes:
        if stem not in self.stems:
            if len(self.stems) > _MEMORY:
                self.stems.clear()
            self.stems[stem] = self.vocabulary.merge_stem(stem)
        return self.stems[stem]

    def _mark(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = self.vocabulary.encode_words([marks])[0]
        return self.marks[marks]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, lexicon: str) -> Encoder:
    """The encoder of this worker process, which later tasks find with all the words it knows."""
    return Encoder(Vocabulary(definition), Lexicon(lexicon))


def _slices(column: pa.Array) -> Iterator[list[str]]:
    """Runs of texts of a bounded total length; null counts as empty."""
    rows, size = [], 0
    for text in column:
        rows.append(text.as_py() or "")
        size += len(rows[-1])
        if size > _SLICE_CHARS:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for texts in _slices(batch.column(0)):
            for text in texts:
                counts.update(_WORD.findall(text))
            if len(counts) > _MEMORY:
                yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "times": pa.array(counts.values(), pa.int64())})
                counts.clear()
    yield pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "times": pa.array(counts.values(), pa.int64())})


def build_lexicon(docs: DataFrame, text_col: str, vocabulary: Vocabulary, size: int) -> str:
    """Compile the ``size`` most frequent words of all texts and give every executor the file,
    whose name is returned."""
    counted = docs.select(text_col).mapInArrow(_count_words, "word string, times long")
    frequent = (counted.groupBy("word").agg(F.sum("times").alias("times")).where("times > 1 AND length(word) <= 64")
                .where(~F.col("word").contains("\0")).orderBy(F.desc("times"), "word").limit(size).toArrow())
    folder = tempfile.mkdtemp(prefix="lexicon-")
    path = os.path.join(folder, os.path.basename(folder))
    words = frequent["word"].to_pylist()
    compile_lexicon({w.encode(): np.frombuffer(ids, "<u4") for w, ids in zip(words, vocabulary.encode_words(words))}, path)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 lexicon_words: int = LEXICON_WORDS, digests: bool = False) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``ids`` (array of int) and ``decoded`` (the ids' text).

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Ids are those its library gives
    without special tokens around a text; the string of an added token inside a text is that
    token. Null counts as empty and has no ids. Rows may repeat; other columns are ignored. With
    ``digests`` the columns are ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` instead.
    """
    vocabulary = Vocabulary(definition)
    name = build_lexicon(docs, text_col, vocabulary, lexicon_words)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, SparkFiles.get(name))
        for batch in batches:
            at = 0
            for texts in _slices(batch.column(1)):
                rows = encoder.encode(texts)
                ids = [np.frombuffer(row, "<u4") for row in rows]
                decoded = map(encoder.vocabulary.decode, ids)
                out = {"doc_id": batch.column(0).slice(at, len(texts))}
                at += len(texts)
                if digests:
                    out |= {"n_tokens": pa.array(map(len, ids), pa.int64()),
                            "ids_sha256": pa.array([hashlib.sha256(r).hexdigest() for r in rows], pa.string()),
                            "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded], pa.string())}
                else:
                    ends = np.cumsum([0, *map(len, ids)])
                    out |= {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                        np.frombuffer(b"".join(rows), "<i4"), pa.int32())), "decoded": pa.array(decoded, pa.string())}
                yield pa.record_batch(out)

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(encode, "doc_id long, " + schema)


def read_definition(folder: str | None, name: str) -> str:
    """A tokenizer's JSON text from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        read_definition(tokenizer_dir, "byte_bpe_50k.json"), digests=True)
