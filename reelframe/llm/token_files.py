"""Token ids of a corpus in ORC files, in ascending order of document id.

ORC stores integers run-length encoded in stripes that tasks read in parallel. Row indexes and
Bloom filters on ``doc_id`` let a reader of a few documents skip all other rows.
"""

from __future__ import annotations

import functools
import json
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.byte_pairs import _slices, encode_joined, id_bytes, plain_tokenizer, read_definition
from reelframe.session import fresh_subdir

#: Words that a task remembers before it starts anew.
_MEMORY = 1_000_000
#: Marks that often end a word.
_MARKS = ".,;:!?"
_COLUMNS = "doc_id long, part int, before long, n_tokens int, ids array<int>"


class WordEncoder:
    """Encodes single words, remembering them."""

    def __init__(self, definition: str):
        self.tokenizer = plain_tokenizer(definition)
        spec = json.loads(definition)
        # Other letters up to U+012F keep their length in lower case, so byte counts tell words apart.
        self.odd = re.compile("|".join(["[\x85\xa0\u0130-\U0010ffff]", *(re.escape(t["content"]) for t in spec["added_tokens"])]))
        ids = spec["model"]["vocab"]
        end = spec["model"].get("end_of_word_suffix") or ""
        self.lengths = np.zeros(self.tokenizer.get_vocab_size() + 1, np.int64)
        for token, number in ids.items():
            self.lengths[number] = len(token.removesuffix(end))
        self.known: dict[bytes, bytes] = {b"": b""}
        # Ids of lower-case words and of marks, when the tokenizer cuts between the two and ignores case.
        self.letters: dict[bytes, bytes] = {}
        self.marks: dict[bytes, bytes] = {b"": b""}
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.apart = (normal is not None and normal.normalize_str("Ab" + _MARKS) == "ab" + _MARKS
                      and all([piece for piece, _ in cut.pre_tokenize_str("ab" + m)] == ["ab", m] for m in _MARKS))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one row, and where each text ends in it.

        White space never joins two tokens, so every distinct word is encoded once.
        """
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _MEMORY:
            self.known = {b"": b""}
        self.learn([w for w in words if w not in self.known])
        found = [self.known[w] for w in words]
        widths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, at = np.cumsum(widths) - widths, coded.indices.to_numpy()
        counts = widths[at]
        ends = np.r_[0, np.cumsum(counts)]
        flat = np.frombuffer(b"".join(found), "<i4")
        ids = flat[np.repeat(starts[at] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[split.offsets.to_numpy()[1:]]

    def learn(self, words: list[bytes]) -> None:
        if self.apart:
            words = self._learn_letters(words)
        if not words:
            return
        texts = b" ".join(words).decode().split(" ")
        odd = [bool(self.odd.search(text)) for text in texts]
        found = self.tokenizer.encode_batch_fast(list(compress(texts, odd)), add_special_tokens=False)
        self.known.update(zip(compress(words, odd), (id_bytes(x.ids) for x in found)))
        plain = [not x for x in odd]
        words, texts = list(compress(words, plain)), list(compress(texts, plain))
        self.known.update(zip(words, encode_joined(self.tokenizer, texts, list(map(len, words)), self.lengths, glue=" ")))

    def _learn_letters(self, words: list[bytes]) -> list[bytes]:
        """Learn words of ASCII letters, with or without marks at the end, and return the others.

        Case and marks make many words of one, which is merged only once.
        """
        if len(self.letters) > _MEMORY:
            self.letters.clear()
        merge, marks = self.tokenizer.model.tokenize, _MARKS.encode()
        others = []
        for word in words:
            stem = word.rstrip(marks)
            if not stem.isalpha():
                others.append(word)
                continue
            low, end = stem.lower(), word[len(stem):]
            if low not in self.letters:
                self.letters[low] = _packed([t.id for t in merge(low.decode())])
            if end not in self.marks:
                self.marks[end] = id_bytes(self.tokenizer.encode(end.decode(), add_special_tokens=False).ids)
            self.known[word] = self.letters[low] + self.marks[end]
        return others


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process, which later tasks find with all the words it knows."""
    return WordEncoder(definition)


def _encode(definition: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in _slices(batch.column(1)):
                ids, stops = encoder.encode(texts)
                ids = np.insert(ids, stops, end_id)
                ends = np.r_[0, stops + np.arange(1, len(texts) + 1)]
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(at, len(texts)), "part": pa.array(np.full(len(texts), part), pa.int32()),
                    "before": pa.array(before + ends[:-1]), "n_tokens": pa.array(np.diff(ends), pa.int32()),
                    "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))})
                at, before = at + len(texts), before + int(ends[-1])
    return encode


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write ORC files below the new folder ``path``.

    ``definition`` is a tokenizer's JSON text whose pre-tokenizer drops white space. Null counts as
    empty and gets the end id only; a null id sorts first; rows with equal ids are ordered by text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(_encode(definition, end_id), _COLUMNS)
     .write.option("orc.compress", "ZSTD").option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", 1000)
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``: ``start`` counts the ids of all documents before."""
    files = spark.read.schema(_COLUMNS).orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("ahead")))
    # One row per written file.
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("ahead") + F.col("before")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[low:high]) for low, high in zip(ends[:-1], ends[1:])]
        yield pa.record_batch({"doc_id": batch.column(0), "start": batch.column(1), "n_tokens": batch.column(2),
                               "ids_crc32": pa.array(sums, pa.int64())})


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's ids lie among all ids written, and their checksum as read back."""
    path = fresh_subdir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, read_definition(tokenizer_dir, "word_bpe_49k.json"))
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
