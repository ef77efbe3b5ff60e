"""Collocations of each language, found by dynamic itemset counting.

Texts are dealt into shards that are scanned in turn, over and over. Single words are counted from
the first scan on. As soon as both parts of a longer phrase (all words but the last, all but the
first) have been seen often enough, its count starts with the next scan and ends after one full
cycle, so phrases of all lengths are counted side by side and every count is complete.

Tasks learn from a table of fixed size when parts became frequent: two cells per phrase hold the
first scan after which some phrase there was frequent. Phrases that share cells can only start
another count earlier than needed, never leave one out. A fuller table makes the scans count more, and
results stay the same. Phrases are known by 64-bit hashes. Each count comes with one block of texts
that holds the phrase, and in the end every block spells out the frequent phrases that it was chosen for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.words import _LOWER_VALUES, mix, powers, string_slices
from reelframe.session import fresh_subdir
from reelframe.sources.sinks import stage

#: Cells of the table that tells tasks when a phrase became frequent, one byte each.
CELLS = 2**24
#: Parts of the corpus that are scanned in turn.
SHARDS = 2
#: Text in a block, which one task reads at a time to spell phrases out.
BLOCK_BYTES = 16_000_000
#: Distinct phrases that a task counts before it passes them on.
_HELD = 3_000_000
_NEVER = 255

_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_APART = _BREAK | np.isin(np.arange(256), [0x20, 0x09])
_VALUES = np.where(_APART, 0, _LOWER_VALUES)


def _language(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


class Phrases:
    """The words of a run of texts, and hashes of the phrases that they form within pieces."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = data
        apart = _APART[data]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins, ends = ~apart, ~apart
        begins[1:] &= apart[:-1]
        ends[:-1] &= apart[1:]
        begins[edges], ends[edges - 1] = ~apart[edges], ~apart[edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.owner = np.searchsorted(offsets, self.starts, "right") - 1
        self.piece = np.cumsum(_BREAK[data])[self.starts] + self.owner if len(self.starts) else self.starts
        if len(self.starts):
            up, down = powers(len(data))
            sums = np.add.reduceat(_VALUES[data] * up, self.starts) * down[self.starts]
            self.words = mix(mix(sums) ^ languages[self.owner])
        else:
            self.words = np.empty(0, np.uint64)

    def runs(self, n: int) -> np.ndarray:
        """The first word of every phrase of ``n`` words."""
        return np.flatnonzero(self.piece[n - 1:] == self.piece[:len(self.piece) - n + 1])

    def hashes(self, n: int, first: np.ndarray) -> np.ndarray:
        """Hashes of the phrases of ``n`` words that start at the words ``first``."""
        mixed = self.words[first].copy()
        for k in range(1, n):
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            mixed += self.words[first + k]
        return mix(mixed) if n > 1 else mixed

    def text(self, first: int, n: int) -> str:
        return b" ".join(self.data[self.starts[first]:self.ends[first + n - 1]].tobytes().lower().split()).decode("utf-8", "replace")


def _cells(keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    return (keys & np.uint64(count - 1)).astype(np.int64), ((keys >> np.uint64(32)) & np.uint64(count - 1)).astype(np.int64)


def frequent_since(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """After which scan each phrase was known to be frequent at the latest, or 255."""
    one, other = _cells(keys, len(table))
    return np.maximum(table[one], table[other])


def _phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Phrases, pa.RecordBatch]]:
    """The phrases of slices of ``(lang, text, ...)``, each with its rows."""
    for batch in batches:
        names = batch.column(0).dictionary_encode()
        seeds = np.array([_language(x) for x in names.dictionary.to_pylist()], np.uint64)[names.indices.to_numpy()]
        for row, data, offsets in string_slices(batch.column(1)):
            count = len(offsets) - 1
            yield Phrases(data, offsets, seeds[row:row + count]), batch.slice(row, count)


def _known(found: Phrases, table: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per length the phrases whose parts are all frequent: first words, hashes, and since when their parts are."""
    since = np.zeros(len(found.words) + 1, np.uint8)
    for n in range(1, longest + 1):
        first = found.runs(n)
        ready = np.maximum(since[first], since[first + 1])
        first, ready = first[ready < _NEVER], ready[ready < _NEVER]
        keys = found.hashes(n, first)
        yield n, first, keys, ready
        since = np.full(len(since), _NEVER, np.uint8)
        # Never before its parts, or a longer phrase could start before it can be seen.
        since[first] = np.maximum(ready, frequent_since(keys, table))


def _merged(keys: list[np.ndarray], tags: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, with one of its tags and the sum of its times."""
    key = np.concatenate(keys)
    order = np.argsort(key)
    key = key[order]
    runs = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
    total = np.add.reduceat(np.concatenate(times)[order], runs) if len(key) else np.empty(0, np.int64)
    return key[runs], np.concatenate(tags)[order][runs], total


def _count(table, scan: int, shards: int, longest: int):
    """Counts of the phrases whose cycle of scans takes in this one.

    A tag holds the first scan of the cycle in its last 8 bits, and above them a block with the
    phrase. That is mixed with the phrase's hash, so that the greatest tag is that of any block.
    """
    def rows(key: np.ndarray, tag: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        mixed = tag ^ (key & np.uint64(255)).astype(np.int64) << 8
        return pa.record_batch({"key": pa.array(key.view(np.int64)), "tag": pa.array(mixed), "times": pa.array(times)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.frombuffer(table.value, np.uint8)
        held = ([np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)])
        fresh = size = 0
        for found, docs in _phrases(batches):
            blocks = docs.column(2).to_numpy().astype(np.int64)[found.owner] << 8
            for _, first, keys, ready in _known(found, frequent, longest):
                ready = ready.astype(np.int64)
                due = (ready < scan) & (scan <= ready + shards)
                more = keys[due], blocks[first[due]] + ready[due] + 1, np.ones(int(due.sum()), np.int64)
                for values, new in zip(held, more):
                    values.append(new)
                fresh += len(more[0])
            if fresh > max(_HELD, size):
                merged = _merged(*held)
                if len(merged[0]) > _HELD:
                    yield rows(*merged)
                    merged = tuple(x[:0] for x in merged)
                held, fresh, size = tuple([x] for x in merged), 0, len(merged[0])
        yield rows(*_merged(*held))
    return count


def _spell(table, longest: int):
    """The texts of the phrases wanted from a block, and under the empty phrase how many words of each language it has."""
    def spell(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        frequent = np.frombuffer(table.value, np.uint8)
        keys, times = wanted["key"].to_numpy().view(np.uint64), wanted["times"].to_numpy()
        order = np.argsort(keys)
        keys, times, missing = keys[order], times[order], np.ones(len(keys), bool)
        words, out = {}, []
        for found, rows in _phrases(docs.select(["lang", "text"]).to_batches()):
            names = rows.column(0).to_pylist()
            for name, count in zip(names, np.bincount(found.owner, minlength=len(names)).tolist()):
                words[name] = words.get(name, 0) + count
            for n, first, held, _ in _known(found, frequent, longest):
                at = np.minimum(np.searchsorted(keys, held), len(keys) - 1)
                hit = np.flatnonzero((keys[at] == held) & missing[at]) if len(keys) else at
                at, which = np.unique(at[hit], return_index=True)
                missing[at] = False
                out += [(names[found.owner[k]], found.text(k, n), count) for k, count in zip(first[hit[which]].tolist(), times[at].tolist())]
        lang, phrase, count = zip(*out, *((name, "", total) for name, total in words.items())) if words else ((), (), ())
        return pa.table({"lang": pa.array(lang, pa.string()), "phrase": pa.array(phrase, pa.string()), "times": pa.array(count, pa.int64())})
    return spell


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, lang_col: str = "lang", text_col: str = "text",
                     shards: int = SHARDS, cells: int = CELLS) -> DataFrame:
    """``(lang, phrase, times)`` of all phrases of up to ``longest`` words that occur at least
    ``least`` times in a language, and under the phrase '' the number of words of each language."""
    spark = docs.sparkSession
    path = fresh_subdir(spark, "shards")
    blocks = 1 + (docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0) // BLOCK_BYTES
    number = F.monotonically_increasing_id()
    (docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"),
                 F.pmod(F.xxhash64(number), F.lit(blocks)).cast("int").alias("block"), F.pmod(number, F.lit(shards)).alias("shard"))
     .where("text != ''").write.partitionBy("shard").option("compression", "zstd").parquet(path))
    corpus = spark.read.schema("lang string, text string, block int, shard int").parquet(path)

    frequent = np.full(cells, _NEVER, np.uint8)
    known, running, found, last_hit = spark.sparkContext.broadcast(frequent.tobytes()), None, None, 0
    for scan in range(1, shards * longest + 1):
        part = corpus.where(F.col("shard") == (scan - 1) % shards).select("lang", "text", "block")
        counts = part.mapInArrow(_count(known, scan, shards, longest), "key long, tag long, times long").withColumn("before", F.lit(0).cast("long"))
        if running is not None:
            counts = counts.union(running.select("key", "tag", "times", F.col("times").alias("before")))
        complete = F.expr(f"tag & 255 = {scan - shards + 1}")
        counts = stage(counts.groupBy("key").agg(F.max("tag").alias("tag"), F.sum("times").alias("times"), F.sum("before").alias("before"))
                       .where(~complete | (F.col("times") >= least)), "phrase-counts")
        running, done = counts.where(~complete), counts.where(complete).select("key", "tag", "times")
        found = done if found is None else found.union(done)

        cell = F.explode(F.array(F.expr(f"key & {cells - 1}"), F.expr(f"shiftrightunsigned(key, 32) & {cells - 1}")))
        hits = (counts.where((F.col("times") >= least) & (F.col("before") < least)).select(cell.alias("cell"))
                .groupBy(F.expr("cell div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(cell % 64))")).alias("bits")).toArrow())
        if len(hits):
            last_hit = scan
            bits = np.unpackbits(hits["bits"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, bit = np.nonzero(bits)
            at = hits["word"].to_numpy()[row] * 64 + bit
            frequent[at] = np.minimum(frequent[at], scan)
            known.unpersist()
            known = spark.sparkContext.broadcast(frequent.tobytes())
        if scan >= shards and scan - last_hit >= shards:
            break

    wanted = found.select("key", "times", F.expr("int(shiftright(tag, 8) ^ (key & 255))").alias("block"))
    return (corpus.select("lang", "text", "block").groupBy("block").cogroup(wanted.groupBy("block"))
            .applyInArrow(_spell(known, longest), "lang string, phrase string, times long")
            .groupBy("lang", "phrase").agg(F.sum("times").alias("times")))


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80, lang_col: str = "lang",
                 text_col: str = "text", shards: int = SHARDS, cells: int = CELLS) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most: ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are lower-cased (A-Z) and parted by spaces and tabs; a phrase lies between two of the marks
    ``.,;:!?`` and line ends. A phrase occurs ``a`` times, its two parts ``l`` and ``r``
    times, and scores ``2000000 * a / (l + r)``, rounded down, at the cut where that is least. Ties
    go to the shorter first part. Left out are phrases inside a longer one that occurs at least
    ``covered`` percent as often. Ranks go by score, then by ``a``, then by the phrase's bytes. ``n`` counts the
    words of the language. A null language counts as ``und``; null and empty texts have no words. Repeated rows each
    count, other columns are ignored, and an empty table has no phrases.
    """
    phrases = stage(frequent_phrases(docs, least, longest, lang_col, text_col, shards, cells), "phrases")
    words = F.split("phrase", " ")
    longer = phrases.where(F.size(words) > 1).select("lang", "phrase", F.col("times").alias("a"), words.alias("words"))

    def part(start: str, length: str):
        return F.array_join(F.expr(f"slice(words, {start}, {length})"), " ")

    cuts = longer.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "lang", "phrase", "a", "k", part("1", "k").alias("first"), part("k + 1", "size(words) - k").alias("rest"))
    for name, times in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(name), F.col("times").alias(times)), ["lang", name])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = (cuts.select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut"))
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut")))

    inner = (longer.where("size(words) > 2").withColumn("length", F.explode(F.expr("sequence(2, size(words) - 1)")))
             .withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
             .groupBy("lang", part("start", "length").alias("phrase")).agg(F.max("a").alias("around")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.expr(f"around IS NULL OR cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered}"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # The best of several portions of each language first, so that no task ranks a whole language.
    order = (F.desc("score"), F.desc("a"), F.col("phrase"))
    portion = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(portion)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = phrases.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which phrases of two to four words belong together most in each language?"""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
