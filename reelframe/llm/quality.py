"""A document quality classifier on learned vectors of words and character n-grams.

Every word and every run of 3 to 5 bytes of a text is hashed to a row of a table of learned
vectors. A document is the mean of its vectors, and a softmax layer turns the mean into class
probabilities. Vectors and layer are trained together by stochastic gradient descent in numpy on
a bounded sample of labelled documents. With two classes a document's score depends only on the
mean of one number per row, so tasks score whole texts with a table of a few hundred kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reelframe.llm.words import Words, binary, mix, string_slices

#: Rows of the vector table, and their length.
ROWS, WIDTH = 2**17, 8
#: Labelled documents to learn from, at most.
SAMPLE = 4000
_GRAMS = (3, 4, 5)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words and n-grams of the texts, and which text each is from.

    N-grams may start or end with a white space but hold none inside.
    """
    words = Words(data, offsets)
    rows = [(words.hashes() >> np.uint64(40)).astype(np.int64) % ROWS]
    texts = [np.repeat(np.arange(len(offsets) - 1), words.counts)]
    values = np.where(words.space, np.uint8(0x20), data).astype(np.uint64) + np.uint64(1)
    gaps = np.r_[0, np.cumsum(words.space)]
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    for n in _GRAMS:
        total = len(data) - n + 1
        if total <= 0:
            continue
        key = np.zeros(total, np.uint64)
        for k in range(n):
            key = (key << np.uint64(9)) ^ values[k:k + total]
        at = np.flatnonzero((gaps[n - 1:n - 1 + total] == gaps[1:1 + total]) & (owner[:total] == owner[n - 1:]))
        rows.append((mix(key[at] + np.uint64(n << 50)) >> np.uint64(40)).astype(np.int64) % ROWS)
        texts.append(owner[at])
    return np.concatenate(rows), np.concatenate(texts)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct table rows of each labelled text, and how often each occurs."""
    for batch in batches:
        for first, data, offsets in string_slices(batch.column(1)):
            rows, texts = features(data, offsets)
            pairs, times = np.unique(texts.astype(np.int64) * ROWS + rows, return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(len(offsets)) * ROWS)
            yield pa.record_batch({
                "label": batch.column(0).slice(first, len(offsets) - 1),
                "rows": pa.array([binary((pairs[i:j] % ROWS).astype(np.int32)) for i, j in zip(cuts, cuts[1:])], pa.binary()),
                "times": pa.array([binary(np.minimum(times[i:j], 65535).astype(np.uint16)) for i, j in zip(cuts, cuts[1:])], pa.binary())})


def train(bags: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 0.5, seed: int = 1) -> tuple[np.ndarray, float]:
    """Learn from ``(label, rows, times)`` and return one number per table row, and a bias.

    A text's probability of label 1 is the logistic function of its rows' mean number plus bias.
    Without examples every probability is one half.
    """
    if not bags:
        return np.zeros(ROWS, np.float32), 0.0
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (ROWS, WIDTH)).astype(np.float32)
    layer, bias = rng.uniform(-1, 1, (2, WIDTH)).astype(np.float32), np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(bags)), 0
    for _ in range(epochs):
        for k in rng.permutation(len(bags)):
            label, rows, times = bags[k]
            share = (times / max(1, times.sum())).astype(np.float32)
            mean = share @ vectors[rows] if len(rows) else np.zeros(WIDTH, np.float32)
            scores = np.exp(layer @ mean + bias - (layer @ mean + bias).max())
            wrong = scores / scores.sum()
            wrong[label] -= 1
            speed = rate * (1 - done / steps)
            # The mean spreads a step over all rows; scaling it back lets rare rows learn too.
            vectors[rows] -= speed * np.sqrt(len(rows)) * np.outer(share, wrong @ layer)
            layer -= speed * np.outer(wrong, mean)
            bias -= speed * 0.1 * wrong
            done += 1
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all examples, put in an order that does not depend on how they arrive."""
    examples = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    numbers, bias = train([(y, np.frombuffer(r, np.int32), np.frombuffer(t, np.uint16)) for y, r, t in examples])
    yield pa.record_batch({"numbers": pa.array([binary(numbers.astype(np.float32))], pa.binary()), "bias": pa.array([bias])})


def score_texts(docs: DataFrame, labels: DataFrame, learn_from, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1: how likely the text has label 1.

    The classifier learns from at most ``sample`` labelled documents that meet the condition
    ``learn_from`` on the id, chosen by a hash of the id. Only texts enter a score; null, empty and
    blank texts all get the same one. Labels other than 0 and 1 and rows without an id are not
    learned from. All columns of ``docs`` are kept; one named ``score`` is replaced.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("id").isNotNull()).groupBy("id").agg(F.min("label").alias("label"))
             .where(learn_from(F.col("id"))).orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bags = texts.join(F.broadcast(known), "id").select("label", "text").mapInArrow(_bags, "label int, rows binary, times binary")
    # One task learns from the bounded sample, so the driver holds the finished table only.
    learned = bags.repartition(1).mapInArrow(_learn, "numbers binary, bias double").toArrow().to_pylist()
    numbers, bias = (np.frombuffer(learned[0]["numbers"], np.float32), learned[0]["bias"]) if learned else train([])
    model = docs.sparkSession.sparkContext.broadcast((numbers, bias))

    others = [c for c in docs.columns if c != "score"]
    at = others.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, bias = model.value
        for batch in batches:
            means = np.zeros(batch.num_rows)
            for first, data, offsets in string_slices(batch.column(at)):
                rows, texts = features(data, offsets)
                sums = np.bincount(texts, numbers[rows], len(offsets) - 1)
                means[first:first + len(sums)] = sums / np.maximum(1, np.bincount(texts, minlength=len(sums)))
            scores = 1 / (1 + np.exp(-np.clip(means + bias, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*others, "score"])

    kept = docs.select(*others)
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType())])
    return kept.mapInArrow(score, schema)


def held_out(doc_id):
    """Whether a document is kept from training, to measure the classifier on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is the text of each document, and would it pass?"""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), lambda i: ~held_out(i))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
