"""From raw documents to token ids: the stages that turn a crawl into a training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written to the
shared work folder and read back as the next stage's ``docs``. All stages but the last return the
columns of ``docs``. Run it with ``run(spark, data_dir)``.

Null texts count as empty, ids may be null or repeat, further columns may have any name, and an
empty table gives an empty one.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.byte_pairs import encode_texts, read_definition
from reelframe.llm.line_join import remove_repeated_lines
from reelframe.llm.quality import held_out, score_texts
from reelframe.llm.shingle_join import similar_documents
from reelframe.llm.source_mix import mix_sources
from reelframe.sources.sinks import stage

#: Documents whose text is less likely than this to be good are dropped.
LEAST_SCORE = 0.5

#: Columns that the stages use; all others only pass through.
USED = ("doc_id", "text", "source", "n_chars")


def _whatever_the_names(step: Callable) -> Callable:
    """The stage with all other columns renamed while it runs, so that they can't clash with its own."""
    @functools.wraps(step)
    def run_step(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        plain = docs.toDF(*[name if name in USED else f"other{k}" for k, name in enumerate(docs.columns)])
        return step(spark, plain, data_dir).toDF(*docs.columns)
    return run_step


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row, written so that it never changes; ids may repeat or be null."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


@_whatever_the_names
def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Empty and blank texts all get the same score, so all of them stay or go, and so do repeated rows.
    Without usable labels every document stays.
    """
    scored = score_texts(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), lambda doc_id: ~held_out(doc_id))
    return scored.where(F.col("score") >= LEAST_SCORE).select(*docs.columns)


@_whatever_the_names
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier one, and documents that held nothing else.

    Texts that lose no line stay as they are, null and empty ones included. Of rows with equal ids
    and texts the first keeps its lines.
    """
    left = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                               .otherwise(F.col("n_chars")))
    return left.where("n_removed = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'").select(*docs.columns)


@_whatever_the_names
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Texts without words are nobody's copy and stay. Of repeated rows one stays.
    """
    rows = _numbered(docs)
    groups = similar_documents(rows, id_col="_row")
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


@_whatever_the_names
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources says: not at all, once or twice.

    A null source is a source of its own. Repeated rows are taken one by one.
    """
    rows = _numbered(docs)
    copies = mix_sources(rows, id_col="_row").where("copies > 0").select(F.col("doc_id").alias("_row"), "copies")
    return (rows.join(copies, "_row").withColumn("_copy", F.explode(F.expr("sequence(1L, copies)"))).select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id`` and ``ids``. Null and empty texts have none."""
    return encode_texts(docs, read_definition(None, "byte_bpe_50k.json")).select("doc_id", "ids")


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-copy join", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the training mix made from the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
