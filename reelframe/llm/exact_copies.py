"""Exact duplicates, found with SQL functions only and without moving rows that have no copy.

A first pass counts the cells of a Bloom filter that the hashes of all texts fall into and keeps
the cells hit more than once, as bits of a table with at most ``cells / 64`` rows. A second pass
looks every row up there. Rows with an unrepeated cell have no copy and pass straight through;
only the others are shuffled and grouped by their digest, which also clears false alarms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.sources.sinks import stage

#: Cells of the filter; the lookup table it makes has at most a 64th as many rows (4 MB of bits).
CELLS = 2**25
_SEPARATORS = " \t\n\x0b\x0c\r"


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", cells: int = CELLS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same without spaces and ``\\x09-\\x0D``; null counts as
    empty. The longest original text stays, then the smallest id (null last); of rows that repeat
    both, one stays. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stage(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.length(text).alias("length"),
        F.sha2(F.translate(text, _SEPARATORS, "").cast("binary"), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")), "digests")

    cell_pair = [F.pmod(F.xxhash64("text_sha256", F.lit(k)), F.lit(cells)) for k in (1, 2)]
    repeated = (rows.select(F.explode(F.array(*cell_pair)).alias("cell")).groupBy("cell").count().where("count > 1")
                .groupBy(F.expr("cell div 64").alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, int(cell % 64))")).alias("bits")))
    looked_up = rows
    for k, cell in enumerate(cell_pair):
        looked_up = (looked_up.withColumn(f"cell{k}", cell).withColumn("word", F.expr(f"cell{k} div 64"))
                     .join(F.broadcast(repeated.withColumnRenamed("bits", f"bits{k}")), "word", "left").drop("word"))
    hit = [F.coalesce(F.expr(f"getbit(bits{k}, int(cell{k} % 64)) = 1"), F.lit(False)) for k in (0, 1)]
    looked_up = looked_up.select("doc_id", "length", "text_sha256", "row", (hit[0] & hit[1]).alias("maybe"))

    alone = looked_up.where("NOT maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    several = looked_up.where("maybe")
    groups = several.groupBy("text_sha256").agg(
        F.max(F.struct("length", (-F.col("doc_id")).alias("minus_id"), (-F.col("row")).alias("minus_row"))).alias("best"),
        F.count("*").alias("group_size"))
    grouped = several.join(groups, "text_sha256").select(
        "doc_id", (-F.col("best.minus_id")).alias("keep_id"), "group_size",
        (F.col("row") == -F.col("best.minus_row")).alias("kept"), "text_sha256")
    return alone.unionByName(grouped)


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies apart from white space, and which copy stays?"""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
