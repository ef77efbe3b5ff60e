"""Mixing of document sources to target shares of words by entropy balancing.

Each document may be taken 0, 1 or 2 times. Among all ways to choose expected copies that give a
source its target number of words, entropy balancing takes the one closest to the plain mix:
``2 / (1 + exp(-a * size / mean size))`` copies, with one multiplier ``a`` per source. Newton steps
on the convex dual find it, each an aggregation over counts of documents by source and size. The
expected copies are then rounded along the documents of a source in order of size, so that a
document rounded down makes up for one of its own size rounded up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.sources.sinks import stage

#: Newton steps at most (3 to 6 are usual), and the relative error that ends them.
STEPS, TOLERANCE = 40, 1e-4
#: Documents of one source and size are numbered in this many parts.
PARTS = 64
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: ``share`` times all words dealt by weight.

    Weights repeat along the sources in code point order, null last. No target exceeds ``most``
    times its source; what is over goes to the other sources by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_room = Window.orderBy("room", "place")
    ahead = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("place", place)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (F.col("place") % len(weights) + 1).cast("int")))
               .withColumn("room", most * F.col("source_size") / F.col("weight"))
               .withColumn("level", (share * F.sum("source_size").over(Window.partitionBy())
                                     - most * F.coalesce(F.sum("source_size").over(ahead), F.lit(0)))
                           / F.sum("weight").over(after)))
    level = F.min(F.when(F.col("room") > F.col("level"), F.struct("room", "place", "level"))).over(Window.partitionBy())
    return sources.withColumn("free", level["level"]).select(
        "source", "source_size",
        F.least(most * F.col("source_size"), F.coalesce(F.col("free") * F.col("weight"), most * F.col("source_size")))
        .alias("target"))


def _balance(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """``(source, source_size, target, mean, a)``: the multiplier that meets each source's target."""
    fill = F.try_divide("target", 2 * F.col("source_size"))  # null for a source without words
    state = targets.join(classes.groupBy("source").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"))
                         .withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    state = state.select("*", F.when(fill <= 0, float("-inf")).when(fill >= 1 - 1e-12, float("inf"))
                         .when(fill.isNull(), 0.0).otherwise(F.log(fill / (1 - fill))).alias("a"),
                         F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(False).alias("done"))
    named = classes.withColumnRenamed("source", "name")
    for _ in range(STEPS):
        tilt = F.coalesce(F.try_divide("size", "mean"), F.lit(0.0))
        p = 1 / (1 + F.exp(-F.col("a") * tilt))
        words = F.col("docs") * F.col("size")
        moved = (state.where("NOT done").join(named, F.col("source").eqNullSafe(F.col("name")))
                 .groupBy(*state.columns)
                 .agg((F.sum(2 * words * p) - F.first("target")).alias("over"),
                      F.sum(2 * words * p * (1 - p) * tilt).alias("slope")))
        low = F.when(F.col("over") < 0, F.col("a")).otherwise(F.col("low"))
        high = F.when(F.col("over") >= 0, F.col("a")).otherwise(F.col("high"))
        newton = F.col("a") - F.try_divide("over", "slope")
        done = F.abs("over") <= TOLERANCE * F.col("target") + TOLERANCE
        done = F.coalesce(done, F.lit(True)) | F.col("a").isin(float("inf"), float("-inf"))
        step = moved.select("source", "source_size", "target", "mean",
                            F.when(done, F.col("a")).when((newton > low) & (newton < high), newton)
                            .otherwise((low + high) / 2).alias("a"), low.alias("low"), high.alias("high"), done.alias("done"))
        state = stage(state.where("done").unionByName(step), "multipliers")
        if state.where("NOT done").isEmpty():
            break
    return state.drop("low", "high", "done")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (of the source), ``copies`` (0 to 2) and ``taken`` (copies times size).

    Null and empty texts have size 0. A null source is a source of its own. Rows with equal ids
    count as separate documents. Other columns are ignored. Reruns choose the same copies.
    """
    sized = stage(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")), "sizes")
    parts = stage(sized.groupBy("source", "size", "part").agg(F.count("*").alias("part_docs")), "parts")
    classes = parts.groupBy("source", "size").agg(F.sum("part_docs").alias("docs"))
    balanced = _balance(classes, source_targets(sized, weights, share, 2.0))

    before = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rates = (classes.join(balanced.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
             .withColumn("rate", F.when(F.col("size") == 0, 0.0).when(F.col("a") == float("inf"), 2.0)
                         .when(F.col("a") == float("-inf"), 0.0)
                         .otherwise(2 / (1 + F.exp(-F.col("a") * F.try_divide("size", "mean")))))
             .withColumn("start", F.coalesce(F.sum(F.col("rate") * F.col("docs")).over(before), F.lit(0.0)) + 0.5)
             .select("name", F.col("size").alias("class"), "source_size", "target", "rate", "start"))
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.withColumn("offset", F.coalesce(F.sum("part_docs").over(earlier), F.lit(0)))
               .join(rates, F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("class")))
               .select("name", "class", F.col("part").alias("slice"), "source_size", "target", "rate", "start", "offset"))
    number = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("doc_id")) - 1
    at = F.col("start") + (F.col("offset") + F.col("number")) * F.col("rate")
    return (sized.withColumn("number", number)
            .join(offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("class"))
                  & (F.col("part") == F.col("slice")))
            .withColumn("copies", F.floor(at + F.col("rate")) - F.floor(at))
            .select("doc_id", "source", "size", "source_size", "target", F.least("copies", F.lit(2)).alias("copies"),
                    (F.least("copies", F.lit(2)) * F.col("size")).alias("taken")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often does each document enter a mix that weighs the sources 5, 2, 1 and so on?"""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
