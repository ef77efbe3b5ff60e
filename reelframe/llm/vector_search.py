"""Exact best matches by inner product, with MaxScore pruning over the terms of a query.

A vector is read as a document of one term per dimension. Under a query, the term of a dimension
adds between 0 and a known bound to a fixed base score. Terms are ordered by bound. Those that
could together not lift a vector into the current best ``k`` are non-essential: scores are first
summed over the essential terms only, and the other terms are probed for the vectors that remain
competitive. Vectors lie in blocks; every block of queries meets every block of vectors in a task
of its own, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates, and in a block of queries.
VECTORS, QUERIES = 4096, 1024
#: Vectors scored before the threshold is raised again.
_STRIDE = 1024


def _pack(table: pa.Table) -> pa.Table:
    rows = table.num_rows
    matrix = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return pa.table({"block": table["block"].slice(0, 1),
                     "ids": pa.array([table["vec_id"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
                     "width": pa.array([len(matrix) // rows], pa.int32()),
                     "matrix": pa.array([matrix.tobytes()], pa.binary())})


def best_of_block(query: np.ndarray, query_id: int, ids: np.ndarray, matrix: np.ndarray, low: np.ndarray,
                  high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best ``k`` columns of ``matrix`` (dimensions by vectors), unordered.

    ``low`` and ``high`` bound each dimension.
    """
    ends = np.stack([query * low, query * high])
    base, bounds = ends.min(0), np.abs(ends[1] - ends[0])
    order = np.argsort(-bounds, kind="stable")
    rest = np.r_[np.cumsum((base + bounds)[order][::-1])[::-1], 0]  # most that terms from here on can add
    # Most that a vector scores if only the terms from here on lift it above the base.
    lifted = base.sum() + np.cumsum(bounds[order][::-1])[::-1]
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.float64)
    for start in range(0, len(ids), _STRIDE):
        block = matrix[:, start:start + _STRIDE]
        floor = best.min() if len(best) >= k else -np.inf
        essential = max(1, int(np.count_nonzero(lifted >= floor)))
        scores = query[order[:essential]] @ block[order[:essential]]
        alive = np.flatnonzero((scores + rest[essential] >= floor) & (ids[start:start + _STRIDE] != query_id))
        scores = scores[alive]
        for at in range(essential, len(order), 16):
            if not len(alive):
                break
            terms = order[at:at + 16]
            scores = scores + query[terms] @ block[np.ix_(terms, alive)]
            stay = scores + rest[min(at + 16, len(order))] >= floor
            alive, scores = alive[stay], scores[stay]
        best_ids, best = np.r_[best_ids, ids[start + alive]], np.r_[best, scores]
        if len(best) > k:
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
    return best_ids, best


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["width"] != row["query_width"]:
                    continue
                ids = np.frombuffer(row["ids"], np.int64)
                matrix = np.ascontiguousarray(np.frombuffer(row["matrix"], np.int64).reshape(len(ids), -1).T.astype(np.float64))
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1).astype(np.float64)
                low, high = matrix.min(1), matrix.max(1)
                found = [best_of_block(q, i, ids, matrix, low, high, k) for q, i in zip(queries, query_ids)]
                yield pa.record_batch({
                    "query_id": pa.array(np.repeat(query_ids, [len(x) for x, _ in found])),
                    "vec_id": pa.array(np.concatenate([x for x, _ in found])),
                    "score": pa.array(np.concatenate([s for _, s in found]).astype(np.int64))})
    return search


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other vectors of each query vector.

    Components count as ``floor(scale * x)``, the score is their inner product, and ties go to the
    smaller id. ``is_query`` is a condition on ``vec_id``. Vectors that are null or empty, hold a
    null, NaN or infinite component, or have no id take no part; vectors of another length than
    the query's are not compared with it. Repeated ids each count. Other columns are ignored.
    """
    usable = F.forall("wide", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("wide"))
            .where(F.col("vec_id").isNotNull() & (F.size("wide") > 0) & usable)
            .select("vec_id", F.transform("wide", lambda x: F.floor(x * scale)).alias("vector"), F.size("wide").alias("width")))
    total = max(1, rows.count())
    packed_type = "block long, ids binary, width int, matrix binary"

    def blocks(part: DataFrame, size: int) -> DataFrame:
        block = F.xxhash64("width", F.pmod(F.xxhash64("vec_id"), F.lit(-(-total // size))))
        return part.select(block.alias("block"), "vec_id", "vector").groupBy("block").applyInArrow(_pack, packed_type)

    # Each block of queries is sent to as many places as there are blocks of vectors.
    spots = -(-total // VECTORS)
    candidates = blocks(rows, VECTORS).withColumn("spot", F.pmod("block", F.lit(spots)))
    queries = (blocks(rows.where(is_query), QUERIES * 16)
               .select(F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), F.col("width").alias("query_width"),
                       F.explode(F.expr(f"sequence(0L, {spots - 1}L)")).alias("spot")))
    found = candidates.join(queries, "spot").drop("spot", "block").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which 20 embeddings score highest against each embedding whose id is divisible by 20?"""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
