"""The films whose terms fit a weighted list of terms best, such as another film or a user's taste.

Films and queries are dealt into blocks of bounded size. One task scores a block of queries against a
block of films and returns the best films of each query there; the best of all blocks are the answer.
No term is paired with itself over the whole catalog, so a term of half the films costs no more memory
than a rare one. Terms meet by 64-bit hashes.

A query's terms are added up for all films of a block in single precision. Films that may be among the
best after all rounding errors are scored again exactly. The approximate search allows for errors of a
millionth only, so a query of very many terms may miss a film that is nearly as good.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.operators.ranking import top_k_per_group

SCORE_DECIMALS = 9
#: Films of a block, and the most queries that a task compares with them.
FILM_BLOCK, QUERY_BLOCK = 50_000, 50_000


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in one array, and where each row's start; null is an empty list."""
    rows = column.combine_chunks()
    sizes = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return rows.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(sizes)].astype(np.int64)


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start`` to ``start + size`` of every slice, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class FilmBlock:
    """The films of a block in the order of their ids, with the films of each term."""

    def __init__(self, films: pa.Table, hot_df: int):
        films = films.sort_by("film")
        self.ids = films["film"].to_numpy()
        terms, self.bounds = _lists(films["terms"])
        self.counts, _ = _lists(films["weights"])
        holders = np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))
        self.squares = np.bincount(holders, self.counts ** 2, len(self.ids))
        self.terms, self.term_of = np.unique(terms, return_inverse=True)
        order = np.argsort(self.term_of, kind="stable")
        self.holders = holders[order]
        self.weights = (self.counts / np.sqrt(self.squares[holders]))[order].astype(np.float32)
        self.starts = np.searchsorted(self.term_of[order], np.arange(len(self.terms) + 1))
        #: Terms of many films are quicker to add as whole columns.
        self.columns: dict[int, np.ndarray] = {}
        for term in np.flatnonzero(np.diff(self.starts) > max(hot_df, len(self.ids) // 16)).tolist():
            low, high = self.starts[term], self.starts[term + 1]
            self.columns[term] = np.zeros(len(self.ids), np.float32)
            self.columns[term][self.holders[low:high]] = self.weights[low:high]
        self.room, self.column = np.zeros(len(self.terms)), np.empty(len(self.ids), np.float32)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where those of the films are that the block has."""
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return at[self.ids[at] == ids]

    def known(self, terms: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of those terms that films of the block have, with their shares."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        found = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        return at[found], shares[found]

    def rough_scores(self, terms: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """The dot product of a query with every film, over the film's norm."""
        scores = np.zeros(len(self.ids), np.float32)
        for term, share in zip(terms.tolist(), shares.astype(np.float32)):
            if term in self.columns:
                scores += np.multiply(self.columns[term], share, out=self.column)
            else:
                low, high = self.starts[term], self.starts[term + 1]
                scores[self.holders[low:high]] += share * self.weights[low:high]
        return scores

    def dots(self, films: np.ndarray, terms: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """The exact dot product of a query with some films."""
        sizes = self.bounds[films + 1] - self.bounds[films]
        at = _slices(self.bounds[films], sizes)
        self.room[terms] = shares
        dots = np.bincount(np.repeat(np.arange(len(films)), sizes), self.room[self.term_of[at]] * self.counts[at], len(films))
        self.room[terms] = 0
        return dots


def _may_enter(scores: np.ndarray, top: int, error: float) -> np.ndarray:
    """Places of all scores that may be among the ``top`` first if each is off by up to ``error``.

    Negative scores never are. Of the scores 0 the first ones count.
    """
    width = max(1, min(64, len(scores) // (4 * top)))
    highest = scores[:len(scores) // width * width].reshape(width, -1).max(0)
    # As many groups as are wanted have a score of at least this.
    least = np.partition(highest, -top)[-top] if len(highest) >= top else 0
    if least > 2 * error:
        return np.flatnonzero(scores >= np.float32(least - 2 * error))
    return np.r_[np.flatnonzero(scores > 0), np.flatnonzero(scores == 0)[:top]]


def _best_of_block(top: int, cosine: bool, exact: bool, hot_df: int):
    def best(queries: pa.Table, films: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(films):
            block = FilmBlock(films, hot_df)
            terms, bounds = _lists(queries["terms"])
            shares, _ = _lists(queries["weights"])
            hidden, hidden_bounds = _lists(queries["left_out"])
            for k, query in enumerate(queries["query"].to_pylist()):
                mine = slice(bounds[k], bounds[k + 1])
                asked = block.known(terms[mine], shares[mine])
                scores = block.rough_scores(*asked)
                scores[block.places(hidden[hidden_bounds[k]:hidden_bounds[k + 1]])] = -1
                square = float((shares[mine] ** 2).sum())
                error = 10.0 ** -SCORE_DECIMALS + 1e-7 * (len(asked[0]) + 8 if exact else 10) * square ** 0.5
                some = _may_enter(scores, top, error)
                squares = block.squares[some] * (square if cosine else 1.0)
                scores = block.dots(some, *asked) / np.sqrt(np.where(squares > 0, squares, 1))
                scores = np.floor(scores * 10.0 ** SCORE_DECIMALS + 0.5) / 10.0 ** SCORE_DECIMALS
                first = np.lexsort((some, -scores))[:top]
                found.append((np.full(len(first), query), block.ids[some[first]], scores[first]))
        return pa.table(dict(zip(("query", "film", "score"), map(np.concatenate, zip(*found)))))
    return best


def term_lists(rows: DataFrame, key: str, weight: str) -> DataFrame:
    """``(key, terms, weights)`` from one row for each term; a row without a term adds nothing to the lists."""
    pair = F.struct(F.xxhash64("term").alias("t"), F.col(weight).cast("double").alias("w"))
    found = rows.groupBy(key).agg(F.collect_list(F.when(F.col("term").isNotNull(), pair)).alias("x"))
    return found.select(key, F.col("x.t").alias("terms"), F.col("x.w").alias("weights"))


def _dealt(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def best_films(films: DataFrame, queries: DataFrame, left_out: DataFrame, top: int, cosine: bool,
               exact: bool = True, hot_df: int = 200) -> DataFrame:
    """``(query, rank, film, score)``: the ``top`` films of each query by score, then by film id.

    ``films`` has the columns ``film, terms, weights``, ``queries`` has ``query, terms, weights``. The score
    is the dot product over the film's norm, and with ``cosine`` over the query's norm too. Films that
    ``left_out`` lists as ``(query, film)`` are not offered. Films of score 0 fill short lists.
    Both tables are read several times, so they should be stored ones.
    """
    film_blocks = max(1, -(-films.count() // FILM_BLOCK))
    # Small tables are dealt into more blocks, so that all cores have work.
    number, cores = queries.count(), films.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(1, -(-number // QUERY_BLOCK), min(-(-4 * cores // film_blocks), number // 50))
    hidden = left_out.groupBy("query", _dealt("film", film_blocks).alias("films")).agg(F.collect_set("film").alias("left_out"))
    asking = (queries.withColumn("films", F.explode(F.sequence(F.lit(0), F.lit(film_blocks - 1))))
              .join(hidden, ["query", "films"], "left").withColumn("queries", _dealt("query", query_blocks)))
    # A pair of blocks is little to read and much to compute: tasks are not joined by their size, and few get two pairs.
    pair, tasks = F.col("queries") * film_blocks + F.col("films"), 4 * query_blocks * film_blocks
    offered = (films.withColumn("films", _dealt("film", film_blocks))
               .withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    asking, offered = (x.withColumn("pair", pair).repartition(tasks, "pair").groupBy("pair") for x in (asking, offered))
    found = asking.cogroup(offered).applyInArrow(_best_of_block(top, cosine, exact, hot_df), "query long, film long, score double")
    return top_k_per_group(found, ["query"], [F.col("score").desc(), F.col("film")], top).select("query", "rank", "film", "score")
