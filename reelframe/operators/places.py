"""The place of one film among all films that fit a profile of terms.

Unlike a top list, a place needs the score of every film that shares a term with the profile. So
profiles and films are dealt into blocks of bounded size, and each pair of blocks is scored in one
task, which returns two counts per profile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.operators.similarity import SCORE_DECIMALS
from reelframe.sources.sinks import stage

#: Films and profiles that one task scores against each other.
FILM_BLOCK, PROFILE_BLOCK = 20_000, 2_000


def _blocks(rows: DataFrame, size: int) -> int:
    return max(1, -(-rows.count() // size))


def _dealt(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _count_ahead(profiles: pd.DataFrame, films: pd.DataFrame) -> pd.DataFrame:
    """Per profile of the block, how many of the block's films fit it and how many are ahead of its target."""
    out = []
    if len(profiles) and len(films):
        ids = films["film"].to_numpy()
        sizes = films["terms"].map(len).to_numpy()
        terms, weights = np.concatenate(films["terms"].to_numpy()), np.concatenate(films["weights"].to_numpy())
        order = np.argsort(terms, kind="stable")
        terms, weights, holders = terms[order], weights[order], np.repeat(np.arange(len(ids)), sizes)[order]
        for row in profiles.itertuples():
            low, high = np.searchsorted(terms, row.terms, "left"), np.searchsorted(terms, row.terms, "right")
            found = high - low
            at = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
            scores = np.bincount(holders[at], weights[at] * np.repeat(row.shares, found), len(ids)).round(SCORE_DECIMALS)
            scores[ids == row.target] = 0
            if row.left_out is not None:
                scores[np.isin(ids, row.left_out)] = 0
            ahead = (scores > row.score) | ((scores == row.score) & (ids < row.target))
            out.append((row.profile, int((scores > 0).sum()), int((ahead & (scores > 0)).sum())))
    return pd.DataFrame(out, columns=["profile", "others", "ahead"])



def place_of_target(weights: DataFrame, profiles: DataFrame, targets: DataFrame, left_out: DataFrame,
                    film_block: int = FILM_BLOCK, profile_block: int = PROFILE_BLOCK) -> DataFrame:
    """``(profile, target, rank, candidates)`` for each row ``(profile, target)`` of ``targets``.

    ``weights`` holds ``(film, term, weight)``, ``profiles`` ``(profile, term, share)``. Candidates are
    the films with a score above 0 that ``left_out`` does not list as ``(profile, film)``; the target
    is one whatever that table says. They are ordered by score, then film id. ``rank`` is null
    for a target of score 0. Terms meet by 64-bit hashes.
    """
    film_rows = stage(weights.groupBy("film").agg(F.collect_list(F.struct(F.xxhash64("term").alias("t"), "weight")).alias("x"))
                      .select("film", F.col("x.t").alias("terms"), F.col("x.weight").alias("weights")), "film-terms")
    score = (targets.join(profiles, "profile").join(weights.withColumnRenamed("film", "target"), ["target", "term"])
             .groupBy("profile").agg(F.round(F.sum(F.col("share") * F.col("weight")), SCORE_DECIMALS).alias("score")))
    rows = stage(targets.join(profiles.groupBy("profile").agg(F.collect_list(F.struct(F.xxhash64("term").alias("t"), "share")).alias("x")), "profile", "left")
                 .join(score, "profile", "left")
                 .select("profile", "target", F.col("x.t").alias("terms"), F.col("x.share").alias("shares"), F.coalesce("score", F.lit(0.0)).alias("score")), "targets")
    n_films, n_profiles = _blocks(film_rows, film_block), _blocks(rows, profile_block)
    hidden = left_out.groupBy("profile", _dealt("film", n_films).alias("films")).agg(F.collect_set("film").alias("left_out"))
    asking = (rows.where("terms IS NOT NULL").withColumn("films", F.explode(F.sequence(F.lit(0), F.lit(n_films - 1))))
              .join(hidden, ["profile", "films"], "left").withColumn("profiles", _dealt("profile", n_profiles)))
    offered = (film_rows.withColumn("films", _dealt("film", n_films))
               .withColumn("profiles", F.explode(F.sequence(F.lit(0), F.lit(n_profiles - 1)))))
    counts = (asking.groupBy("profiles", "films").cogroup(offered.groupBy("profiles", "films"))
              .applyInPandas(_count_ahead, "profile long, others long, ahead long")
              .groupBy("profile").agg(F.sum("others").alias("others"), F.sum("ahead").alias("ahead")))
    fits = F.col("score") > 0
    return rows.join(counts, "profile", "left").select(
        "profile", "target", F.when(fits, F.coalesce("ahead", F.lit(0)) + 1).alias("rank"),
        (F.coalesce("others", F.lit(0)) + fits.cast("long")).alias("candidates"))
