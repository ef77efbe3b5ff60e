"""Films nearest to a weighted profile of terms, such as a user's taste.

The score of a film is the dot product of the profile with the film's term counts divided by their
norm. Every profile is compared with every film, in blocks (:mod:`reelframe.operators.term_search`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators.similarity import TermIndex
from reelframe.operators.term_search import best_films, term_lists
from reelframe.sources.sinks import stage


def film_weights(index: TermIndex) -> DataFrame:
    """``(film, term, weight)``: each film's term counts over its norm."""
    return index.tc.join(index.norms, "film").select("film", "term", (F.col("count") / F.sqrt("n2")).alias("weight"))


def nearest_to_profiles(index: TermIndex, profiles: DataFrame, left_out: DataFrame, top: int, hot_df: int = 200) -> DataFrame:
    """``(profile, rank, film, score)``: the ``top`` films per profile, without score 0.

    ``profiles`` has one row ``(profile, term, share)`` for each term, ``left_out`` the films that a
    profile must not be given, as ``(profile, film)``. Ties go to the smaller film.
    """
    queries = stage(term_lists(profiles, "profile", "share").withColumnRenamed("profile", "query"), "profiles")
    found = best_films(stage(index.vectors(), "film-terms"), queries, left_out.withColumnRenamed("profile", "query"), top, cosine=False, hot_df=hot_df)
    return found.where("score > 0").withColumnRenamed("query", "profile")
