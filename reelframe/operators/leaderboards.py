"""Leaderboards of films and of the people credited on them.

Person boards take the actor and director film tables, tagged with a ``role`` column, and
group by the person's *name text* (so namesakes merge, as in the catalog's charts); null names
are left out and ties are broken by name. Aggregations are partial (map-side), so a person
with a huge number of credits is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.numbers import mean_rating, mean_rating_1
from reelframe.operators.filters import above_quantile
from reelframe.operators.ranking import top_k, top_k_per_group


def tag_roles(actor_films: DataFrame, director_films: DataFrame) -> DataFrame:
    """Both person-by-film tables as one, with ``role`` 'actor' or 'director'."""
    return (actor_films.withColumn("role", F.lit("actor"))
            .unionByName(director_films.withColumn("role", F.lit("director"))))


def _named(credits: DataFrame) -> DataFrame:
    return credits.where(F.col("person_name").isNotNull())


def films_above_vote_quantile(catalog: DataFrame, q: float = 0.75) -> DataFrame:
    """Films whose vote count is strictly above the catalog's ``q`` quantile of votes."""
    return above_quantile(catalog, "rating_votes", q).select(
        "titre_id", "titre_str", "rating_votes", "threshold")


def top_rated_films(catalog: DataFrame, top: int = 10) -> DataFrame:
    """Among films above the vote quartile, titles by mean rating (unrounded)."""
    above = above_quantile(catalog, "rating_votes").where(F.col("titre_str").isNotNull())
    means = above.groupBy("titre_str").agg(mean_rating(F.col("rating_avg")).alias("mean_rating"))
    return top_k(means, [F.col("mean_rating").desc(), F.col("titre_str")], top).select(
        "rank", "titre_str", "mean_rating")


def top_voted_films(catalog: DataFrame, top: int = 10) -> DataFrame:
    """Among films above the vote quartile, titles by mean vote count."""
    above = above_quantile(catalog, "rating_votes").where(F.col("titre_str").isNotNull())
    means = above.groupBy("titre_str").agg(F.avg("rating_votes").alias("mean_votes"))
    return top_k(means, [F.col("mean_votes").desc(), F.col("titre_str")], top).select(
        "rank", "titre_str", "mean_votes")


def top_persons_by_films(roles: DataFrame, top: int = 10) -> DataFrame:
    """Per role, the names with the most credit rows."""
    counts = _named(roles).groupBy("role", "person_name").agg(F.count(F.lit(1)).alias("credits"))
    return top_k_per_group(counts, ["role"], [F.col("credits").desc(), F.col("person_name")],
                           top).select("role", "rank", "person_name", "credits")


def top_persons_by_votes(roles: DataFrame, top: int = 10) -> DataFrame:
    """Per role, the names whose credited films gathered the most votes."""
    sums = _named(roles).groupBy("role", "person_name").agg(
        F.sum("rating_votes").cast("bigint").alias("votes"))
    return top_k_per_group(sums, ["role"], [F.col("votes").desc_nulls_last(), F.col("person_name")],
                           top).select("role", "rank", "person_name", "votes")


def top_persons_rating(roles: DataFrame, top: int = 10) -> DataFrame:
    """As :func:`top_persons_by_votes`, with the names' mean film rating (one decimal)."""
    sums = _named(roles).groupBy("role", "person_name").agg(
        F.sum("rating_votes").cast("bigint").alias("votes"),
        mean_rating_1(F.col("rating_avg")).alias("mean_rating"))
    return top_k_per_group(sums, ["role"], [F.col("votes").desc_nulls_last(), F.col("person_name")],
                           top).select("role", "rank", "person_name", "votes", "mean_rating")


def top_person_by_decade(roles: DataFrame) -> DataFrame:
    """Per role and decade label, the name with the most credits (ties: smallest name)."""
    counts = (_named(roles).where(F.col("cuts").isNotNull())
              .groupBy("role", "cuts", "person_name").agg(F.count(F.lit(1)).alias("credits")))
    best = top_k_per_group(counts, ["role", "cuts"],
                           [F.col("credits").desc(), F.col("person_name")], 1)
    return best.select("role", "cuts", "person_name", "credits")


def top_person_by_genre(roles: DataFrame, top: int = 10) -> DataFrame:
    """Per role and genre the most credited name; then the ``top`` genres by that count."""
    exploded = (_named(roles).select("role", "person_name", F.explode("titre_genres").alias("genre"))
                .where(F.col("genre").isNotNull()))
    counts = exploded.groupBy("role", "genre", "person_name").agg(F.count(F.lit(1)).alias("credits"))
    best = top_k_per_group(counts, ["role", "genre"],
                           [F.col("credits").desc(), F.col("person_name")], 1).drop("rank")
    return top_k_per_group(best, ["role"], [F.col("credits").desc(), F.col("genre")], top).select(
        "role", "rank", "genre", "person_name", "credits")
