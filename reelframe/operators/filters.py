"""Row filters of the catalog builds and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions import text as tx
from reelframe.settings import CatalogThresholds
from reelframe.sources.dumps import MISSING


def feature_films(basics: DataFrame) -> DataFrame:
    """Titles of type ``movie`` that are not flagged adult."""
    return basics.where((F.col("titleType") == "movie") & (F.col("isAdult") == 0))


def filter_adult_genre(df: DataFrame, genres: str = "genres") -> DataFrame:
    """Drop rows whose genre text is missing (null, ``\\N`` or ``0``) or mentions ``Adult``."""
    g = F.col(genres)
    return df.where(g.isNotNull() & (g != F.lit(MISSING)) & (g != "0") & ~g.contains("Adult"))


def with_status(df: DataFrame, status: str = "Released") -> DataFrame:
    """Rows whose status equals ``status`` exactly (case-sensitive)."""
    return df.where(F.col("status") == F.lit(status))


def within_thresholds(movies: DataFrame, t: CatalogThresholds) -> DataFrame:
    """Films inside the curated-catalog bounds (all inclusive)."""
    return movies.where(
        (F.col("titre_date_sortie") >= t.min_year)
        & (F.col("rating_avg") >= t.min_rating)
        & (F.col("rating_votes") >= t.min_votes)
        & F.col("titre_duree").between(t.min_runtime, t.max_runtime))


def without_genres(df: DataFrame, banned: Sequence[str], genres: str = "titre_genres") -> DataFrame:
    """Drop rows whose genre array holds any banned name; empty arrays and nulls inside pass."""
    return df.where(~holds_genre(F.col(genres), banned))


def holds_genre(genres: Column, names: Sequence[str]) -> Column:
    """True when the genre array holds any of ``names``; never null."""
    wanted = F.array(*[F.lit(n) for n in names])
    hit = F.exists(genres, lambda g: F.coalesce(F.array_contains(wanted, g), F.lit(False)))
    return F.coalesce(hit, F.lit(False))


def role_credits(credits: DataFrame, roles: Sequence[str] | None = None,
                 substring: str | None = None) -> DataFrame:
    """One row per qualifying category element of each credit, with ``person_job = [element]``.

    A category qualifies when it is one of ``roles`` (exact), or contains ``substring``.
    """
    exploded = credits.select("tconst", "nconst", F.explode("category").alias("_job"))
    if roles is not None:
        cond = F.col("_job").isin(list(roles))
    else:
        cond = F.col("_job").contains(substring)
    return exploded.where(cond).select("tconst", "nconst", F.array("_job").alias("person_job"))


def contains_text(df: DataFrame, column: str, term: str) -> DataFrame:
    """Rows whose text column contains ``term`` literally (case-sensitive); nulls never match."""
    return df.where(F.coalesce(F.col(column).contains(F.lit(term)), F.lit(False)))


def above_quantile(df: DataFrame, column: str, q: float = 0.75,
                   threshold_name: str = "threshold") -> DataFrame:
    """Rows strictly above the column's exact linear-interpolated ``q`` quantile.

    The quantile is an uncorrelated scalar subquery: computed once, then a constant filter.
    """
    threshold = df.select(F.percentile(F.col(column), F.lit(q))).scalar()
    return df.withColumn(threshold_name, threshold).where(F.col(column) > F.col(threshold_name))


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """All rows tied for the largest non-null value of ``column``."""
    return df.where(F.col(column) == df.select(F.max(column)).scalar())


def search_title(features: DataFrame, query: str, max_rows: int = 1) -> DataFrame:
    """Films whose title matches a free-text query, or whose id contains an id-like query.

    The query is lower-cased. A query starting with ``tt`` searches ids; otherwise query and
    title are both accent-folded and squashed, and the title must contain the query literally.
    At most ``max_rows`` films are returned, those with the smallest ``tmdb_id``.
    """
    q = query.lower()
    if q.startswith("tt"):
        cond: Column = F.col("titre_id").contains(F.lit(q))
    else:
        wanted = squash_py(tx.fold_text(q) or "")
        cond = tx.squash(tx.fold_accents(F.col("titre_clean"))).contains(F.lit(wanted))
    return (features.where(F.coalesce(cond, F.lit(False)))
            .select("tmdb_id", "titre_id", "titre_str")
            .orderBy("tmdb_id").limit(max_rows))


def squash_py(text: str) -> str:
    """Driver-side twin of :func:`reelframe.functions.text.squash` for query parameters."""
    return text.translate({ord(c): None for c in tx.SQUASHED_CHARS}).lower()
