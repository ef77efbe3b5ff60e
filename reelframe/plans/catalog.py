"""The film table (``movies``), the curated catalog (``movies_cleaned``) and its audit.

Inputs are the title dumps (basics, ratings, akas) and the refreshed metadata table. The plan
is written so that Catalyst can prune and push down: the type and adult filters and the
region filter reach the scans, and all joins are on the title id, so the final
"drop repeated ids" window reuses the join's hash partitioning instead of shuffling again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.decades import decade_label
from reelframe.operators import cleaning, filters
from reelframe.settings import CatalogThresholds
from reelframe.sources.dumps import MISSING

MOVIE_COLUMNS = [
    "titre_id", "titre_str", "titre_date_sortie", "titre_duree", "titre_genres", "rating_avg",
    "rating_votes", "original_language", "original_title", "popularity",
    "production_countries", "revenue", "spoken_languages", "status", "region", "cuts",
]


@dataclass(frozen=True)
class MovieBuildParams:
    region: str = "FR"
    status: str = "Released"
    as_of_year: int | None = None  # None: the current year


def prefilter_text(text: DataFrame, column: str, value: str) -> DataFrame:
    """Keep text-dump rows whose raw cell equals ``value``.

    Equality with a value other than the missing marker holds for the raw cell exactly when
    it holds for the parsed one, and on the raw column Catalyst pushes it into the scan.
    """
    if value == MISSING:
        return text
    return text.where(F.col(column) == F.lit(value))


def joined_movies(basics: DataFrame, ratings: DataFrame, akas: DataFrame, metadata: DataFrame,
                  params: MovieBuildParams, as_of_year: int) -> DataFrame:
    """Feature films joined to ratings, metadata and regional aliases, projected to 16 columns.

    One row per regional alias, so a film with two aliases in the region appears twice.
    """
    films = filters.feature_films(basics).select(
        "tconst", "primaryTitle", "startYear", "runtimeMinutes")
    rated = films.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst")
    meta = metadata.select(
        F.col("imdb_id").alias("tconst"), "genres", "original_language", "original_title",
        "popularity", "production_countries", "revenue", "spoken_languages", "status")
    regional = (akas.where(F.col("region") == F.lit(params.region))
                .select(F.col("titleId").alias("tconst"), "region"))
    joined = rated.join(meta, "tconst").join(regional, "tconst")
    return filters.with_status(joined, params.status).select(
        F.col("tconst").alias("titre_id"),
        F.col("primaryTitle").alias("titre_str"),
        F.col("startYear").alias("titre_date_sortie"),
        F.col("runtimeMinutes").alias("titre_duree"),
        F.col("genres").alias("titre_genres"),
        F.col("averageRating").alias("rating_avg"),
        F.col("numVotes").alias("rating_votes"),
        "original_language", "original_title", "popularity", "production_countries",
        "revenue", "spoken_languages", "status", "region",
        decade_label(F.col("startYear"), as_of_year).alias("cuts"))


def _as_of(params: MovieBuildParams) -> int:
    from reelframe.settings import current_year
    return params.as_of_year if params.as_of_year is not None else current_year()


def build_movies(basics: DataFrame, ratings: DataFrame, akas: DataFrame, metadata: DataFrame,
                 params: MovieBuildParams = MovieBuildParams()) -> DataFrame:
    """The film table: complete rows with ids that occur exactly once.

    Rows with a null in any of the 16 columns are dropped first; then every row whose id is
    repeated is removed, so a film with two aliases in the region vanishes.
    """
    joined = joined_movies(basics, ratings, akas, metadata, params, _as_of(params))
    complete = cleaning.drop_null_rows(joined, MOVIE_COLUMNS)
    return cleaning.drop_repeated_keys(complete, "titre_id")


def build_movies_cleaned(movies: DataFrame,
                         thresholds: CatalogThresholds = CatalogThresholds()) -> DataFrame:
    """The curated catalog: films inside the thresholds and without excluded genres."""
    kept = filters.within_thresholds(movies, thresholds)
    return filters.without_genres(kept, thresholds.excluded_genres)


def membership_changes(before: DataFrame, after: DataFrame, key: str = "titre_id",
                       title: str = "titre_str") -> DataFrame:
    """Rows whose key is in only one of two tables: ``added`` (only after) or ``removed``."""
    a = after.select(F.col(key).alias("_after"), F.col(title).alias("_title_after"))
    b = before.select(F.col(key).alias("_before"), F.col(title).alias("_title_before"))
    both = a.join(b, a["_after"] == b["_before"], "full_outer")
    return (both.where(F.col("_after").isNull() | F.col("_before").isNull())
            .select(F.coalesce("_after", "_before").alias(key),
                    F.coalesce("_title_after", "_title_before").alias(title),
                    F.when(F.col("_before").isNull(), F.lit("added")).otherwise(F.lit("removed"))
                    .alias("change")))


def cleaning_audit(basics: DataFrame, ratings: DataFrame, akas: DataFrame, metadata: DataFrame,
                   params: MovieBuildParams = MovieBuildParams()) -> DataFrame:
    """One row counting what the film build loses to nulls and to repeated ids.

    A single aggregation over the joined rows: the per-id count is a window on the join key,
    so the whole audit is one pass after the joins.
    """
    from pyspark.sql import Window
    joined = joined_movies(basics, ratings, akas, metadata, params, _as_of(params))
    complete = F.lit(True)
    for c in MOVIE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    flagged = joined.withColumn("_complete", complete)
    flagged = flagged.withColumn(
        "_id_rows", F.count_if(F.col("_complete")).over(Window.partitionBy("titre_id")))
    return flagged.agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_if(~F.col("_complete")).alias("null_rows"),
        F.count_if(F.col("_complete") & (F.col("_id_rows") > 1)).alias("duplicate_rows"),
        F.count_if(F.col("_complete") & (F.col("_id_rows") == 1)).alias("output_rows"))
