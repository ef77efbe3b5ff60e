"""Which films the curated catalog takes in: the reason for each film, and one catalog per region."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.decades import decade_label
from reelframe.operators import filters
from reelframe.plans.catalog import MovieBuildParams
from reelframe.settings import CatalogThresholds, current_year


def film_facts(basics: DataFrame, ratings: DataFrame, metadata: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Every title of type ``movie`` with its rating and metadata where it has them.

    ``rated`` and ``described`` tell whether it has; ``incomplete`` whether a column that the film
    table needs is null. All joins are on the title id.
    """
    films = basics.where("titleType = 'movie'").select("tconst", "primaryTitle", "isAdult", "startYear", "runtimeMinutes")
    scores = ratings.select("tconst", "averageRating", "numVotes", F.lit(True).alias("rated"))
    needed = ["genres", "original_language", "original_title", "popularity", "production_countries", "revenue",
              "spoken_languages", "status"]
    known = metadata.where("imdb_id IS NOT NULL").select(F.col("imdb_id").alias("tconst"), *needed, F.lit(True).alias("described"))
    cells = [F.col(c) for c in ("primaryTitle", "startYear", "runtimeMinutes", "averageRating", "numVotes", *needed)]
    cells.append(decade_label(F.col("startYear"), as_of_year or current_year()))
    return films.join(scores, "tconst", "left").join(known, "tconst", "left").select(
        F.col("tconst").alias("titre_id"), F.col("primaryTitle").alias("titre_str"), "isAdult", "rated", "described", "status",
        F.col("startYear").alias("titre_date_sortie"), F.col("runtimeMinutes").alias("titre_duree"),
        F.col("genres").alias("titre_genres"), F.col("averageRating").alias("rating_avg"), F.col("numVotes").alias("rating_votes"),
        reduce(or_, (c.isNull() for c in cells)).alias("incomplete"))


def exclusion_reasons(facts: DataFrame, akas: DataFrame, params: MovieBuildParams = MovieBuildParams(),
                      t: CatalogThresholds = CatalogThresholds()) -> DataFrame:
    """``(titre_id, titre_str, reason)``: the first rule that keeps a film out, or ``kept``."""
    aliases = (akas.where(F.col("region") == params.region).groupBy(F.col("titleId").alias("titre_id"))
               .agg(F.count(F.lit(1)).alias("aliases")))
    rules = {
        "adult": ~F.col("isAdult").eqNullSafe(F.lit(0)),
        "unrated": F.col("rated").isNull(),
        "no_metadata": F.col("described").isNull(),
        "region": F.col("aliases").isNull(),
        "status": ~F.col("status").eqNullSafe(F.lit(params.status)),
        "incomplete": F.col("incomplete"),
        "repeated": F.col("aliases") > 1,
        "year": F.col("titre_date_sortie") < t.min_year,
        "rating": F.col("rating_avg") < t.min_rating,
        "votes": F.col("rating_votes") < t.min_votes,
        "runtime": ~F.col("titre_duree").between(t.min_runtime, t.max_runtime),
        "genre": filters.holds_genre(F.col("titre_genres"), t.excluded_genres),
    }
    reason = F.coalesce(*[F.when(rule, F.lit(name)) for name, rule in rules.items()], F.lit("kept"))
    return facts.join(aliases, "titre_id", "left").select("titre_id", "titre_str", reason.alias("reason"))


def region_catalogs(facts: DataFrame, akas: DataFrame, params: MovieBuildParams = MovieBuildParams(),
                    thresholds: CatalogThresholds = CatalogThresholds()) -> DataFrame:
    """The curated films of every region that a title alias names, each film once per region."""
    complete = filters.with_status(facts.where("isAdult = 0 AND rated AND described AND NOT incomplete"), params.status)
    curated = filters.without_genres(filters.within_thresholds(complete, thresholds), thresholds.excluded_genres)
    regions = akas.where("region IS NOT NULL").select(F.col("titleId").alias("titre_id"), "region").distinct()
    return curated.join(regions, "titre_id").select(
        "region", "titre_id", "titre_str", "titre_date_sortie", "titre_genres", "rating_avg", "rating_votes")


def reconcile_catalogs(films: DataFrame, display: DataFrame) -> DataFrame:
    """Every film of the curated catalog and of the film site, side by side where their IMDb ids agree.

    The gaps are the site's value minus the catalog's. Site films that share an id have a row each.
    """
    analytics = films.select("titre_id", F.col("titre_date_sortie").alias("_year"), F.col("titre_duree").alias("_runtime"), F.lit(True).alias("_film"))
    site = display.select("titre_id", "tmdb_id", "date", "runtime", F.lit(True).alias("_site"))
    return analytics.join(site, "titre_id", "full").select(
        "titre_id", "tmdb_id", F.col("_film").isNotNull().alias("in_analytics"), F.col("_site").isNotNull().alias("in_site"),
        (F.col("date") - F.col("_year")).cast("int").alias("year_gap"), (F.col("runtime") - F.col("_runtime")).cast("int").alias("runtime_gap"))
