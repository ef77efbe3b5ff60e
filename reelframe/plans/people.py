"""Person, credit and person-by-film tables built from the name and principals dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.lists import split_commas
from reelframe.operators import filters
from reelframe.operators.joins import resolve_known_for
from reelframe.plans.catalog import MOVIE_COLUMNS
from reelframe.settings import UNKNOWN_TEXT
from reelframe.sources.sinks import stage

ACTING_ROLES = ("actor", "actress", "self")
PERSON_FILM_COLUMNS = MOVIE_COLUMNS + [
    "person_id", "person_job", "person_name", "person_birthdate", "person_film"]


def _unknown_list() -> F.Column:
    return F.array(F.lit(UNKNOWN_TEXT))


def build_persons(names: DataFrame) -> DataFrame:
    """One row per name-dump row: filled name and birth year, known-for ids as an array."""
    return names.select(
        F.coalesce("nconst", F.lit(UNKNOWN_TEXT)).alias("nconst"),
        F.coalesce("primaryName", F.lit(UNKNOWN_TEXT)).alias("primaryName"),
        F.coalesce("birthYear", F.lit(0)).alias("birthYear"),
        F.coalesce(split_commas(F.col("knownForTitles")), _unknown_list()).alias("person_movies"))


def build_credits(principals: DataFrame) -> DataFrame:
    """One row per principals row: title, person and the list of its categories."""
    return principals.select(
        F.coalesce("tconst", F.lit(UNKNOWN_TEXT)).alias("tconst"),
        F.coalesce("nconst", F.lit(UNKNOWN_TEXT)).alias("nconst"),
        F.coalesce(split_commas(F.col("category")), _unknown_list()).alias("category"))


def credited_films(credits: DataFrame, persons: DataFrame, films: DataFrame,
                   roles: Sequence[str] | None = None, substring: str | None = None,
                   materialize: bool = True) -> DataFrame:
    """Role credits joined to films and persons, one row per film and qualifying credit.

    Credits meet the (small, curated) film table first, which removes most rows before the
    person join. ``person_film`` resolves each person's known-for ids to titles of films in
    this result. The joined rows feed the output, the title lookup and the per-person lists,
    so with ``materialize`` they are written once to the shared work folder and all three
    read the stored rows.
    """
    role_rows = filters.role_credits(credits, roles=roles, substring=substring)
    with_films = role_rows.join(films, role_rows["tconst"] == films["titre_id"]).drop("tconst")
    joined = with_films.join(persons, "nconst")
    if materialize:
        joined = stage(joined, "credited-films")
    lookup = joined.select("titre_id", "titre_str").distinct()
    # A person listed twice may have two lists of known titles.
    joined = joined.withColumn("_listed", F.struct("nconst", "person_movies"))
    people = joined.select("_listed", "person_movies").distinct()
    resolved = resolve_known_for(people, "_listed", "person_movies", lookup,
                                 "titre_id", "titre_str", "person_film")
    return joined.join(resolved, "_listed").select(
        *MOVIE_COLUMNS,
        F.col("nconst").alias("person_id"), "person_job",
        F.col("primaryName").alias("person_name"),
        F.col("birthYear").alias("person_birthdate"), "person_film")


def build_actor_films(credits: DataFrame, persons: DataFrame, films: DataFrame) -> DataFrame:
    """Acting credits (actor, actress or self) with persons and films."""
    return credited_films(credits, persons, films, roles=ACTING_ROLES)


def build_director_films(credits: DataFrame, persons: DataFrame, films: DataFrame,
                         exact: bool = False) -> DataFrame:
    """Directing credits with persons and films.

    By default a category qualifies when it *contains* ``director`` (so ``casting_director``
    counts); ``exact=True`` requires the category to be ``director``.
    """
    if exact:
        return credited_films(credits, persons, films, roles=("director",))
    return credited_films(credits, persons, films, substring="director")
