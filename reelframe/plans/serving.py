"""Tables behind the catalog's pages: titles, shelves, cards, profiles and filmographies.

The app asked for these one film or one person at a time; here each is a job over the whole
catalog or over all persons with landed details, so the pages become lookups.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe import settings
from reelframe.functions.numbers import round_half_even_1
from reelframe.operators import filters
from reelframe.operators.joins import first_match
from reelframe.operators.ranking import global_rank, top_k_per_group
from reelframe.sources.sinks import stage



def disambiguate_titles(display: DataFrame) -> DataFrame:
    """Each film's display title: a title shared by several films gets `` (year)`` appended.

    Title counts are a partial aggregation joined back on the title, so a very common title
    is combined map-side and its join is split by adaptive skew handling.
    """
    counts = (display.where(F.col("titre_str").isNotNull())
              .groupBy("titre_str").agg(F.count(F.lit(1)).alias("_n")))
    shared = display.join(counts, "titre_str", "left")
    repeated = (F.col("_n") > 1) & F.col("date").isNotNull()
    return shared.select("tmdb_id", F.when(repeated, F.concat(
        F.col("titre_str"), F.lit(" ("), F.col("date").cast("string"), F.lit(")")))
        .otherwise(F.col("titre_str")).alias("title"))


def sorted_titles(titles: DataFrame) -> DataFrame:
    """All display titles numbered in code-point order (ties by id)."""
    ranked = global_rank(titles, [F.col("title"), F.col("tmdb_id")])
    return ranked.select("rank", "title", "tmdb_id")


def with_display_titles(display: DataFrame) -> DataFrame:
    return display.join(disambiguate_titles(display), "tmdb_id")


def genre_names(display: DataFrame) -> DataFrame:
    """The distinct genre names of the display catalog."""
    return (display.select(F.explode(F.split("titre_genres", ", ")).alias("genre"))
            .where(F.col("genre") != "").distinct())


def _shelves_of_names(names: DataFrame) -> DataFrame:
    """``(name, genre)`` for every genre name and each name that it contains, itself included."""
    parts = F.expr("flatten(transform(sequence(1, length(genre)), start -> transform("
                   "sequence(1, length(genre) - start + 1), size -> substring(genre, start, size))))")
    inside = names.select(F.col("genre").alias("name"), F.explode(F.array_distinct(parts)).alias("genre"))
    return inside.join(names, "genre", "left_semi")


def genre_shelves(display: DataFrame, genres: Sequence[str] | None = None, size: int = 10,
                  animation: str = "Animation") -> DataFrame:
    """The ``size`` newest, most popular films per requested genre.

    A film is on shelf ``g`` when its genre text contains ``g``; animated films are only on
    the animation shelf. The requested genres become a literal array tested on each row, so no
    film is paired with a genre it does not match. Without a list, every genre name of the
    catalog is a shelf; a film's own names then lead to the shelves they contain by a join.
    """
    films = with_display_titles(display)
    fields = ["tmdb_id", "title", "date", "popularity", "rating_avg", "rating_vote"]
    text = F.coalesce(F.col("titre_genres"), F.lit(""))
    animated = text.contains(animation)
    if genres is None:
        named = films.select(*fields, animated.alias("_animated"), F.explode(F.split(text, ", ")).alias("name"))
        on_shelves = (named.join(_shelves_of_names(genre_names(display)), "name")
                      .where(~F.col("_animated") | (F.col("genre") == animation))
                      .select(*fields, "genre").distinct())
    else:
        requested = F.array(*[F.lit(g) for g in genres]) if genres else F.array().cast("array<string>")
        matches = F.filter(requested, lambda g: F.when(animated, g == F.lit(animation))
                           .otherwise(F.instr(text, g) > 0))
        on_shelves = films.select(*fields, F.explode(matches).alias("genre"))
    order = [F.col(c).desc_nulls_last() for c in ("date", "popularity", "rating_avg", "rating_vote")]
    ranked = top_k_per_group(on_shelves, ["genre"], [*order, F.col("tmdb_id")], size)
    return ranked.select("genre", "rank", "tmdb_id", "title", "date", "popularity")


def film_cards(display: DataFrame) -> DataFrame:
    """Card fields: ``Hh Mm`` runtime, rating rounded half-even then banded, title without year."""
    rt = F.col("runtime")
    rating = round_half_even_1(F.col("rating_avg"))
    titled = with_display_titles(display)
    return titled.select(
        "tmdb_id",
        F.regexp_replace("title", r" \([0-9]{4}\)\z", "").alias("title"),
        F.when(rt.isNotNull(), F.format_string("%dh %dm", F.floor(rt / 60).cast("int"),
                                               (rt % 60).cast("int"))).alias("duration"),
        rating.alias("rating"),
        F.when(rating >= 7, 3).when(rating >= 5, 2).when(rating.isNotNull(), 1).alias("band"))


def person_profiles(persons: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Age (whole 365-day years), ``dd-MM-yyyy`` dates and a usable biography per person."""
    today = as_of or settings.today()
    birth = F.try_to_date(F.col("birthday"), "yyyy-MM-dd")
    death = F.try_to_date(F.col("deathday"), "yyyy-MM-dd")
    age = F.floor(F.datediff(F.coalesce(death, F.lit(today)), birth) / 365).cast("int")
    return persons.select(
        "id", "name", F.coalesce(age, F.lit(0)).alias("age"),
        F.coalesce(F.date_format(birth, "dd-MM-yyyy"), F.lit(settings.UNKNOWN_TEXT)).alias("birth"),
        F.date_format(death, "dd-MM-yyyy").alias("death"),
        F.when(F.length("biography") > 1, F.col("biography")).alias("biography"))


def _person_credits(persons: DataFrame, kind: str) -> DataFrame:
    entries = persons.select(F.col("id").alias("person_id"), F.posexplode(
        F.col(f"combined_credits.{kind}")).alias("position", "c"))
    return entries.select("person_id", F.lit(kind).alias("kind"), "position", "c.*")


def credits_in_catalog(persons: DataFrame, catalog_ids: DataFrame,
                       with_genres: bool = False) -> DataFrame:
    """Film credits (cast and crew) of each person whose film is in the catalog.

    ``catalog_ids`` has one column ``film_id``; the restriction is a left semi join.
    """
    cast = _person_credits(persons, "cast").select(
        "person_id", "kind", "position", F.col("id").alias("film_id"), "media_type", "title",
        "order", "character", F.lit(None).cast("string").alias("job"), "popularity",
        "vote_average", "vote_count", "poster_path", "genre_ids")
    crew = _person_credits(persons, "crew").select(
        "person_id", "kind", "position", F.col("id").alias("film_id"), "media_type", "title",
        F.lit(None).cast("int").alias("order"), F.lit(None).cast("string").alias("character"),
        "job", "popularity", "vote_average", "vote_count", "poster_path", "genre_ids")
    films = cast.unionByName(crew).where(F.col("media_type") == "movie")
    inside = films.join(catalog_ids.select("film_id"), "film_id", "left_semi")
    cols = ["person_id", "kind", "position", "film_id", "title", "order", "character", "job",
            "popularity", "vote_average", "vote_count"]
    return inside.select(*cols, *(["poster_path", "genre_ids"] if with_genres else []))


def credit_display_titles(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Each credit under its film's disambiguated title when the film has one."""
    t = titles.select(F.col("tmdb_id").alias("film_id"), F.col("title").alias("_display"), F.lit(True).alias("_found"))
    return credits.join(t, "film_id", "left").select(
        "person_id", "kind", "position", F.when(F.col("_found"), F.col("_display")).otherwise(F.col("title")).alias("title"),
        *[c for c in credits.columns if c not in ("person_id", "kind", "position", "title")])


def _filmography(credits: DataFrame, size: int) -> DataFrame:
    first = top_k_per_group(credits, ["person_id", "film_id"], [F.col("position")], 1).drop("rank")
    order = [F.col(c).desc_nulls_last() for c in ("popularity", "vote_average", "vote_count")]
    return top_k_per_group(first, ["person_id"], [*order, F.col("film_id")], size)


def _acting(credits: DataFrame, titles: DataFrame, size: int, max_order: int,
            excluded_genres: Sequence[int]) -> DataFrame:
    banned = F.array(*[F.lit(g) for g in excluded_genres])
    lead = credits.where((F.col("kind") == "cast") & (F.col("order") <= max_order)
                         & ~F.coalesce(F.arrays_overlap(F.array_compact("genre_ids"), banned), F.lit(False)))
    ranked = _filmography(credit_display_titles(lead, titles), size)
    return ranked.select("person_id", "rank", "film_id", "title", "poster_path", "character")


def _directing(credits: DataFrame, titles: DataFrame, size: int) -> DataFrame:
    directed = credits.where((F.col("kind") == "crew") & (F.col("job") == "Director"))
    ranked = _filmography(credit_display_titles(directed, titles), size)
    return ranked.select("person_id", "rank", "film_id", "title", "poster_path")


def actor_filmography(persons: DataFrame, catalog_ids: DataFrame, titles: DataFrame,
                      size: int = 8, max_order: int = 3,
                      excluded_genres: Sequence[int] = settings.FILMOGRAPHY_EXCLUDED_GENRES) -> DataFrame:
    """Each person's ``size`` best-known leading catalog roles, with character names."""
    credits = credits_in_catalog(persons, catalog_ids, with_genres=True)
    return _acting(credits, titles, size, max_order, excluded_genres)


def director_filmography(persons: DataFrame, catalog_ids: DataFrame, titles: DataFrame,
                         size: int = 8) -> DataFrame:
    """Each person's ``size`` best-known catalog films as director."""
    return _directing(credits_in_catalog(persons, catalog_ids, with_genres=True), titles, size)


def cast_characters(latest: DataFrame, flat: DataFrame) -> DataFrame:
    """The character each lead actor plays in each film, from the film's own cast list.

    ``latest`` holds the counted detail record per film. The last cast entry for the actor
    wins; an actor without an entry gets ``''``.
    """
    leads = flat.select(F.col("id").alias("film_id"),
                        F.explode(F.array_distinct("actors_ids")).alias("person_id"))
    cast = latest.select(F.col("id").alias("film_id"),
                         F.posexplode("credits.cast").alias("_pos", "c")).select(
        "film_id", "_pos", F.col("c.id").alias("person_id"), F.col("c.character").alias("_char"))
    cast = cast.join(leads, ["film_id", "person_id"], "left_semi")
    last = cast.groupBy("film_id", "person_id").agg(
        F.max_by("_char", "_pos").alias("_char"), F.count(F.lit(1)).alias("_n"))
    return leads.join(last, ["film_id", "person_id"], "left").select(
        "film_id", "person_id",
        F.when(F.col("_n").isNull(), F.lit("")).otherwise(F.col("_char")).alias("character"))


def _placed_pairs(display: DataFrame) -> DataFrame:
    """The pairs of :func:`pair_names_ids`, each with the first place of its name in the list."""
    def pairs(role: str, names: str, ids: str) -> DataFrame:
        exploded = display.select("tmdb_id", F.col(ids).alias("_ids"), F.posexplode(
            F.split(F.col(names), ", ")).alias("_pos", "name"))
        return (exploded.where(F.col("_pos") < F.size("_ids"))
                .select("tmdb_id", F.lit(role).alias("role"), "name", "_pos",
                        F.try_element_at(F.col("_ids"), F.col("_pos") + 1).alias("person_id")))

    both = pairs("actor", "actors", "actors_ids").unionByName(
        pairs("director", "director", "director_ids"))
    return both.groupBy("tmdb_id", "role", "name").agg(
        F.max_by("person_id", "_pos").alias("person_id"), F.min("_pos").alias("place"))


def pair_names_ids(display: DataFrame) -> DataFrame:
    """Listed actor and director names paired with their ids, position by position.

    Pairs stop at the shorter of names and ids; a name listed twice keeps its last id.
    """
    return _placed_pairs(display).drop("place")


def film_pages(display: DataFrame, characters: DataFrame, persons: DataFrame, similar: DataFrame) -> DataFrame:
    """One row per film with all that its page shows.

    ``people`` lists the directors, then the actors, in the film's own order, with portrait and
    character; ``similar`` the neighbours by rank. Films without people or neighbours have empty lists.
    """
    portraits = persons.where("profile_path != ''").select(
        F.col("id").alias("person_id"), F.concat(F.lit(settings.PORTRAIT_URL), F.col("profile_path")).alias("_portrait"))
    roles = characters.select(F.col("film_id").alias("tmdb_id"), "person_id", "character", F.lit(True).alias("_cast"))
    person = F.struct("role", "person_id", "name", F.when(F.col("_cast"), F.col("character")).otherwise(F.lit("")).alias("character"),
                      F.coalesce("_portrait", F.lit(settings.NO_PORTRAIT_URL)).alias("portrait"))
    people = (_placed_pairs(display).join(roles, ["tmdb_id", "person_id"], "left").join(portraits, "person_id", "left")
              .groupBy("tmdb_id").agg(F.array_sort(F.collect_list(F.struct(
                  (F.col("role") == "actor").alias("_second"), "place", person.alias("person")))).alias("_people")))
    neighbours = similar.groupBy(F.col("seed_id").alias("tmdb_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "film_id"))).alias("_similar"))
    page = display.join(film_cards(display), "tmdb_id").join(people, "tmdb_id", "left").join(neighbours, "tmdb_id", "left")
    return page.select(
        "tmdb_id", "title", "date", "image", "titre_genres", "duration", "tagline", "rating", "band", "overview",
        F.concat(F.replace("youtube", F.lit("watch?v="), F.lit("embed/")), F.lit("?autoplay=0&mute=1")).alias("trailer"),
        F.coalesce(F.transform("_people", lambda p: p["person"]), F.array()).alias("people"),
        F.coalesce(F.transform("_similar", lambda p: p["film_id"]), F.array()).alias("similar"))


def lookup_films(display: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve requests (titles, else ids) to the matching film with the smallest id."""
    return first_match(requests, display, "request", ["titre_str", "titre_id"], "tmdb_id",
                       ["titre_id", "titre_str"])


def filter_keyword(display: DataFrame, term: str) -> DataFrame:
    """Films whose keyword text contains ``term`` (literal, case-sensitive)."""
    return filters.contains_text(display, "keywords", term).select("tmdb_id", "titre_str", "keywords")


def person_pages(persons: DataFrame, catalog_ids: DataFrame, titles: DataFrame,
                 as_of: _dt.date | None = None) -> DataFrame:
    """One page row per person: profile facts, catalog film counts and best-known film.

    The person's catalog credits feed the counts and both filmographies, so they are written
    once to the shared work folder and read three times.
    """
    profiles = person_profiles(persons, as_of)
    credits = stage(credits_in_catalog(persons, catalog_ids, with_genres=True), "person-credits")
    counts = credits.groupBy("person_id").agg(
        F.count_distinct(F.when(F.col("kind") == "cast", F.col("film_id"))).alias("acted"),
        F.count_distinct(F.when((F.col("kind") == "crew") & (F.col("job") == "Director"),
                                F.col("film_id"))).alias("directed"))
    acting = (_acting(credits, titles, 1, 3, settings.FILMOGRAPHY_EXCLUDED_GENRES)
              .select("person_id", F.col("title").alias("_acting")))
    directing = _directing(credits, titles, 1).select("person_id", F.col("title").alias("_directing"))
    page = (profiles.withColumnRenamed("id", "person_id")
            .join(counts, "person_id", "left").join(acting, "person_id", "left")
            .join(directing, "person_id", "left"))
    return page.select(F.col("person_id").alias("id"), "name", "age", "birth",
                       F.coalesce("acted", F.lit(0)).cast("bigint").alias("acted"),
                       F.coalesce("directed", F.lit(0)).cast("bigint").alias("directed"),
                       F.coalesce("_acting", "_directing").alias("best_known"))
