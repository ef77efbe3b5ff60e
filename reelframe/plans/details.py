"""Recommender tables built from landed film details, and the discovery id sets.

``flatten_details`` turns nested detail records into one flat row per valid film (the
``machine_learning`` table); ``build_display_catalog`` renames and joins lists for display
(``site_web``); ``build_features`` normalizes text into the recommender's feature string
(``machine_learning_final``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe import settings
from reelframe.functions import text as tx
from reelframe.functions.lists import join_list, pluck
from reelframe.operators.cleaning import keep_last
from reelframe.operators.projection import rename_columns
from reelframe.settings import DiscoveryFilter

def french_stop_words() -> list[str]:
    """French stop words removed from overviews: Spark's default French list."""
    return StopWordsRemover.loadDefaultStopWords("french")


FLAT_COLUMNS = [
    "id", "imdb_id", "title", "overview", "tagline", "release_date", "runtime", "budget",
    "revenue", "popularity", "vote_average", "vote_count", "genres",
    "production_companies_name", "production_countries", "keywords", "actors", "actors_ids",
    "director", "director_ids", "url", "image", "youtube",
]
DISPLAY_COLUMNS = [
    "titre_id", "titre_str", "titre_genres", "actors", "actors_ids", "director", "director_ids",
    "keywords", "tmdb_id", "overview", "popularity", "date", "rating_avg", "rating_vote", "url",
    "image", "youtube", "titre_clean", "runtime", "tagline",
]
FEATURE_COLUMNS = DISPLAY_COLUMNS[:-2] + ["one_for_all"]


def latest_details(details: DataFrame) -> DataFrame:
    """Per film id, the record with the largest ``seq``; error bodies (null id) are skipped."""
    return keep_last(details.where(F.col("id").isNotNull()), "id", [F.col("seq").desc()])


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def passes_discovery(details: DataFrame, f: DiscoveryFilter, as_of_date: _dt.date) -> Column:
    release = F.try_to_date(F.col("release_date"), "yyyy-MM-dd")
    has_excluded = F.exists(F.col("genres"), lambda g: g["id"] == F.lit(f.excluded_genre_id))
    return ((F.col("adult") == F.lit(False))
            & release.between(F.lit(_dt.date.fromisoformat(f.min_release)), F.lit(as_of_date))
            & (F.col("vote_average") >= f.min_vote_average)
            & (F.col("vote_count") >= f.min_vote_count)
            & F.col("runtime").between(f.min_runtime, f.max_runtime)
            & ~F.coalesce(has_excluded, F.lit(False)))


def rejection_reason() -> Column:
    """Why a record lacks what a film card needs, or null when it is complete."""
    return (F.when(_empty(F.col("imdb_id")), F.lit("missing imdb_id"))
            .when(_empty(F.col("poster_path")), F.lit("missing poster_path"))
            .when(F.col("videos").isNull(), F.lit("missing videos"))
            .when(F.col("keywords").isNull(), F.lit("missing keywords"))
            .when(F.col("credits").isNull(), F.lit("missing credits")))


def screened_details(details: DataFrame, f: DiscoveryFilter = DiscoveryFilter(),
                     as_of_date: _dt.date | None = None) -> DataFrame:
    """Latest records that pass the discovery filter, with a ``reject_reason`` column."""
    as_of = as_of_date or settings.today()
    latest = latest_details(details)
    return latest.where(passes_discovery(latest, f, as_of)).withColumn(
        "reject_reason", rejection_reason())


def rejected_details(details: DataFrame, f: DiscoveryFilter = DiscoveryFilter(),
                     as_of_date: _dt.date | None = None) -> DataFrame:
    """Records dropped for a missing required field: id, seq, imdb_id and the reason."""
    return (screened_details(details, f, as_of_date).where(F.col("reject_reason").isNotNull())
            .select("id", "seq", "imdb_id", "reject_reason"))


def first_names(named: Column, n: int) -> Column:
    """Names of the first ``n`` entries of an array of named structs (the leading keywords)."""
    return F.slice(pluck(named, "name"), 1, n)


def lead_cast(cast: Column, max_billing: int) -> Column:
    """Cast entries of acting department billed at position ``max_billing`` or earlier."""
    return F.filter(cast, lambda c: (c["known_for_department"] == "Acting") & (c["order"] <= max_billing))


def directors(crew: Column) -> Column:
    """Crew entries whose job is ``Director``."""
    return F.filter(crew, lambda c: c["job"] == "Director")


def trailer_url(videos: Column) -> Column:
    """Watch link of the first video, or of the fallback trailer when there is none."""
    return F.when(F.size(videos) > 0, F.concat(F.lit(settings.WATCH_URL), videos[0]["key"])).otherwise(
        F.lit(settings.WATCH_URL + settings.FALLBACK_TRAILER_KEY))


def flatten_details(details: DataFrame, f: DiscoveryFilter = DiscoveryFilter(),
                    as_of_date: _dt.date | None = None) -> DataFrame:
    """One flat recommender row per valid film (see module docstring)."""
    valid = screened_details(details, f, as_of_date).where(F.col("reject_reason").isNull())
    cast = lead_cast(F.col("credits.cast"), f.max_billing)
    crew = directors(F.col("credits.crew"))
    return valid.select(
        "id", "imdb_id", "title", "overview", "tagline",
        F.try_to_date(F.col("release_date"), "yyyy-MM-dd").alias("release_date"),
        "runtime", "budget", "revenue", "popularity", "vote_average", "vote_count",
        pluck(F.col("genres"), "name").alias("genres"),
        pluck(F.col("production_companies"), "name").alias("production_companies_name"),
        pluck(F.col("production_countries"), "iso_3166_1").alias("production_countries"),
        first_names(F.col("keywords.keywords"), f.max_keywords).alias("keywords"),
        pluck(cast, "name").alias("actors"), pluck(cast, "id").alias("actors_ids"),
        pluck(crew, "name").alias("director"), pluck(crew, "id").alias("director_ids"),
        F.concat(F.lit(settings.IMDB_TITLE_URL), F.col("imdb_id")).alias("url"),
        F.concat(F.lit(settings.POSTER_URL), F.col("poster_path")).alias("image"),
        trailer_url(F.col("videos.results")).alias("youtube"))


def build_display_catalog(flat: DataFrame) -> DataFrame:
    """Display rows: renamed columns, ``", "``-joined lists, lower-case title, release year."""
    renamed = rename_columns(flat, ["imdb_id", "title", "genres", "id", "release_date", "vote_average",
                                    "vote_count"],
                             ["titre_id", "titre_str", "titre_genres", "tmdb_id", "date", "rating_avg",
                              "rating_vote"])
    return renamed.select(
        "titre_id", "titre_str", join_list(F.col("titre_genres")).alias("titre_genres"),
        join_list(F.col("actors")).alias("actors"), "actors_ids",
        join_list(F.col("director")).alias("director"), "director_ids",
        join_list(F.col("keywords")).alias("keywords"), "tmdb_id", "overview", "popularity",
        F.year("date").alias("date"), "rating_avg", "rating_vote", "url", "image", "youtube",
        F.lower("titre_str").alias("titre_clean"), "runtime", "tagline")


def _overview_words(overview: Column) -> Column:
    """The folded, lower-cased ``a-z`` words of an overview that are not French stop words."""
    folded = tx.fold_accents(F.coalesce(overview, F.lit("None")))
    words = F.regexp_extract_all(F.lower(folded), F.lit("[a-z]+"), 0)
    stop = F.array(*[F.lit(w) for w in french_stop_words()])
    return F.filter(words, lambda w: ~F.array_contains(stop, w))


def _unique_lemmas(lemmas: DataFrame) -> DataFrame:
    return lemmas.groupBy("word").agg(F.min("lemma").alias("lemma"))


def clean_overviews(display: DataFrame, lemmas: DataFrame, key: str = "tmdb_id") -> DataFrame:
    """Per film, its folded overview reduced to lemmatized non-stop-words joined by spaces.

    The lemmas are joined word by word, and the words are put back in order per film.
    """
    exploded = display.select(key, F.posexplode(_overview_words(F.col("overview"))).alias("_pos", "word"))
    replaced = (exploded.join(_unique_lemmas(lemmas), "word", "left")
                .select(key, "_pos", F.coalesce("lemma", "word").alias("_word")))
    joined = replaced.groupBy(key).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("_pos", "_word"))), lambda s: s["_word"]), " ")
        .alias("_overview"))
    return display.select(key).join(joined, key, "left").select(
        key, F.coalesce("_overview", F.lit("")).alias("overview"))


def build_features(display: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Recommender features: folded text, cleaned overview, squashed lists, feature string."""
    def fold(c: str) -> Column:
        return tx.fold_accents(F.coalesce(F.col(c), F.lit("None")))

    base = display.drop("overview").join(clean_overviews(display, lemmas), "tmdb_id")
    squashed = {c: tx.squash(fold(c)) for c in ("titre_genres", "actors", "director", "keywords")}
    out = base.select(
        "titre_id", "titre_str", squashed["titre_genres"].alias("titre_genres"),
        squashed["actors"].alias("actors"), "actors_ids", squashed["director"].alias("director"),
        "director_ids", squashed["keywords"].alias("keywords"), "tmdb_id",
        tx.squash(F.col("overview")).alias("overview"), "popularity", "date", "rating_avg",
        "rating_vote", "url", "image", "youtube", fold("titre_clean").alias("titre_clean"))
    return out.withColumn("one_for_all", F.concat_ws(
        " ", "keywords", "actors", "director", "titre_genres"))


# Discovery ---------------------------------------------------------------------------------

def discovery_entries(pages: DataFrame) -> DataFrame:
    """Every result entry of pages that have results, with page ``seq`` and 0-based position."""
    return (pages.where(F.col("results").isNotNull())
            .select("seq", F.posexplode("results").alias("position", "r"))
            .select("seq", "position", "r.*")
            .where(F.col("id").isNotNull()))


def discovered_ids(pages: DataFrame) -> DataFrame:
    """Distinct discovered ids with their first sighting and the number of pages listing them."""
    entries = discovery_entries(pages)
    return entries.groupBy("id").agg(
        F.min_by(F.struct("seq", "position", "title"), F.struct("seq", "position")).alias("_first"),
        F.count_distinct("seq").alias("pages")).select(
        "id", F.col("_first.seq").alias("first_seq"),
        F.col("_first.position").alias("first_position"),
        F.col("_first.title").alias("title"), "pages")


def pending_detail_ids(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Discovered ids without a successfully landed detail record (to resume a crawl)."""
    landed = details.where(F.col("id").isNotNull() & F.col("success").isNull()).select("id")
    return discovered_ids(pages).join(landed, "id", "left_anti").select("id", "first_seq")


def refresh_discovery_ids(pages: DataFrame, start_date: _dt.date = _dt.date(2023, 5, 1),
                          as_of_date: _dt.date | None = None) -> DataFrame:
    """Discovered non-adult ids released from ``start_date`` to ``as_of_date``."""
    as_of = as_of_date or settings.today()
    released = F.try_to_date(F.col("release_date"), "yyyy-MM-dd")
    kept = discovery_entries(pages).where(
        (F.col("adult") == F.lit(False)) & released.between(F.lit(start_date), F.lit(as_of)))
    return kept.groupBy("id").agg(F.min("seq").alias("first_seq"))
