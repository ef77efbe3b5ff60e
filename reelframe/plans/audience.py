"""What the film site's users rated and searched, joined to the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions import text as tx
from reelframe.operators.as_of import join_as_of
from reelframe.operators.places import place_of_target
from reelframe.operators.profiles import film_weights, nearest_to_profiles
from reelframe.operators.ranking import top_k_per_group
from reelframe.operators.similarity import TermIndex
from reelframe.operators.tastes import Tastes
from reelframe.operators.text_search import containing, within_edits
from reelframe.sources.sinks import stage


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """The latest rating (greatest ``seq``) of each user and film; it may be null."""
    return (ratings.groupBy("user_id", "film_id").agg(F.max(F.struct("seq", "rating")).alias("last"))
            .select("user_id", "film_id", "last.seq", "last.rating"))


def liked_films(ratings: DataFrame, index: TermIndex, least: float) -> DataFrame:
    """``(user_id, film, seq)``: the catalog films that each user last rated ``least`` or more."""
    return (counted_ratings(ratings).where((F.col("rating") >= least) & ~F.isnan("rating"))
            .join(index.films, F.col("film_id") == F.col("film"), "left_semi").select("user_id", F.col("film_id").alias("film"), "seq"))


def _profiles(liked: DataFrame, weights: DataFrame) -> DataFrame:
    """Each user's taste as ``(profile, term, share)``: the mean of the liked films' terms."""
    number = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("films"))
    return (liked.join(weights, "film").groupBy("user_id", "term").agg(F.sum("weight").alias("total"))
            .join(number, "user_id").select(F.col("user_id").alias("profile"), "term", (F.col("total") / F.col("films")).alias("share")))


def recommend_for_users(features: DataFrame, ratings: DataFrame, least: float = 7.0, top: int = 6, hot_df: int = 200) -> DataFrame:
    """The ``top`` catalog films of each user by mean cosine with the films they rated ``least`` or more.

    The mean of cosines is a dot product with one profile of terms per user, so the number of
    liked films doesn't multiply the work. Films that a user has rated or seen are left out.
    """
    index = TermIndex(features)
    profiles = _profiles(liked_films(ratings, index, least), film_weights(index))
    seen = ratings.select(F.col("user_id").alias("profile"), F.col("film_id").alias("film")).distinct()
    return nearest_to_profiles(index, stage(profiles, "profiles"), seen, top, hot_df).select(
        F.col("profile").alias("user_id"), "rank", F.col("film").alias("film_id"), "score")


def evaluate_recommendations(features: DataFrame, ratings: DataFrame, least: float = 7.0) -> DataFrame:
    """Where the film that each user liked last ranks if it is recommended from the others they liked.

    Users with one liked film have no row. ``rank`` is null if the hidden film shares no term with the others.
    """
    index = TermIndex(features)
    weights = stage(film_weights(index), "film-weights")
    liked = stage(liked_films(ratings, index, least), "liked")
    hidden = stage(liked.groupBy("user_id").agg(F.max(F.struct("seq", "film")).alias("last"), F.count(F.lit(1)).alias("films"))
                   .where("films > 1").select("user_id", F.col("last.film").alias("film")), "hidden")
    rest = liked.join(hidden, "user_id", "left_semi").join(hidden, ["user_id", "film"], "left_anti")
    seen = ratings.select("user_id", F.col("film_id").alias("film")).distinct().join(hidden, ["user_id", "film"], "left_anti")
    places = place_of_target(weights, stage(_profiles(rest, weights), "profiles"), hidden.toDF("profile", "target"),
                             seen.withColumnRenamed("user_id", "profile"))
    return places.select(F.col("profile").alias("user_id"), F.col("target").alias("hidden_id"), "rank", "candidates")


def share_found(places: DataFrame, shown: int = 6) -> DataFrame:
    """How many hidden films there are, and the share of them among the first ``shown``."""
    return places.agg(F.count(F.lit(1)).alias("users"), F.avg(F.coalesce(F.col("rank") <= shown, F.lit(False)).cast("int")).alias("share"))


def learn_user_tastes(flat: DataFrame, details: DataFrame, ratings: DataFrame, top: int = 6) -> tuple[DataFrame, DataFrame]:
    """Each user's latest rating beside its prediction, and the ``top`` catalog films of every user.

    The latest rating of a user with several is hidden from the model. A film's kind is its main
    genre. Films that a user has rated or seen are left out of the list.
    """
    kind = F.coalesce(F.get("genres.name", F.lit(0)), F.lit("")).alias("kind")
    kinds = details.where("id IS NOT NULL").select(F.col("id").alias("film"), kind)
    rated = (counted_ratings(ratings).where("rating IS NOT NULL AND NOT isnan(rating)")
             .select(F.col("user_id").alias("user"), F.col("film_id").alias("film"), "seq", "rating")
             .join(kinds, "film", "left").fillna("", ["kind"]))
    rated = stage(rated, "rated")
    last = rated.groupBy("user").agg(F.max("seq").alias("last"), F.count(F.lit(1)).alias("films"))
    rated = rated.join(last, "user").withColumn("hidden", (F.col("seq") == F.col("last")) & (F.col("films") > 1))
    tastes = Tastes(rated.where("NOT hidden"))
    tested = tastes.predict(rated.where("hidden").select("user", "film", "kind", "rating")).select(
        F.col("user").alias("user_id"), F.col("film").alias("film_id"), "rating", "predicted")
    films = flat.select(F.col("id").alias("film"), F.coalesce(F.get("genres", F.lit(0)), F.lit("")).alias("kind"))
    seen = ratings.select(F.col("user_id").alias("user"), F.col("film_id").alias("film")).distinct()
    best = tastes.best_films(films, rated.select("user"), seen, top)
    return tested, best.withColumnsRenamed({"user": "user_id", "film": "film_id"})


def ratings_as_of(ratings: DataFrame, details: DataFrame) -> DataFrame:
    """Each rating with the film record that had been fetched when the user rated."""
    records = details.where("id IS NOT NULL").select(
        F.col("id").alias("_film"), "fetched_at", F.col("seq").alias("details_seq"), "popularity", "vote_average", "vote_count")
    once = ratings.select("seq", "user_id", "film_id", "rating", "rated_at").dropDuplicates(["seq"])
    return join_as_of(once, records, "film_id", "rated_at", "_film", "fetched_at", "details_seq",
                      ["details_seq", "popularity", "vote_average", "vote_count"])


def _search_key(text: Column) -> Column:
    return tx.squash(tx.fold_accents(text))


def search_titles(features: DataFrame, queries: DataFrame) -> DataFrame:
    """All films that each typed search finds; one row without a film for a search that finds none.

    A search that starts with ``tt`` looks for ids that contain it, any other one for titles that
    contain it, whatever the case, accents, spaces, hyphens, apostrophes and colons.
    """
    lower = F.lower("query")
    by_id = F.startswith(lower, F.lit("tt"))
    asked = queries.select("query_id", F.coalesce(by_id, F.lit(False)).alias("by_id"), F.when(by_id, lower).otherwise(_search_key(lower)).alias("search"))
    ids = containing(features, asked.where("by_id"), "tmdb_id", "titre_id")
    titles = containing(features.select("tmdb_id", _search_key(F.col("titre_clean")).alias("title")), asked.where("NOT by_id"), "tmdb_id", "title")
    found = ids.withColumn("by_id", F.lit(True)).union(titles.withColumn("by_id", F.lit(False)))
    films = found.join(features.select(F.col("tmdb_id").alias("key"), "titre_id", "titre_str"), "key")
    return asked.join(films, ["by_id", "search"], "left").select("query_id", F.col("key").alias("tmdb_id"), "titre_id", "titre_str")


def search_titles_typos(features: DataFrame, queries: DataFrame, max_edits: int = 2) -> DataFrame:
    """The films whose whole title is at most ``max_edits`` typing errors away from each typed search."""
    asked = (queries.where(~F.startswith(F.lower("query"), F.lit("tt")))
             .select("query_id", _search_key(F.lower("query")).alias("search")))
    titles = features.select("tmdb_id", _search_key(F.col("titre_clean")).alias("title"))
    found = within_edits(titles, asked, max_edits, "tmdb_id", "title").withColumnRenamed("key", "tmdb_id")
    return (asked.join(found, "search").join(features.select("tmdb_id", "titre_str"), "tmdb_id")
            .select("query_id", "tmdb_id", "titre_str", "edits"))


def weekly_charts(display: DataFrame, ratings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` catalog films of each week (from Monday) by the number of users who watched them.

    A rating, null or not, means that the user has watched the film. Ties go to the smaller film id.
    """
    day = F.to_date("rated_at")
    watched = ratings.select(F.date_sub(day, F.weekday(day)).alias("week"), "film_id", "user_id").distinct()
    viewers = (watched.join(display.select(F.col("tmdb_id").alias("film_id")), "film_id", "left_semi")
               .groupBy("week", "film_id").agg(F.count(F.lit(1)).alias("viewers")))
    charts = top_k_per_group(viewers, ["week"], [F.col("viewers").desc(), F.col("film_id")], top)
    past = Window.partitionBy("film_id").orderBy("week")
    week_before = F.lag("week").over(past) == F.date_sub("week", 7)
    history = (charts.withColumn("previous", F.when(week_before, F.lag("rank").over(past)))
               .withColumn("weeks", F.row_number().over(past).cast("bigint")))
    return history.join(display.select(F.col("tmdb_id").alias("film_id"), "titre_str"), "film_id").select(
        "week", "rank", "film_id", "titre_str", "viewers", "previous", "weeks")
