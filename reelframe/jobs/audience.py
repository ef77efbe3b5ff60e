"""Jobs over what the film site's users rated and searched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.jobs.common import store
from reelframe.jobs.inputs import Build
from reelframe.jobs.recommender import FLAT_SQL_CTES
from reelframe.plans import audience
from reelframe.sources.sinks import stage


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def recommend_for_users(spark: SparkSession, data_dir: str, least: float = 7.0, top: int = 6, out_dir: str | None = None) -> DataFrame:
    """Store the catalog films most like those that each user rated highly and not seen yet."""
    found = audience.recommend_for_users(Build(spark, data_dir).features, _table(spark, data_dir, "user_ratings"), least, top)
    return store(spark, found, "recommendations", out_dir)


def evaluate_recommendations(spark: SparkSession, data_dir: str, least: float = 7.0, shown: int = 6, out_dir: str | None = None) -> DataFrame:
    """How high does the recommender rank the film that each user liked last?

    Also stores the share of those films among the first ``shown`` as ``recommendation_quality``.
    """
    places = stage(audience.evaluate_recommendations(Build(spark, data_dir).features, _table(spark, data_dir, "user_ratings"), least), "places")
    store(spark, audience.share_found(places, shown), "recommendation_quality", out_dir)
    return places


def learn_user_tastes(spark: SparkSession, data_dir: str, top: int = 6, out_dir: str | None = None) -> DataFrame:
    """How well are users' latest ratings predicted? Also stores each user's best films as ``best_films``."""
    b = Build(spark, data_dir)
    tested, best = audience.learn_user_tastes(b.flat, b.latest_details, _table(spark, data_dir, "user_ratings"), top)
    store(spark, best, "best_films", out_dir)
    return tested


def weekly_charts(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Which catalog films did most users watch in each week?"""
    return audience.weekly_charts(Build(spark, data_dir).display, _table(spark, data_dir, "user_ratings"), top)


def ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which film facts were known when each rating was given?"""
    return audience.ratings_as_of(_table(spark, data_dir, "user_ratings"), Build(spark, data_dir).sources.film_details())


def search_titles_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which catalog films does each typed search find?"""
    return audience.search_titles(Build(spark, data_dir).features, _table(spark, data_dir, "title_queries"))


def search_titles_typos(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Which catalog films did users mean whose searches have typing errors?"""
    return audience.search_titles_typos(Build(spark, data_dir).features, _table(spark, data_dir, "title_queries"), max_edits)


# Reference SQL (DuckDB) over the raw tables, stating what the jobs above return. --------------

RATINGS_AS_OF_SQL = """SELECT r.seq, r.user_id, r.film_id, r.rating, r.rated_at, d.seq AS details_seq, d.popularity, d.vote_average, d.vote_count
FROM (SELECT DISTINCT * FROM user_ratings) r
LEFT JOIN (SELECT DISTINCT seq, id, fetched_at, popularity, vote_average, vote_count FROM film_details) d ON d.id = r.film_id AND d.fetched_at <= r.rated_at
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY d.fetched_at DESC NULLS LAST, d.seq DESC) = 1"""

WEEKLY_CHARTS_SQL = f"""WITH {FLAT_SQL_CTES},
viewers AS (
  SELECT date_trunc('week', rated_at)::DATE AS week, film_id, count(DISTINCT user_id) AS viewers
  FROM user_ratings WHERE film_id IN (SELECT tmdb_id FROM display) GROUP BY ALL),
charts AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY viewers DESC, film_id) AS rank FROM viewers QUALIFY rank <= 10)
SELECT c.week, c.rank, c.film_id, d.titre_str, c.viewers, p.rank AS previous,
  (SELECT count(*) FROM charts o WHERE o.film_id = c.film_id AND o.week <= c.week) AS weeks
FROM charts c JOIN display d ON d.tmdb_id = c.film_id
LEFT JOIN charts p ON p.film_id = c.film_id AND p.week = c.week - 7"""
