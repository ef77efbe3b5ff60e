"""Serving jobs: the tables behind the catalog's film and person pages."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelframe.jobs.common import store
from reelframe.jobs.inputs import Build
from reelframe.jobs.recommender import FLAT_SQL_CTES, similar_films
from reelframe.plans import serving


def disambiguate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display title of every catalog film: repeated titles get their year."""
    return serving.disambiguate_titles(Build(spark, data_dir).display)


def sorted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All display titles numbered in code-point order, as offered for selection."""
    return serving.sorted_titles(serving.disambiguate_titles(Build(spark, data_dir).display))


def genre_shelves(spark: SparkSession, data_dir: str, genres: Sequence[str] | None = None,
                  size: int = 10) -> DataFrame:
    """The ten newest, most popular films per genre shelf (animation on its own shelf)."""
    return serving.genre_shelves(Build(spark, data_dir).display, genres, size)


def film_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card fields per film: runtime text, rounded rating, its band, title without year."""
    return serving.film_cards(Build(spark, data_dir).display)


def person_profiles(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Age, formatted dates and usable biography of every person with landed details."""
    return serving.person_profiles(Build(spark, data_dir).sources.person_details(), as_of)


def credits_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and crew film credits of every person, kept when the film is in the catalog."""
    b = Build(spark, data_dir)
    return serving.credits_in_catalog(b.sources.person_details(), b.catalog_ids)


def credit_display_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog credit shown under its film's display title."""
    b = Build(spark, data_dir)
    credits = serving.credits_in_catalog(b.sources.person_details(), b.catalog_ids)
    titles = serving.disambiguate_titles(b.display)
    return serving.credit_display_titles(credits, titles).select(
        "person_id", "kind", "position", "title")


def actor_filmography(spark: SparkSession, data_dir: str, size: int = 8, max_order: int = 3) -> DataFrame:
    """Each person's best-known leading catalog roles, with character names."""
    b = Build(spark, data_dir)
    return serving.actor_filmography(b.sources.person_details(), b.catalog_ids,
                                     serving.disambiguate_titles(b.display), size, max_order)


def director_filmography(spark: SparkSession, data_dir: str, size: int = 8) -> DataFrame:
    """Each person's best-known catalog films as director."""
    b = Build(spark, data_dir)
    return serving.director_filmography(b.sources.person_details(), b.catalog_ids,
                                        serving.disambiguate_titles(b.display), size)


def cast_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The character each lead actor plays in each catalog film."""
    b = Build(spark, data_dir)
    return serving.cast_characters(b.latest_details, b.flat)


def person_pages(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """One page row per person: profile, catalog film counts, best-known film."""
    b = Build(spark, data_dir)
    return serving.person_pages(b.sources.person_details(), b.catalog_ids,
                                serving.disambiguate_titles(b.display), as_of)


def film_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the page of every catalog film: facts, trailer, people with portraits, similar films."""
    b = Build(spark, data_dir)
    pages = serving.film_pages(b.display, serving.cast_characters(b.latest_details, b.flat), b.sources.person_details(),
                               similar_films(spark, data_dir, top=6))
    return store(spark, pages, "film_pages", out_dir)


# Reference SQL (DuckDB) over the raw tables, stating what the jobs above return. -------------



_TITLES_SQL_CTES = FLAT_SQL_CTES + """,
titles AS (
  SELECT d.tmdb_id, CASE WHEN c.n > 1 AND d.date IS NOT NULL THEN d.titre_str || ' (' || d.date::VARCHAR || ')'
                         ELSE d.titre_str END AS title
  FROM display d LEFT JOIN (SELECT titre_str, count(*) AS n FROM display WHERE titre_str IS NOT NULL
                            GROUP BY titre_str) c ON c.titre_str = d.titre_str)"""

DISAMBIGUATE_TITLES_SQL = f"WITH {_TITLES_SQL_CTES}\nSELECT * FROM titles"

SORTED_TITLES_SQL = f"""WITH {_TITLES_SQL_CTES}
SELECT (row_number() OVER (ORDER BY title NULLS FIRST, tmdb_id))::INTEGER AS rank, title, tmdb_id FROM titles"""

FILM_CARDS_SQL = f"""WITH {_TITLES_SQL_CTES}
SELECT d.tmdb_id, regexp_replace(t.title, ' \\([0-9]{{4}}\\)$', '') AS title,
  CASE WHEN d.runtime IS NOT NULL THEN (d.runtime // 60)::VARCHAR || 'h ' || (d.runtime % 60)::VARCHAR || 'm' END AS duration,
  round_even(d.rating_avg * 10, 0) / 10 AS rating,
  CASE WHEN round_even(d.rating_avg * 10, 0) / 10 >= 7 THEN 3 WHEN round_even(d.rating_avg * 10, 0) / 10 >= 5 THEN 2
       WHEN d.rating_avg IS NOT NULL THEN 1 END AS band
FROM display d JOIN titles t ON t.tmdb_id = d.tmdb_id"""

GENRE_SHELVES_SQL = f"""WITH {_TITLES_SQL_CTES},
names AS (SELECT DISTINCT g AS genre FROM (SELECT unnest(string_split(titre_genres, ', ')) AS g FROM display) WHERE g <> ''),
shelf AS (
  SELECT n.genre, d.tmdb_id, t.title, d.date, d.popularity, d.rating_avg, d.rating_vote
  FROM display d JOIN titles t ON t.tmdb_id = d.tmdb_id JOIN names n
    ON CASE WHEN contains(coalesce(d.titre_genres, ''), 'Animation') THEN n.genre = 'Animation'
            ELSE contains(coalesce(d.titre_genres, ''), n.genre) END),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY genre ORDER BY date DESC NULLS LAST, popularity DESC NULLS LAST,
             rating_avg DESC NULLS LAST, rating_vote DESC NULLS LAST, tmdb_id))::INTEGER AS rank FROM shelf)
SELECT genre, rank, tmdb_id, title, date, popularity FROM ranked WHERE rank <= 10"""

PERSON_PROFILES_SQL_CTES = """
prof AS (
  SELECT id, name, TRY_STRPTIME(birthday, '%Y-%m-%d')::DATE AS b, TRY_STRPTIME(deathday, '%Y-%m-%d')::DATE AS d,
    biography FROM person_details),
profiles AS (
  SELECT id, name, coalesce(floor(date_diff('day', b, coalesce(d, current_date)) / 365)::INTEGER, 0) AS age,
    coalesce(strftime(b, '%d-%m-%Y'), 'Unknow') AS birth, strftime(d, '%d-%m-%Y') AS death,
    CASE WHEN length(biography) > 1 THEN biography END AS biography
  FROM prof)"""

PERSON_PROFILES_SQL = f"WITH {PERSON_PROFILES_SQL_CTES}\nSELECT * FROM profiles"

_CREDITS_SQL_CTES = _TITLES_SQL_CTES + """,
cast_rows AS (
  SELECT id AS person_id, 'cast' AS kind, (generate_subscripts(combined_credits."cast", 1) - 1)::INTEGER AS position,
    unnest(combined_credits."cast") AS c FROM person_details),
crew_rows AS (
  SELECT id AS person_id, 'crew' AS kind, (generate_subscripts(combined_credits.crew, 1) - 1)::INTEGER AS position,
    unnest(combined_credits.crew) AS c FROM person_details),
all_credits AS (
  SELECT person_id, kind, position, c.id AS film_id, c.media_type, c.title, c."order" AS "order",
    c."character" AS "character", NULL::VARCHAR AS job, c.popularity, c.vote_average, c.vote_count,
    c.poster_path, c.genre_ids FROM cast_rows
  UNION ALL
  SELECT person_id, kind, position, c.id, c.media_type, c.title, NULL::INTEGER, NULL::VARCHAR, c.job,
    c.popularity, c.vote_average, c.vote_count, c.poster_path, c.genre_ids FROM crew_rows),
credits AS (SELECT * FROM all_credits WHERE media_type = 'movie' AND film_id IN (SELECT id FROM flat)),
shown AS (SELECT c.* EXCLUDE (title), coalesce(t.title, c.title) AS title
          FROM credits c LEFT JOIN titles t ON t.tmdb_id = c.film_id),
acting AS (
  SELECT * FROM (SELECT * FROM shown WHERE kind = 'cast' AND "order" <= 3
    AND len(list_filter(coalesce(genre_ids, []), lambda g: g IN (99, 10402))) = 0
    QUALIFY row_number() OVER (PARTITION BY person_id, film_id ORDER BY position) = 1)
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY popularity DESC NULLS LAST,
    vote_average DESC NULLS LAST, vote_count DESC NULLS LAST, film_id) <= 8),
directing AS (
  SELECT * FROM (SELECT * FROM shown WHERE kind = 'crew' AND job = 'Director'
    QUALIFY row_number() OVER (PARTITION BY person_id, film_id ORDER BY position) = 1)
  QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY popularity DESC NULLS LAST,
    vote_average DESC NULLS LAST, vote_count DESC NULLS LAST, film_id) <= 8)"""

_RANK_SQL = ("(row_number() OVER (PARTITION BY person_id ORDER BY popularity DESC NULLS LAST, "
             "vote_average DESC NULLS LAST, vote_count DESC NULLS LAST, film_id))::INTEGER")

CREDITS_IN_CATALOG_SQL = f"""WITH {_CREDITS_SQL_CTES}
SELECT person_id, kind, position, film_id, title, "order", "character", job, popularity, vote_average, vote_count
FROM credits"""

CREDIT_DISPLAY_TITLES_SQL = f"""WITH {_CREDITS_SQL_CTES}
SELECT person_id, kind, position, title FROM shown"""

ACTOR_FILMOGRAPHY_SQL = f"""WITH {_CREDITS_SQL_CTES}
SELECT person_id, {_RANK_SQL} AS rank, film_id, title, poster_path, "character" FROM acting"""

DIRECTOR_FILMOGRAPHY_SQL = f"""WITH {_CREDITS_SQL_CTES}
SELECT person_id, {_RANK_SQL} AS rank, film_id, title, poster_path FROM directing"""

CAST_CHARACTERS_SQL = f"""WITH {FLAT_SQL_CTES},
leads AS (SELECT DISTINCT id AS film_id, unnest(actors_ids) AS person_id FROM flat),
entries AS (SELECT id AS film_id, unnest(credits."cast") AS c, generate_subscripts(credits."cast", 1) AS pos FROM latest),
last AS (SELECT film_id, c.id AS person_id, arg_max_null(c."character", pos) AS ch, count(*) AS n
         FROM entries GROUP BY film_id, c.id)
SELECT l.film_id, l.person_id, CASE WHEN x.n IS NULL THEN '' ELSE x.ch END AS "character"
FROM leads l LEFT JOIN last x ON x.film_id = l.film_id AND x.person_id = l.person_id"""

PERSON_PAGES_SQL = f"""WITH {_CREDITS_SQL_CTES}, {PERSON_PROFILES_SQL_CTES},
best_acting AS (SELECT person_id, title FROM acting QUALIFY {_RANK_SQL} = 1),
best_directing AS (SELECT person_id, title FROM directing QUALIFY {_RANK_SQL} = 1),
counts AS (SELECT person_id, count(DISTINCT film_id) FILTER (WHERE kind = 'cast') AS acted,
             count(DISTINCT film_id) FILTER (WHERE kind = 'crew' AND job = 'Director') AS directed
           FROM credits GROUP BY person_id)
SELECT p.id, p.name, p.age, p.birth, coalesce(c.acted, 0) AS acted, coalesce(c.directed, 0) AS directed,
  coalesce(a.title, d.title) AS best_known
FROM profiles p LEFT JOIN counts c ON c.person_id = p.id LEFT JOIN best_acting a ON a.person_id = p.id
LEFT JOIN best_directing d ON d.person_id = p.id"""
