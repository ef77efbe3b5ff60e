"""Recommender jobs: flattened details, display catalog, features, term vectors and neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.jobs.common import store
from reelframe.jobs.inputs import Build
from reelframe.jobs.store import STORED_NEIGHBOURS
from reelframe.operators import filters, similarity
from reelframe.plans import details, serving


def flatten_details(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the flat recommender rows (``machine_learning``) and the rejected records."""
    b = Build(spark, data_dir)
    store(spark, details.rejected_details(b.sources.film_details(), b.discovery, b.as_of_date),
          "machine_learning_rejects", out_dir)
    return store(spark, b.flat, "machine_learning", out_dir)


def display_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the display catalog (``site_web``)."""
    return store(spark, Build(spark, data_dir).display, "site_web", out_dir)


def features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the recommender features (``machine_learning_final``)."""
    return store(spark, Build(spark, data_dir).features, "machine_learning_final", out_dir)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw counts of each film's feature-text terms."""
    return similarity.term_counts(Build(spark, data_dir).features)


def similar_films(spark: SparkSession, data_dir: str, seeds: DataFrame | Sequence[int] | None = None,
                  top: int = 5) -> DataFrame:
    """Exact neighbours of seed films; by default every film of the catalog is a seed.

    A film page may ask for six. For every film as a seed and
    at most that many neighbours, the build's stored neighbour table is read.
    """
    b = Build(spark, data_dir)
    if seeds is None and b._store is not None and top <= STORED_NEIGHBOURS:
        return b._store.table("similar_films").where(F.col("rank") <= top)
    return similarity.nearest_films(b.features, seeds, top)


def similar_films_for_seeds(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Exact neighbours of every catalog film that users rated or marked as seen."""
    rated = spark.read.parquet(f"{data_dir.rstrip('/')}/user_ratings.parquet").select(F.col("film_id").alias("seed_id"))
    neighbours = similar_films(spark, data_dir, top=top)
    return neighbours.join(rated.distinct(), "seed_id", "left_semi").select(*neighbours.columns)


def similar_films_catalog(spark: SparkSession, data_dir: str, top: int = 5,
                          out_dir: str | None = None) -> DataFrame:
    """Store the exact five nearest films of every catalog film.

    Up to six neighbours come from the build's stored neighbour table (built on first use).
    """
    b = Build(spark, data_dir)
    if top <= STORED_NEIGHBOURS and b._store is not None:
        neighbours = b._store.table("similar_films").where(F.col("rank") <= top)
    else:
        neighbours = similarity.similar_films_catalog(b.features, top)
    return store(spark, neighbours, "similar_films", out_dir)


def similar_films_approx(spark: SparkSession, data_dir: str, top: int = 5,
                         hot_df: int = 200) -> DataFrame:
    """Approximate nearest films of every catalog film (bounded candidates, exact scores)."""
    return similarity.similar_films_approx(Build(spark, data_dir).features, top, hot_df)


def search_title(spark: SparkSession, data_dir: str, query: str = "imi", max_rows: int = 1) -> DataFrame:
    """Films whose title matches a free-text query (or whose id matches an id-like query)."""
    return filters.search_title(Build(spark, data_dir).features, query, max_rows)


def lookup_films(spark: SparkSession, data_dir: str, requests: DataFrame | Sequence[str] | None = None
                 ) -> DataFrame:
    """Resolve requested titles or ids to catalog films.

    By default the requests are every title listed in the landed discovery pages, i.e. the
    question "which discovered titles are in the catalog, and as which film?".
    """
    b = Build(spark, data_dir)
    if requests is None:
        req = (details.discovery_entries(b.sources.discovery_pages())
               .select(F.col("title").alias("request")).where(F.col("request").isNotNull()))
    elif isinstance(requests, DataFrame):
        req = requests.select(F.col(requests.columns[0]).alias("request"))
    else:
        req = spark.createDataFrame([(r,) for r in requests], "request string")
    return serving.lookup_films(b.display, req)


def filter_keyword(spark: SparkSession, data_dir: str, term: str = "ïmi") -> DataFrame:
    """Catalog films whose keyword text contains ``term``."""
    return serving.filter_keyword(Build(spark, data_dir).display, term)


def pair_names_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog film's actor and director names paired with their ids."""
    return serving.pair_names_ids(Build(spark, data_dir).display)


# Reference SQL (DuckDB) over the raw tables, stating what the jobs above return. -------------

_RELEASE = "TRY_STRPTIME(release_date, '%Y-%m-%d')::DATE"

# The counted detail record per film, the screened records and the flat recommender rows.
FLAT_SQL_CTES = f"""
latest AS (SELECT * FROM film_details WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
screened AS (
  SELECT * FROM latest
  WHERE adult = false AND {_RELEASE} BETWEEN DATE '1960-01-01' AND current_date
    AND vote_average >= 5 AND vote_count >= 420 AND runtime BETWEEN 63 AND 230
    AND NOT coalesce(list_contains(list_transform(genres, lambda g: g.id), 99), false)),
flat AS (
  SELECT id, imdb_id, title, overview, tagline, {_RELEASE} AS release_date, runtime, budget, revenue,
    popularity, vote_average, vote_count,
    list_transform(genres, lambda g: g.name) AS genres,
    list_transform(production_companies, lambda g: g.name) AS production_companies_name,
    list_transform(production_countries, lambda g: g.iso_3166_1) AS production_countries,
    list_transform(keywords.keywords, lambda k: k.name)[1:10] AS keywords,
    list_transform(list_filter(credits."cast", lambda c: c.known_for_department = 'Acting' AND c."order" <= 2), lambda c: c.name) AS actors,
    list_transform(list_filter(credits."cast", lambda c: c.known_for_department = 'Acting' AND c."order" <= 2), lambda c: c.id) AS actors_ids,
    list_transform(list_filter(credits.crew, lambda c: c.job = 'Director'), lambda c: c.name) AS director,
    list_transform(list_filter(credits.crew, lambda c: c.job = 'Director'), lambda c: c.id) AS director_ids,
    'https://www.imdb.com/title/' || imdb_id AS url,
    'https://image.tmdb.org/t/p/w500' || poster_path AS image,
    CASE WHEN len(videos.results) > 0 THEN 'https://www.youtube.com/watch?v=' || videos.results[1].key
         ELSE 'https://www.youtube.com/watch?v=dQw4w9WgXcQ' END AS youtube
  FROM screened
  WHERE NOT (imdb_id IS NULL OR imdb_id = '' OR poster_path IS NULL OR poster_path = ''
             OR videos IS NULL OR keywords IS NULL OR credits IS NULL)),
display AS (
  SELECT imdb_id AS titre_id, title AS titre_str, array_to_string(genres, ', ') AS titre_genres,
    array_to_string(actors, ', ') AS actors, actors_ids, array_to_string(director, ', ') AS director,
    director_ids, array_to_string(keywords, ', ') AS keywords, id AS tmdb_id, overview, popularity,
    year(release_date) AS date, vote_average AS rating_avg, vote_count AS rating_vote, url, image,
    youtube, lower(title) AS titre_clean, runtime, tagline
  FROM flat)"""

FLATTEN_DETAILS_SQL = f"WITH {FLAT_SQL_CTES}\nSELECT * FROM flat"
BUILD_DISPLAY_CATALOG_SQL = f"WITH {FLAT_SQL_CTES}\nSELECT * FROM display"

FILTER_KEYWORD_SQL = f"""WITH {FLAT_SQL_CTES}
SELECT tmdb_id, titre_str, keywords FROM display WHERE contains(keywords, 'ïmi')"""

PAIR_NAMES_IDS_SQL = f"""WITH {FLAT_SQL_CTES},
pairs AS (
  SELECT tmdb_id, 'actor' AS role, unnest(string_split(actors, ', ')) AS name,
         generate_subscripts(string_split(actors, ', '), 1) AS pos, actors_ids AS ids FROM display
  UNION ALL
  SELECT tmdb_id, 'director', unnest(string_split(director, ', ')),
         generate_subscripts(string_split(director, ', '), 1), director_ids FROM display)
SELECT tmdb_id, role, name, arg_max(ids[pos], pos) AS person_id
FROM pairs WHERE pos <= len(ids) GROUP BY tmdb_id, role, name"""

LOOKUP_FILMS_SQL = f"""WITH {FLAT_SQL_CTES},
requests AS (SELECT DISTINCT r.title AS request FROM (SELECT unnest(results) AS r FROM discovery_pages
             WHERE results IS NOT NULL) WHERE r.id IS NOT NULL AND r.title IS NOT NULL),
hits AS (SELECT q.request, d.tmdb_id, d.titre_id, d.titre_str, 0 AS k FROM requests q JOIN display d ON d.titre_str = q.request
         UNION ALL
         SELECT q.request, d.tmdb_id, d.titre_id, d.titre_str, 1 FROM requests q JOIN display d ON d.titre_id = q.request),
best AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY request ORDER BY k, tmdb_id) = 1)
SELECT q.request, b.tmdb_id, b.titre_id, b.titre_str FROM requests q LEFT JOIN best b ON b.request = q.request"""
