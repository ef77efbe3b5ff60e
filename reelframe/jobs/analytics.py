"""Analytics jobs: distributions and leaderboards of the catalog and of its people.

Catalog reports read the curated catalog by default (``cleaned=False`` reads the whole film
table); person boards read the actor and director film tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.decades import decade_label
from reelframe.jobs.catalog import CATALOG_SQL_CTES, ROLE_FILMS_SQL_CTES, decade_label_sql
from reelframe.jobs.inputs import Build
from reelframe.operators import aggregates, filters, leaderboards
from reelframe.operators.joins import country_names as name_countries
from reelframe.settings import current_year
from reelframe.sources.tables import SourceTables


def _films(spark: SparkSession, data_dir: str, cleaned: bool) -> DataFrame:
    return Build(spark, data_dir).films(cleaned)


def rating_histogram(spark: SparkSession, data_dir: str, width: float = 0.1,
                     cleaned: bool = True) -> DataFrame:
    """Catalog films per rating bin of ``width``, binned on integer tenths."""
    return aggregates.rating_histogram(_films(spark, data_dir, cleaned), width)


def rating_summary(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """The median catalog rating and how many films share the commonest rating."""
    return aggregates.rating_summary(_films(spark, data_dir, cleaned))


def films_by_decade(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """Films per decade label, with the median of those counts on every row."""
    return aggregates.films_by_decade(_films(spark, data_dir, cleaned))


def votes_by_decade(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """Mean votes per decade label, with the quartiles of those means."""
    return aggregates.votes_by_decade(_films(spark, data_dir, cleaned))


def rating_by_decade(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """Mean rating per decade label, one decimal, half to even."""
    return aggregates.rating_by_decade(_films(spark, data_dir, cleaned))


def films_by_genre(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """Films per genre (a film counts in each of its genres), ranked from the rarest."""
    return aggregates.films_by_genre(_films(spark, data_dir, cleaned))


def rating_by_genre(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """Mean rating per genre, one decimal, half to even."""
    return aggregates.rating_by_genre(_films(spark, data_dir, cleaned))


def modal_genre(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """The commonest genre of the catalog (ties to the smallest name)."""
    return aggregates.modal_genre(_films(spark, data_dir, cleaned))


def runtime_box(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """Runtime quartiles, whiskers within 1.5 IQR, and the outlier films."""
    return aggregates.runtime_box(_films(spark, data_dir, cleaned))


def runtime_box_by_decade(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """Five-number runtime summary per decade label."""
    return aggregates.runtime_box_by_decade(_films(spark, data_dir, cleaned))


def decade_overview(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """Per decade label: films, mean votes, mean rating and runtime spread in one pass."""
    return aggregates.decade_overview(_films(spark, data_dir, cleaned))


def distinct_genre_combinations(spark: SparkSession, data_dir: str,
                                cleaned: bool = True) -> DataFrame:
    """Each distinct genre list of the catalog with its number of films."""
    return aggregates.distinct_genre_combinations(_films(spark, data_dir, cleaned))


def films_above_vote_quantile(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """Films strictly above the catalog's upper quartile of votes."""
    return leaderboards.films_above_vote_quantile(_films(spark, data_dir, cleaned))


def longest_films(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """All catalog films tied for the longest runtime."""
    films = _films(spark, data_dir, cleaned)
    return filters.rows_at_max(films, "titre_duree").select("titre_id", "titre_str", "titre_duree")


def top_countries(spark: SparkSession, data_dir: str, top: int = 10, cleaned: bool = True) -> DataFrame:
    """The production countries with the most catalog films."""
    return aggregates.top_countries(_films(spark, data_dir, cleaned), top)


def top_countries_rating(spark: SparkSession, data_dir: str, top: int = 10,
                         cleaned: bool = True) -> DataFrame:
    """The production countries with the most films, with their mean rating."""
    return aggregates.top_countries_rating(_films(spark, data_dir, cleaned), top)


def top_rated_films(spark: SparkSession, data_dir: str, top: int = 10, cleaned: bool = True) -> DataFrame:
    """Among widely voted films, the titles with the highest mean rating."""
    return leaderboards.top_rated_films(_films(spark, data_dir, cleaned), top)


def top_voted_films(spark: SparkSession, data_dir: str, top: int = 10, cleaned: bool = True) -> DataFrame:
    """Among widely voted films, the titles with the highest mean vote count."""
    return leaderboards.top_voted_films(_films(spark, data_dir, cleaned), top)


def country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog film's production countries as readable names, in order."""
    b = Build(spark, data_dir)
    return name_countries(b.catalog, b.sources.country_codes())


def top_persons_by_films(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per role, the actors and directors with the most catalog credits."""
    return leaderboards.top_persons_by_films(Build(spark, data_dir).roles(), top)


def top_persons_by_votes(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per role, the people whose catalog films gathered the most votes."""
    return leaderboards.top_persons_by_votes(Build(spark, data_dir).roles(), top)


def top_persons_rating(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per role, the most-voted people with their mean film rating."""
    return leaderboards.top_persons_rating(Build(spark, data_dir).roles(), top)


def top_person_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role and decade label, the person with the most catalog credits."""
    return leaderboards.top_person_by_decade(Build(spark, data_dir).roles())


def top_person_by_genre(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per role, the most credited person of each genre, genres ranked by that count."""
    return leaderboards.top_person_by_genre(Build(spark, data_dir).roles(), top)


def vote_quartiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate vote quartiles of all rated titles (rank error at most 1/accuracy of N)."""
    return aggregates.approx_quantiles(SourceTables(spark, data_dir).title_ratings(),
                                       "numVotes", [0.25, 0.5, 0.75], accuracy, "votes")


def persons_by_decade_approx(spark: SparkSession, data_dir: str, rsd: float = 0.005,
                             as_of_year: int | None = None) -> DataFrame:
    """Approximate distinct credited persons per decade of the credited titles."""
    s = SourceTables(spark, data_dir)
    years = s.title_basics().select("tconst", "startYear").where(F.col("startYear").isNotNull())
    labelled = (s.title_principals().select("tconst", "nconst").join(years, "tconst")
                .select("nconst", decade_label(F.col("startYear"), as_of_year or current_year())
                        .alias("cuts")))
    return aggregates.approx_distinct_per_group(labelled, "cuts", "nconst", rsd, "persons")


def catalog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, votes and mean rating of the catalog by decade, genre and country, with all subtotals."""
    return aggregates.catalog_totals(Build(spark, data_dir).catalog)


# Reference SQL (DuckDB) over the raw tables, stating what the jobs above return. -------------

_W = f"WITH {CATALOG_SQL_CTES}"
_MEAN_1 = "round_even(sum(round(rating_avg * 10)) / count(rating_avg), 0) / 10"

RATING_HISTOGRAM_SQL = f"""{_W}
SELECT round(floor(round(rating_avg * 10) / 1) * 0.1, 1) AS bin_start, count(*) AS films
FROM catalog WHERE rating_avg IS NOT NULL GROUP BY 1"""

RATING_SUMMARY_SQL = f"""{_W}
SELECT (SELECT quantile_cont(rating_avg, 0.5) FROM catalog) AS median_rating,
  (SELECT max(n) FROM (SELECT count(*) n FROM catalog WHERE rating_avg IS NOT NULL GROUP BY rating_avg)) AS modal_count"""

FILMS_BY_DECADE_SQL = f"""{_W},
c AS (SELECT cuts, count(*) AS films FROM catalog WHERE cuts IS NOT NULL GROUP BY cuts)
SELECT cuts, films, (SELECT quantile_cont(films, 0.5) FROM c) AS median_films FROM c"""

VOTES_BY_DECADE_SQL = f"""{_W},
c AS (SELECT cuts, avg(rating_votes) AS mean_votes FROM catalog WHERE cuts IS NOT NULL GROUP BY cuts)
SELECT cuts, mean_votes, (SELECT quantile_cont(mean_votes, 0.25) FROM c) AS q1,
  (SELECT quantile_cont(mean_votes, 0.5) FROM c) AS q2, (SELECT quantile_cont(mean_votes, 0.75) FROM c) AS q3
FROM c"""

RATING_BY_DECADE_SQL = f"""{_W}
SELECT cuts, {_MEAN_1} AS mean_rating FROM catalog WHERE cuts IS NOT NULL GROUP BY cuts"""

_GENRE_ROWS = "(SELECT unnest(titre_genres) AS genre, rating_avg FROM catalog) WHERE genre IS NOT NULL"

FILMS_BY_GENRE_SQL = f"""{_W}
SELECT genre, count(*) AS films, (row_number() OVER (ORDER BY count(*), genre))::INTEGER AS rank
FROM {_GENRE_ROWS} GROUP BY genre"""

RATING_BY_GENRE_SQL = f"""{_W}
SELECT genre, {_MEAN_1} AS mean_rating FROM {_GENRE_ROWS} GROUP BY genre"""

MODAL_GENRE_SQL = f"""{_W}
SELECT genre, count(*) AS films FROM {_GENRE_ROWS} GROUP BY genre ORDER BY films DESC, genre LIMIT 1"""

RUNTIME_BOX_SQL = f"""{_W},
r AS (SELECT titre_id, titre_duree d FROM catalog WHERE titre_duree IS NOT NULL),
q AS (SELECT quantile_cont(d, 0.25) q1, quantile_cont(d, 0.5) median, quantile_cont(d, 0.75) q3 FROM r),
f AS (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) lo, q3 + 1.5 * (q3 - q1) hi FROM q)
SELECT f.q1, f.median, f.q3, min(d) FILTER (WHERE d >= f.lo) AS lower_whisker,
  max(d) FILTER (WHERE d <= f.hi) AS upper_whisker,
  count(*) FILTER (WHERE d < f.lo OR d > f.hi) AS outliers,
  coalesce(list_sort(list(titre_id) FILTER (WHERE d < f.lo OR d > f.hi)), []::VARCHAR[]) AS outlier_ids
FROM r, f GROUP BY f.q1, f.median, f.q3"""

RUNTIME_BOX_BY_DECADE_SQL = f"""{_W}
SELECT cuts, min(titre_duree) AS min, quantile_cont(titre_duree, 0.25) AS q1,
  quantile_cont(titre_duree, 0.5) AS median, quantile_cont(titre_duree, 0.75) AS q3, max(titre_duree) AS max
FROM catalog WHERE cuts IS NOT NULL AND titre_duree IS NOT NULL GROUP BY cuts"""

DECADE_OVERVIEW_SQL = f"""{_W}
SELECT cuts, count(*) AS films, avg(rating_votes) AS mean_votes, {_MEAN_1} AS mean_rating,
  min(titre_duree) AS runtime_min, quantile_cont(titre_duree, 0.5) AS runtime_median,
  max(titre_duree) AS runtime_max
FROM catalog WHERE cuts IS NOT NULL GROUP BY cuts"""

DISTINCT_GENRE_COMBINATIONS_SQL = f"""{_W}
SELECT titre_genres, count(*) AS films FROM catalog GROUP BY titre_genres"""

FILMS_ABOVE_VOTE_QUANTILE_SQL = f"""{_W},
t AS (SELECT quantile_cont(rating_votes, 0.75) AS threshold FROM catalog)
SELECT titre_id, titre_str, rating_votes, threshold FROM catalog, t WHERE rating_votes > threshold"""

LONGEST_FILMS_SQL = f"""{_W}
SELECT titre_id, titre_str, titre_duree FROM catalog WHERE titre_duree = (SELECT max(titre_duree) FROM catalog)"""

_COUNTRY_ROWS = "(SELECT unnest(production_countries) AS country, rating_avg FROM catalog) WHERE country IS NOT NULL"

TOP_COUNTRIES_SQL = f"""{_W}
SELECT (row_number() OVER (ORDER BY count(*) DESC, country))::INTEGER AS rank, country, count(*) AS films
FROM {_COUNTRY_ROWS} GROUP BY country ORDER BY rank LIMIT 10"""

TOP_COUNTRIES_RATING_SQL = f"""{_W}
SELECT (row_number() OVER (ORDER BY count(*) DESC, country))::INTEGER AS rank, country, count(*) AS films,
  {_MEAN_1} AS mean_rating
FROM {_COUNTRY_ROWS} GROUP BY country ORDER BY rank LIMIT 10"""

_ABOVE = """above AS (SELECT * FROM catalog
  WHERE rating_votes > (SELECT quantile_cont(rating_votes, 0.75) FROM catalog) AND titre_str IS NOT NULL)"""

TOP_RATED_FILMS_SQL = f"""{_W}, {_ABOVE}
SELECT (row_number() OVER (ORDER BY sum(round(rating_avg * 10)) / count(rating_avg) / 10 DESC, titre_str))::INTEGER AS rank,
  titre_str, sum(round(rating_avg * 10)) / count(rating_avg) / 10 AS mean_rating
FROM above GROUP BY titre_str ORDER BY rank LIMIT 10"""

TOP_VOTED_FILMS_SQL = f"""{_W}, {_ABOVE}
SELECT (row_number() OVER (ORDER BY avg(rating_votes) DESC, titre_str))::INTEGER AS rank,
  titre_str, avg(rating_votes) AS mean_votes
FROM above GROUP BY titre_str ORDER BY rank LIMIT 10"""

COUNTRY_NAMES_SQL = f"""{_W},
codes AS (SELECT titre_id, unnest(production_countries) AS code,
                 generate_subscripts(production_countries, 1) AS pos FROM catalog),
named AS (SELECT c.titre_id, c.pos, coalesce(k.name, 'Inconnu') AS name
          FROM codes c LEFT JOIN country_codes k ON k.code = c.code),
lists AS (SELECT titre_id, array_to_string(list(name ORDER BY pos), ', ') AS countries FROM named GROUP BY titre_id)
SELECT f.titre_id, CASE WHEN f.production_countries IS NULL THEN NULL ELSE coalesce(l.countries, '') END AS countries
FROM catalog f LEFT JOIN lists l ON l.titre_id = f.titre_id"""

_RW = f"WITH {ROLE_FILMS_SQL_CTES}"


def _person_board_sql(measures: str, order_by: str, columns: str) -> str:
    return f"""{_RW},
board AS (SELECT role, person_name, {measures} FROM roles WHERE person_name IS NOT NULL
          GROUP BY role, person_name),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY role ORDER BY {order_by} DESC NULLS LAST, person_name))::INTEGER AS rank
           FROM board)
SELECT role, rank, person_name, {columns} FROM ranked WHERE rank <= 10"""


TOP_PERSONS_BY_FILMS_SQL = _person_board_sql("count(*) AS credits", "credits", "credits")
TOP_PERSONS_BY_VOTES_SQL = _person_board_sql("sum(rating_votes)::BIGINT AS votes", "votes", "votes")
TOP_PERSONS_RATING_SQL = _person_board_sql(
    f"sum(rating_votes)::BIGINT AS votes, {_MEAN_1} AS mean_rating", "votes", "votes, mean_rating")

TOP_PERSON_BY_DECADE_SQL = f"""{_RW}
SELECT role, cuts, person_name, credits FROM (
  SELECT role, cuts, person_name, count(*) AS credits,
    row_number() OVER (PARTITION BY role, cuts ORDER BY count(*) DESC, person_name) AS r
  FROM roles WHERE person_name IS NOT NULL AND cuts IS NOT NULL GROUP BY role, cuts, person_name)
WHERE r = 1"""

TOP_PERSON_BY_GENRE_SQL = f"""{_RW},
g AS (SELECT role, genre, person_name, count(*) AS credits FROM (
        SELECT role, person_name, unnest(titre_genres) AS genre FROM roles WHERE person_name IS NOT NULL)
      WHERE genre IS NOT NULL GROUP BY role, genre, person_name),
best AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY role, genre ORDER BY credits DESC, person_name) = 1),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY role ORDER BY credits DESC, genre))::INTEGER AS rank FROM best)
SELECT role, rank, genre, person_name, credits FROM ranked WHERE rank <= 10"""

# Exact distinct persons per decade; the approximate job must stay within 2% of it.
EXACT_PERSONS_BY_DECADE_SQL = f"""WITH b AS (
  SELECT tconst, CASE WHEN regexp_full_match(startYear, '[+-]?[0-9]+') THEN TRY_CAST(startYear AS INTEGER) END AS y
  FROM title_basics)
SELECT {decade_label_sql('b.y')} AS cuts, count(DISTINCT p.nconst) AS persons
FROM title_principals p JOIN b ON b.tconst = p.tconst WHERE b.y IS NOT NULL GROUP BY 1"""

CATALOG_TOTALS_SQL = f"""WITH {CATALOG_SQL_CTES},
own AS (
  SELECT titre_id, cuts, rating_avg, rating_votes,
    unnest(CASE WHEN len(titre_genres) > 0 THEN titre_genres ELSE [NULL] END) AS genre, production_countries FROM catalog),
parts AS (SELECT * EXCLUDE (production_countries),
    unnest(CASE WHEN len(production_countries) > 0 THEN production_countries ELSE [NULL] END) AS country FROM own),
grouped AS (
  SELECT titre_id, cuts, genre, country, grouping(cuts) = 1 AS all_cuts, grouping(genre) = 1 AS all_genres, grouping(country) = 1 AS all_countries,
    min(rating_votes) AS votes, min(rating_avg) AS rating
  FROM parts GROUP BY titre_id, CUBE (cuts, genre, country))
SELECT cuts, genre, country, all_cuts, all_genres, all_countries, count(*) AS films, sum(votes)::BIGINT AS votes, avg(rating) AS rating
FROM grouped GROUP BY ALL"""
