"""Discovery jobs: the film ids found by the date-window searches and what remains to fetch."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from reelframe.jobs.inputs import Build
from reelframe.jobs.recommender import FLAT_SQL_CTES
from reelframe.plans import crawl, details
from reelframe.plans.catalog import prefilter_text
from reelframe.sources.dumps import parse_dump
from reelframe.sources.tables import SourceTables


def discovered_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct film ids of all landed result pages, with first sighting and page count."""
    return details.discovered_ids(SourceTables(spark, data_dir).discovery_pages())


def pending_detail_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovered ids with no landed detail yet, to resume a stopped crawl."""
    s = SourceTables(spark, data_dir)
    return details.pending_detail_ids(s.discovery_pages(), s.film_details())


def refresh_discovery_ids(spark: SparkSession, data_dir: str,
                          start_date: _dt.date = _dt.date(2023, 5, 1),
                          as_of_date: _dt.date | None = None) -> DataFrame:
    """Discovered non-adult ids released in the refresh window."""
    return details.refresh_discovery_ids(SourceTables(spark, data_dir).discovery_pages(),
                                         start_date, as_of_date)


def recover_imdb_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which title of the dump is each landed film that came without an IMDb id?"""
    b = Build(spark, data_dir)
    basics = prefilter_text(b.sources.dump_text("title_basics"), "titleType", "movie")
    return crawl.recover_imdb_ids(b.latest_details, parse_dump(basics, "title_basics"))


def search_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which catalog films did a search of their release window fail to list?"""
    b = Build(spark, data_dir)
    return crawl.search_gaps(b.sources.discovery_pages(), b.flat)


def popularity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """When did a film's popularity grow from each fetched record to the next?"""
    return crawl.popularity_runs(SourceTables(spark, data_dir).film_details())


# Reference SQL (DuckDB) over the raw tables, stating what the jobs above return. -------------

DISCOVERY_ENTRIES_SQL_CTES = """
entries AS (
  SELECT seq, position, r.id AS id, r.title AS title, r.release_date AS release_date, r.adult AS adult
  FROM (SELECT seq, unnest(results) AS r, generate_subscripts(results, 1) - 1 AS position
        FROM discovery_pages WHERE results IS NOT NULL)
  WHERE r.id IS NOT NULL),
discovered AS (
  SELECT f.id, f.seq AS first_seq, f.position::INTEGER AS first_position, f.title, p.pages
  FROM (SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq, position) = 1) f
  JOIN (SELECT id, count(DISTINCT seq) AS pages FROM entries GROUP BY id) p ON p.id = f.id)"""

DISCOVERED_IDS_SQL = f"WITH {DISCOVERY_ENTRIES_SQL_CTES}\nSELECT * FROM discovered"

PENDING_DETAIL_IDS_SQL = f"""WITH {DISCOVERY_ENTRIES_SQL_CTES}
SELECT id, first_seq FROM discovered
WHERE id NOT IN (SELECT id FROM film_details WHERE id IS NOT NULL AND success IS NULL)"""

REFRESH_DISCOVERY_IDS_SQL = f"""WITH {DISCOVERY_ENTRIES_SQL_CTES}
SELECT id, min(seq) AS first_seq FROM entries
WHERE adult = false
  AND TRY_STRPTIME(release_date, '%Y-%m-%d')::DATE BETWEEN DATE '2023-05-01' AND current_date
GROUP BY id"""

SEARCH_GAPS_SQL = f"""WITH {FLAT_SQL_CTES},
windows AS (SELECT DISTINCT window_start FROM discovery_pages),
listed AS (SELECT DISTINCT window_start, r.id AS id FROM (
             SELECT window_start, unnest(results) AS r FROM discovery_pages WHERE results IS NOT NULL) WHERE r.id IS NOT NULL)
SELECT w.window_start, f.id, f.release_date, f.id IN (SELECT id FROM listed) AS elsewhere
FROM windows w JOIN flat f ON f.release_date BETWEEN w.window_start AND w.window_start + 30
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.window_start = w.window_start AND l.id = f.id)"""

POPULARITY_RUNS_SQL = """WITH records AS (
  SELECT DISTINCT seq, id, fetched_at, popularity FROM film_details
  WHERE id IS NOT NULL AND popularity IS NOT NULL AND NOT isnan(popularity)),
placed AS (SELECT *, row_number() OVER o AS n,
             coalesce(popularity <= lag(popularity) OVER o, true) AS starts FROM records WINDOW o AS (PARTITION BY id ORDER BY fetched_at, seq)),
runs AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY id ORDER BY n) AS run FROM placed)
SELECT id, arg_min(seq, n) AS first_seq, arg_min(fetched_at, n) AS started_at, arg_max(fetched_at, n) AS ended_at,
  count(*) AS records, arg_min(popularity, n) AS popularity_from, arg_max(popularity, n) AS popularity_to
FROM runs GROUP BY id, run HAVING count(*) > 1"""
