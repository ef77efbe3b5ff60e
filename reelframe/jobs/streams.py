"""Streaming jobs over the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.jobs.common import store
from reelframe.session import fresh_subdir
from reelframe.streaming import daily, follow, landed


def details_stream_latest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Latest detail record per film, computed as a stream over ``film_details``.

    ``work`` holds the checkpoint and change log; reuse it to resume a stopped run.
    """
    return landed.details_stream_latest(spark, f"{data_dir.rstrip('/')}/film_details.parquet",
                                        work or fresh_subdir(spark, "details-stream"))


def discovery_stream_ids(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Discovered ids, computed as a stream over ``discovery_pages``."""
    return landed.discovery_stream_ids(spark, f"{data_dir.rstrip('/')}/discovery_pages.parquet",
                                       work or fresh_subdir(spark, "discovery-stream"))


def landed_by_day(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """What was fetched on each day and how much of it has no content, counted as a stream.

    ``work`` holds the checkpoint and the log; reuse it to resume a stopped run.
    """
    sources = {kind: f"{data_dir.rstrip('/')}/{kind}.parquet" for kind in daily.NO_CONTENT}
    return daily.landed_by_day(spark, sources, work or fresh_subdir(spark, "landed-by-day"))


def details_after_discovery(spark: SparkSession, data_dir: str, limit_days: int = follow.LIMIT_DAYS, work: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """When did the details of each discovered film land, if they came in time?

    Also stores the films whose details are overdue as ``overdue_details``. ``work`` holds the
    checkpoint and the log; reuse it to go on after the last run.
    """
    source = data_dir.rstrip("/")
    log = follow.follow_films(spark, f"{source}/discovery_pages.parquet", f"{source}/film_details.parquet",
                              work or fresh_subdir(spark, "follow-films"))
    films = follow.details_in_time(log, limit_days)
    store(spark, follow.overdue(films, log, limit_days), "overdue_details", out_dir)
    return films


# Reference SQL (DuckDB) over the raw tables, stating what the streams above converge to. -----

DETAILS_STREAM_LATEST_SQL = """SELECT l.id, l.imdb_id, l.seq, l.fetched_at, l.popularity, l.vote_count, c.records
FROM (SELECT * FROM film_details WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) l
JOIN (SELECT id, count(DISTINCT seq) AS records FROM film_details WHERE id IS NOT NULL GROUP BY id) c
  ON c.id = l.id"""

DISCOVERY_STREAM_IDS_SQL = """WITH e AS (
  SELECT seq, r.id AS id FROM (SELECT seq, unnest(results) AS r FROM discovery_pages WHERE results IS NOT NULL)
  WHERE r.id IS NOT NULL)
SELECT id, min(seq) AS first_seq, count(DISTINCT seq) AS pages FROM e GROUP BY id"""

LANDED_BY_DAY_SQL = """SELECT source, fetched_at::DATE AS day, count(*) AS landed, count(*) FILTER (error) AS errors FROM (
  SELECT 'film_details' AS source, fetched_at, id IS NULL AS error FROM film_details
  UNION ALL SELECT 'discovery_pages', fetched_at, results IS NULL FROM discovery_pages
  UNION ALL SELECT 'person_details', fetched_at, false FROM person_details) GROUP BY source, day"""

DETAILS_AFTER_DISCOVERY_SQL = """WITH found AS (
  SELECT id, fetched_at AS found_at FROM (SELECT seq, fetched_at, unnest(results).id AS id FROM discovery_pages)
  WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT f.id, f.found_at, d.fetched_at AS details_at, d.seq AS details_seq
FROM found f LEFT JOIN film_details d ON d.id = f.id AND d.fetched_at BETWEEN f.found_at AND f.found_at + INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY d.fetched_at, d.seq) = 1"""
