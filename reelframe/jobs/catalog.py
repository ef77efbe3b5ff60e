"""Catalog jobs: the metadata, film, person and credit tables, and the dump cleaners."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.decades import decade_label, decade_label_right_closed
from reelframe.functions.text import strip_and_split as split_list_text
from reelframe.jobs.common import store
from reelframe.jobs.inputs import Build
from reelframe.jobs.recommender import FLAT_SQL_CTES
from reelframe.operators import aggregates, cleaning, filters
from reelframe.plans import catalog as catalog_plan
from reelframe.plans import metadata as metadata_plan
from reelframe.plans import membership, validation
from reelframe.session import fresh_subdir
from reelframe.settings import current_year
from reelframe.sources import dumps
from reelframe.sources.dumps import DUMP_COLUMNS
from reelframe.sources.sinks import current_version, hadoop_path, materialize, stage
from reelframe.sources.tables import SourceTables


def convert_dumps(spark: SparkSession, dump_dir: str, out_dir: str) -> DataFrame:
    """Convert the delimited dumps of ``dump_dir`` (``<name>.tsv.gz`` or ``<name>.tsv``) to
    Parquet text tables ``out_dir/<name>.parquet``, the layout every job reads.

    A gzipped file is read by one task, since gzip cannot be split; converting once lets every
    later scan split, prune columns and push filters. Returns one row per converted dump.
    """
    rows = []
    for table in DUMP_COLUMNS:
        for suffix in (".tsv.gz", ".tsv"):
            src = f"{dump_dir.rstrip('/')}/{table}{suffix}"
            path, fs = hadoop_path(spark, src)
            if fs.exists(path):
                stored = store(spark, dumps.read_dump_text(spark, src, table), f"{table}.parquet", out_dir)
                rows.append((table, src, stored.count()))
                break
    return spark.createDataFrame(rows, "table_name string, source string, rows bigint")


def refresh_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert newly landed film details into the metadata snapshot and store the result.

    In ``out_dir`` it becomes the current version of ``film_metadata`` in place of an earlier one.
    """
    refreshed = Build(spark, data_dir).metadata
    if out_dir is None:
        return store(spark, refreshed, "film_metadata")
    return materialize(spark, f"{out_dir.rstrip('/')}/film_metadata", lambda: refreshed, {"data_dir": data_dir}, force=True)[0]


def refresh_metadata_monthly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the metadata month by month of landing; one row per run with what it changed.

    Every run merges its month's records into the table that the run before it left and stores the
    result as the current version of ``out_dir/film_metadata``. A later call with the same
    ``out_dir`` goes on from that version, so films of batches that are gone stay.
    """
    sources = SourceTables(spark, data_dir)
    path = f"{out_dir.rstrip('/')}/film_metadata" if out_dir else fresh_subdir(spark, "film_metadata")
    current = current_version(spark, path)
    table = (spark.read.parquet(current) if current else
             stage(metadata_plan.refresh_metadata(sources.metadata_snapshot(), None), "snapshot"))
    landed = sources.film_details().where("imdb_id IS NOT NULL")
    moment = landed.schema["fetched_at"].dataType
    films, runs = table.count(), []
    for (start,) in landed.select(F.trunc("fetched_at", "month").alias("month")).distinct().orderBy("month").collect():
        following = (start.replace(day=1) + dt.timedelta(days=31)).replace(day=1)
        # A plain range on the stored column, so that other months are skipped by the scan.
        batch = landed.where((F.col("fetched_at") >= F.lit(start).cast(moment)) & (F.col("fetched_at") < F.lit(following).cast(moment)))
        added, replaced = metadata_plan.batch_changes(table, batch).first()
        table, _ = materialize(spark, path, lambda: metadata_plan.upsert_metadata(table, batch), {"month": start}, force=True)
        films += added
        runs.append((start, added, replaced, films))
    return spark.createDataFrame(runs, "month date, added bigint, replaced bigint, films bigint")


def catalog_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is each film of the title dump in the curated catalog and, if not, what first kept it out?"""
    b = Build(spark, data_dir)
    basics, ratings, akas = b.film_dumps
    return membership.exclusion_reasons(membership.film_facts(basics, ratings, b.metadata, b.movie_params.as_of_year), akas,
                                        b.movie_params, b.thresholds)


def region_catalogs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the curated catalog of every release region."""
    b = Build(spark, data_dir)
    basics, ratings, _ = b.film_dumps
    facts = membership.film_facts(basics, ratings, b.metadata, b.movie_params.as_of_year)
    return store(spark, membership.region_catalogs(facts, b.sources.title_akas(), b.movie_params, b.thresholds),
                 "region_catalogs", out_dir)


def reconcile_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which films do the curated catalog and the film site not share, and where do their facts differ?"""
    b = Build(spark, data_dir)
    return membership.reconcile_catalogs(b.catalog, b.display)


def movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the film table (``movies``)."""
    return store(spark, Build(spark, data_dir).movies, "movies", out_dir)


def movies_cleaned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the curated catalog (``movies_cleaned``)."""
    return store(spark, Build(spark, data_dir).catalog, "movies_cleaned", out_dir)


def persons(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the person table."""
    return store(spark, Build(spark, data_dir).persons, "persons", out_dir)


def credits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the credit table (``characters``)."""
    return store(spark, Build(spark, data_dir).credits, "characters", out_dir)


def actor_films(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                cleaned: bool = True) -> DataFrame:
    """Build and store the actor-by-film table (``actors_movies``)."""
    return store(spark, Build(spark, data_dir).actor_films(cleaned), "actors_movies", out_dir)


def director_films(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   cleaned: bool = True, exact: bool = False) -> DataFrame:
    """Build and store the director-by-film table (``directors_movies``)."""
    return store(spark, Build(spark, data_dir).director_films(cleaned, exact),
                 "directors_movies", out_dir)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that enter or leave the curated catalog with this metadata refresh.

    Compares the catalog built from the previous snapshot alone with the one built from the
    refreshed metadata: one row per film whose membership changes, ``added`` or ``removed``.
    """
    b = Build(spark, data_dir)
    before_meta = metadata_plan.refresh_metadata(b.sources.metadata_snapshot(), None)
    before = catalog_plan.build_movies_cleaned(
        catalog_plan.build_movies(*b.film_dumps, before_meta, b.movie_params), b.thresholds)
    return catalog_plan.membership_changes(before, b.catalog)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the film build loses to missing values and to repeated ids."""
    b = Build(spark, data_dir)
    return catalog_plan.cleaning_audit(*b.film_dumps, b.metadata, b.movie_params)


def threshold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the curated catalog's extremes differ from its thresholds."""
    b = Build(spark, data_dir)
    return aggregates.threshold_drift(b.catalog, b.thresholds)


def decade_labels(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Both decade labels of every distinct release year of the title dump."""
    year_now = as_of_year or current_year()
    years = (SourceTables(spark, data_dir).title_basics()
             .select(F.col("startYear").alias("year")).where(F.col("year").isNotNull()).distinct())
    return years.select("year", decade_label(F.col("year"), year_now).alias("label_default"),
                        decade_label_right_closed(F.col("year"), year_now).alias("label_right_closed"))


def filter_adult_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose genre text is present and does not mention the Adult genre."""
    text = SourceTables(spark, data_dir).dump_text("title_basics")
    return filters.filter_adult_genre(text).select("tconst", "primaryTitle", "genres")


def replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title dump as text with every missing-value marker replaced by ``0``."""
    return cleaning.replace_sentinel(SourceTables(spark, data_dir).dump_text("title_basics"))


SNAPSHOT_LIST_COLUMNS = ["genres", "spoken_languages", "production_companies_name",
                         "production_companies_country", "production_countries"]


def empty_list_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot's list texts with ``[]`` turned into null."""
    snap = SourceTables(spark, data_dir).metadata_snapshot().select("seq", *SNAPSHOT_LIST_COLUMNS)
    return cleaning.empty_list_to_null(snap, SNAPSHOT_LIST_COLUMNS)


TEXT_FIELDS = ["title", "original_title", "overview", "tagline"]


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed film texts with UTF-8-read-as-Latin-1 damage repaired."""
    records = SourceTables(spark, data_dir).film_details().select("seq", *TEXT_FIELDS)
    return cleaning.repair_encoding(records, TEXT_FIELDS)


def prefer_original_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed film titles, using the original title of French films when it is Latin-1."""
    records = SourceTables(spark, data_dir).film_details()
    return cleaning.prefer_original_title(records).select("seq", "title")


def strip_and_split(spark: SparkSession, data_dir: str, keep_spaces: bool = False) -> DataFrame:
    """The snapshot's company list texts cut into items."""
    snap = SourceTables(spark, data_dir).metadata_snapshot()
    return snap.select("seq", split_list_text(F.col("production_companies_name"), keep_spaces)
                       .alias("items"))


def dump_parse_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing and unparsable cells per dump and typed column; stores the unparsable rows."""
    s = SourceTables(spark, data_dir)
    texts = {t: s.dump_text(t) for t in DUMP_COLUMNS}
    store(spark, validation.quarantine(texts), "dump_quarantine", out_dir)
    return validation.parse_report(texts)


# Reference SQL (DuckDB) over the raw tables, stating what the jobs above return. -------------

def _int_sql(c: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS {t}) END"


def _double_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


def _text_sql(c: str) -> str:
    return f"CASE WHEN {c} <> '\\N' THEN {c} END"


# One item of a Python list literal, and a whole well-formed literal of such items.
_ITEM_SQL = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|None"""
_LITERAL_SQL = rf"""\[\s*(?:(?:{_ITEM_SQL})(?:\s*,\s*(?:{_ITEM_SQL}))*\s*,?)?\s*\]"""


def _unescape_sql(x: str) -> str:
    hex_decoded = (f"list_reduce(list_transform(string_split({x}, '\\x'), lambda p, i: CASE WHEN i = 1 "
                   f"THEN p ELSE chr(('0x' || p[1:2])::INTEGER) || p[3:] END), lambda a, b: a || b)")
    return f"replace(replace({hex_decoded}, '\\''', ''''), '\\\"', '\"')"


def _list_literal_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN regexp_full_match({c}, $${_LITERAL_SQL}$$) "
            f"THEN list_transform(regexp_extract_all({c}, $${_ITEM_SQL}$$), lambda x: CASE WHEN x = 'None' "
            f"THEN NULL ELSE {_unescape_sql('x[2:-2]')} END) ELSE []::VARCHAR[] END")


def decade_label_sql(y: str) -> str:
    """The default-rule decade label of year expression ``y`` for the current year."""
    s = "(1900 + 10 * ((year(current_date) - 1 - 1900) // 10))"
    d = f"(10 * floor(({y} + 1) / 10))::INTEGER"
    return (f"CASE WHEN {y} IS NULL THEN NULL WHEN {y} < 0 THEN 'before 0' WHEN {y} < 1900 THEN '<1900' "
            f"WHEN {y} < 1909 THEN '1900-1909' WHEN {y} >= {s} + 9 THEN ({s} + 9)::VARCHAR || '+' "
            f"WHEN {d} = {s} THEN '>' || {s}::VARCHAR ELSE {d}::VARCHAR || '-' || ({d} + 9)::VARCHAR END")


_SCALARS_SQL = ("imdb_id, seq, id, title, original_title, original_language, overview, tagline, status, "
                "release_date, runtime, budget, revenue, popularity, vote_average, vote_count, adult, "
                "video, homepage, poster_path, backdrop_path")

# The refreshed metadata: parsed snapshot rows, then landed detail rows, last row per IMDb id.
METADATA_SQL_CTES = f"""
snap AS (
  SELECT {_SCALARS_SQL},
    {_list_literal_sql('genres')} AS genres,
    {_list_literal_sql('spoken_languages')} AS spoken_languages,
    {_list_literal_sql('production_companies_name')} AS production_companies_name,
    coalesce({_list_literal_sql('production_companies_country')}, []::VARCHAR[]) AS production_companies_country,
    {_list_literal_sql('production_countries')} AS production_countries,
    0 AS b
  FROM metadata_snapshot),
batch AS (
  SELECT {_SCALARS_SQL},
    list_transform(genres, lambda g: g.name) AS genres,
    list_transform(spoken_languages, lambda g: g.iso_639_1) AS spoken_languages,
    list_transform(production_companies, lambda g: g.name) AS production_companies_name,
    CAST(NULL AS VARCHAR[]) AS production_companies_country,
    list_transform(production_countries, lambda g: g.iso_3166_1) AS production_countries,
    1 AS b
  FROM film_details WHERE imdb_id IS NOT NULL),
meta AS (
  SELECT * EXCLUDE (b) FROM (SELECT * FROM snap UNION ALL SELECT * FROM batch)
  QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY b DESC, seq DESC) = 1)"""

_DUMP_SQL_CTES = f""",
basics AS (
  SELECT {_text_sql('tconst')} AS tconst, {_text_sql('titleType')} AS titleType,
    {_text_sql('primaryTitle')} AS primaryTitle, {_int_sql('isAdult')} AS isAdult,
    {_int_sql('startYear')} AS startYear, {_int_sql('runtimeMinutes')} AS runtimeMinutes
  FROM title_basics),
ratings AS (
  SELECT {_text_sql('tconst')} AS tconst, {_double_sql('averageRating')} AS averageRating,
    {_int_sql('numVotes', 'BIGINT')} AS numVotes
  FROM title_ratings),
akas AS (SELECT {_text_sql('titleId')} AS titleId, {_text_sql('region')} AS region FROM title_akas)"""


def film_tables_sql_ctes(meta: str = "meta", suffix: str = "") -> str:
    """CTEs ``joined``, ``complete``, ``movies`` and ``catalog`` (each name + ``suffix``) built
    from the metadata CTE named ``meta``."""
    x = suffix
    return f""",
joined{x} AS (
  SELECT bs.tconst AS titre_id, bs.primaryTitle AS titre_str, bs.startYear AS titre_date_sortie,
    bs.runtimeMinutes AS titre_duree, m.genres AS titre_genres, r.averageRating AS rating_avg,
    r.numVotes AS rating_votes, m.original_language, m.original_title, m.popularity,
    m.production_countries, m.revenue, m.spoken_languages, m.status, a.region,
    {decade_label_sql('bs.startYear')} AS cuts
  FROM basics bs JOIN ratings r ON r.tconst = bs.tconst JOIN {meta} m ON m.imdb_id = bs.tconst
  JOIN akas a ON a.titleId = bs.tconst AND a.region = 'FR'
  WHERE bs.titleType = 'movie' AND bs.isAdult = 0 AND m.status = 'Released'),
complete{x} AS (
  SELECT * FROM joined{x} WHERE titre_id IS NOT NULL AND titre_str IS NOT NULL
    AND titre_date_sortie IS NOT NULL AND titre_duree IS NOT NULL AND titre_genres IS NOT NULL
    AND rating_avg IS NOT NULL AND rating_votes IS NOT NULL AND original_language IS NOT NULL
    AND original_title IS NOT NULL AND popularity IS NOT NULL AND production_countries IS NOT NULL
    AND revenue IS NOT NULL AND spoken_languages IS NOT NULL AND status IS NOT NULL
    AND region IS NOT NULL AND cuts IS NOT NULL),
movies{x} AS (SELECT * FROM complete{x} QUALIFY count(*) OVER (PARTITION BY titre_id) = 1),
catalog{x} AS (
  SELECT * FROM movies{x}
  WHERE titre_date_sortie >= 1960 AND rating_avg >= 6.3 AND rating_votes >= 5013
    AND titre_duree BETWEEN 63 AND 230
    AND len(list_filter(titre_genres, lambda g: g IN ('Documentary', 'Reality-TV', 'News'))) = 0)"""


# The film table and the curated catalog.
CATALOG_SQL_CTES = METADATA_SQL_CTES + _DUMP_SQL_CTES + film_tables_sql_ctes()

REFRESH_METADATA_SQL = f"WITH {METADATA_SQL_CTES}\nSELECT * FROM meta"
BUILD_MOVIES_SQL = f"WITH {CATALOG_SQL_CTES}\nSELECT * FROM movies"
BUILD_MOVIES_CLEANED_SQL = f"WITH {CATALOG_SQL_CTES}\nSELECT * FROM catalog"

RECONCILE_CATALOGS_SQL = f"""WITH analytics AS (WITH {CATALOG_SQL_CTES} SELECT * FROM catalog),
site AS (WITH {FLAT_SQL_CTES} SELECT * FROM display)
SELECT coalesce(a.titre_id, s.titre_id) AS titre_id, s.tmdb_id, a.titre_id IS NOT NULL AS in_analytics, s.titre_id IS NOT NULL AS in_site,
  s.date - a.titre_date_sortie AS year_gap, s.runtime - a.titre_duree AS runtime_gap
FROM analytics a FULL JOIN site s ON s.titre_id = a.titre_id"""

CLEANING_AUDIT_SQL = f"""WITH {CATALOG_SQL_CTES}
SELECT (SELECT count(*) FROM joined) AS joined_rows,
  (SELECT count(*) FROM joined) - (SELECT count(*) FROM complete) AS null_rows,
  (SELECT count(*) FROM complete) - (SELECT count(*) FROM movies) AS duplicate_rows,
  (SELECT count(*) FROM movies) AS output_rows"""

THRESHOLD_DRIFT_SQL = f"""WITH {CATALOG_SQL_CTES},
ext AS (SELECT min(titre_date_sortie) y, min(rating_avg) r, min(rating_votes) v,
               min(titre_duree) lo, max(titre_duree) hi FROM catalog),
flags AS (SELECT coalesce(y <> 1960, true) AS year_drift, coalesce(r <> 6.3, true) AS rating_drift,
  coalesce(v <> 5013, true) AS votes_drift, coalesce(lo <> 63, true) AS runtime_min_drift,
  coalesce(hi <> 230, true) AS runtime_max_drift FROM ext)
SELECT *, year_drift OR rating_drift OR votes_drift OR runtime_min_drift OR runtime_max_drift AS drift
FROM flags"""

BUILD_PERSONS_SQL = f"""SELECT coalesce({_text_sql('nconst')}, 'Unknow') AS nconst,
  coalesce({_text_sql('primaryName')}, 'Unknow') AS primaryName,
  coalesce({_int_sql('birthYear')}, 0) AS birthYear,
  coalesce(string_split({_text_sql('knownForTitles')}, ','), ['Unknow']) AS person_movies
FROM name_basics"""

BUILD_CREDITS_SQL = f"""SELECT coalesce({_text_sql('tconst')}, 'Unknow') AS tconst,
  coalesce({_text_sql('nconst')}, 'Unknow') AS nconst,
  coalesce(string_split({_text_sql('category')}, ','), ['Unknow']) AS category
FROM title_principals"""


PEOPLE_SQL_CTES = f""",
persons AS ({BUILD_PERSONS_SQL}),
credits AS ({BUILD_CREDITS_SQL})"""


def person_films_sql_ctes(name: str, condition: str) -> str:
    """CTEs ending in ``{name}``: role credits joined to persons and the catalog, with the
    known-for ids resolved to titles of films present in the result."""
    return f""",
{name}_roles AS (
  SELECT tconst, nconst, [job] AS person_job
  FROM (SELECT tconst, nconst, unnest(category) AS job FROM credits) WHERE {condition}),
{name}_joined AS (
  SELECT c.*, rr.nconst AS person_id, rr.person_job, p.primaryName AS person_name,
    p.birthYear AS person_birthdate, p.person_movies
  FROM {name}_roles rr JOIN catalog c ON c.titre_id = rr.tconst JOIN persons p ON p.nconst = rr.nconst),
{name}_titles AS (SELECT DISTINCT titre_id, titre_str FROM {name}_joined),
{name}_known AS (
  SELECT person_id, list(v ORDER BY pos) FILTER (WHERE v IS NOT NULL AND NOT starts_with(v, 'tt')) AS person_film
  FROM (SELECT DISTINCT person_id, pos, coalesce(t.titre_str, e) AS v FROM (
          SELECT person_id, unnest(person_movies) AS e, generate_subscripts(person_movies, 1) AS pos
          FROM (SELECT DISTINCT person_id, person_movies FROM {name}_joined)) x
        LEFT JOIN {name}_titles t ON t.titre_id = x.e)
  GROUP BY person_id),
{name} AS (
  SELECT j.* EXCLUDE (person_movies), coalesce(k.person_film, []::VARCHAR[]) AS person_film
  FROM {name}_joined j LEFT JOIN {name}_known k ON k.person_id = j.person_id)"""


# The catalog with both person-by-film tables.
ROLE_FILMS_SQL_CTES = (CATALOG_SQL_CTES + PEOPLE_SQL_CTES
                       + person_films_sql_ctes("actor_films", "job IN ('actor', 'actress', 'self')")
                       + person_films_sql_ctes("director_films", "contains(job, 'director')") + """,
roles AS (SELECT *, 'actor' AS role FROM actor_films UNION ALL SELECT *, 'director' AS role FROM director_films)""")

BUILD_ACTOR_FILMS_SQL = f"WITH {ROLE_FILMS_SQL_CTES}\nSELECT * FROM actor_films"
BUILD_DIRECTOR_FILMS_SQL = f"WITH {ROLE_FILMS_SQL_CTES}\nSELECT * FROM director_films"

FILTER_ADULT_GENRE_SQL = """SELECT tconst, primaryTitle, genres FROM title_basics
WHERE genres IS NOT NULL AND genres <> '\\N' AND genres <> '0' AND NOT contains(genres, 'Adult')"""

REPLACE_SENTINEL_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} = '\\N' THEN '0' ELSE {c} END AS {c}" for c in
    ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
     "runtimeMinutes", "genres"]) + " FROM title_basics"

EMPTY_LIST_TO_NULL_SQL = "SELECT seq, " + ", ".join(
    f"nullif({c}, '[]') AS {c}" for c in SNAPSHOT_LIST_COLUMNS) + " FROM metadata_snapshot"

STRIP_AND_SPLIT_SQL = """SELECT seq, string_split(regexp_replace(production_companies_name, '[\\[\\]''" ]', '', 'g'), ',') AS items
FROM metadata_snapshot"""

PREFER_ORIGINAL_TITLE_SQL = """SELECT seq, CASE WHEN original_language = 'fr' AND original_title IS NOT NULL
  AND NOT regexp_matches(original_title, '[^\\x00-\\xFF]') THEN original_title ELSE title END AS title
FROM film_details"""

DECADE_LABELS_SQL = f"""WITH years AS (SELECT DISTINCT {_int_sql('startYear')} AS year FROM title_basics),
p AS (SELECT (1900 + 10 * ((year(current_date) - 1 - 1900) // 10)) AS s)
SELECT year, {decade_label_sql('year')} AS label_default,
  CASE WHEN year > 0 AND year <= 1900 THEN '<1900'
       WHEN year > 1900 AND year <= (SELECT s FROM p) + 9 THEN
         CASE WHEN (10 * floor(year / 10))::INTEGER = (SELECT s FROM p) THEN '>' || (SELECT s FROM p)::VARCHAR
              ELSE (10 * floor(year / 10))::INTEGER::VARCHAR || '-' || ((10 * floor(year / 10))::INTEGER + 9)::VARCHAR END
  END AS label_right_closed
FROM years WHERE year IS NOT NULL"""


def _report_sql(table: str, column: str, type_name: str) -> str:
    parsed = _double_sql(column) if type_name == "DOUBLE" else _int_sql(column, type_name)
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {column} IS NULL OR {column} = '\\N') AS missing, "
            f"count(*) FILTER (WHERE NOT ({column} IS NULL OR {column} = '\\N') AND ({parsed}) IS NULL) "
            f"AS unparsable FROM {table}")


DUMP_PARSE_REPORT_SQL = "\nUNION ALL\n".join(_report_sql(t, c, ty) for t, c, ty in [
    ("title_basics", "isAdult", "INTEGER"), ("title_basics", "startYear", "INTEGER"),
    ("title_basics", "endYear", "INTEGER"), ("title_basics", "runtimeMinutes", "INTEGER"),
    ("title_ratings", "averageRating", "DOUBLE"), ("title_ratings", "numVotes", "BIGINT"),
    ("title_akas", "ordering", "INTEGER"), ("title_principals", "ordering", "INTEGER"),
    ("name_basics", "birthYear", "INTEGER"), ("name_basics", "deathYear", "INTEGER")])

CATALOG_CHANGES_SQL = f"""WITH {CATALOG_SQL_CTES},
snap_meta AS (SELECT * EXCLUDE (b) FROM snap QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY seq DESC) = 1)
{film_tables_sql_ctes("snap_meta", "_before")}
SELECT coalesce(a.titre_id, p.titre_id) AS titre_id, coalesce(a.titre_str, p.titre_str) AS titre_str,
  CASE WHEN p.titre_id IS NULL THEN 'added' ELSE 'removed' END AS change
FROM catalog a FULL OUTER JOIN catalog_before p ON p.titre_id = a.titre_id
WHERE a.titre_id IS NULL OR p.titre_id IS NULL"""
