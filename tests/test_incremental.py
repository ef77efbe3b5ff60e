"""Streams, resumable builds, validation reports and approximate aggregates."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from comparing import duckdb_rows
from reelframe.jobs import analytics, build_all, catalog, streams
from reelframe.jobs.analytics import EXACT_PERSONS_BY_DECADE_SQL
from reelframe.jobs.streams import DETAILS_STREAM_LATEST_SQL, DISCOVERY_STREAM_IDS_SQL
from reelframe.plans import validation
from reelframe.sources.tables import SourceTables
from reelframe.streaming import landed
from reelframe.streaming.follow import details_in_time, follow_films, overdue


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _split_into_files(spark, source, folder, parts):
    df = spark.read.parquet(source)
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for k in range(parts):
        lo = bounds[0] + k * step
        part = df.where((F.col("seq") >= lo) & (F.col("seq") < lo + step))
        part.coalesce(1).write.parquet(f"{folder}/part-{k}")
    return df


def test_details_stream_survives_a_restart_and_repeated_files(spark, sf001):
    source = tempfile.mkdtemp(prefix="landed-details-")
    work = tempfile.mkdtemp(prefix="details-stream-")
    df = _split_into_files(spark, f"{sf001}/film_details.parquet", source, 3)
    files = f"{source}/*/*.parquet"
    # First run sees three files, one micro-batch each; then the first file lands a second time.
    landed.details_stream_latest(spark, files, work, files_per_batch=1)
    spark.read.parquet(f"{source}/part-0").coalesce(1).write.parquet(f"{source}/part-repeat")
    result = landed.details_stream_latest(spark, files, work, files_per_batch=1)
    reference = duckdb_rows(DETAILS_STREAM_LATEST_SQL, sf001)[1]
    got = {tuple(float(v) if isinstance(v, int) else v for v in r[:3]) + (float(r[6]),) for r in result.collect()}
    want = {(r[0], r[1], r[2], r[6]) for r in reference}
    assert got == want


def test_details_that_come_in_time_are_found_however_late_they_arrive(spark):
    pages, details, work = (tempfile.mkdtemp(prefix=p) for p in ("pages-", "details-", "follow-"))
    start = dt.datetime(2026, 1, 1)

    def land(folder, name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")

    def page(seq, day, ids):
        return seq, start + dt.timedelta(days=day), None if ids is None else [(i,) for i in ids]

    def record(seq, day, film):
        return seq, start + dt.timedelta(days=day), film

    page_schema = "seq bigint, fetched_at timestamp_ntz, results array<struct<id:bigint>>"
    record_schema = "seq bigint, fetched_at timestamp_ntz, id bigint"

    def follow():
        log = follow_films(spark, f"{pages}/*/*.parquet", f"{details}/*/*.parquet", work, files_per_batch=1)
        films = details_in_time(log)
        return ({r.id: ((r.found_at - start).days, r.details_seq) for r in films.collect()},
                {r.id for r in overdue(films, log).collect()})

    land(pages, "a", [page(5, 2, [1, 2, 3, 1, None]), page(6, 3, None)], page_schema)
    # Film 1 was fetched before it was found, film 2 on the last day of its limit, film 4 never found.
    land(details, "a", [record(1, 1, 1), record(2, 32, 2), record(3, 40, 4), record(4, 40, None)], record_schema)
    assert follow() == ({1: (2, None), 2: (2, 2), 3: (2, None)}, {1, 3})
    # A page with a smaller seq is the first sighting, and a record fetched in time arrives late.
    land(pages, "b", [page(4, 9, [2]), page(9, 50, [3, 5])], page_schema)
    land(details, "b", [record(7, 20, 3), record(6, 20, 3), record(8, 33, 1)], record_schema)
    land(details, "c", [record(2, 32, 2)], record_schema)
    wanted = {1: (2, None), 2: (9, 2), 3: (2, 6), 5: (50, None)}
    assert follow() == (wanted, {1})
    assert follow() == (wanted, {1})  # nothing new has landed


def test_discovery_stream_equals_the_batch_result(spark, sf001):
    source = tempfile.mkdtemp(prefix="landed-pages-")
    _split_into_files(spark, f"{sf001}/discovery_pages.parquet", source, 4)
    result = landed.discovery_stream_ids(spark, f"{source}/*/*.parquet",
                                         tempfile.mkdtemp(prefix="pages-stream-"), files_per_batch=2)
    want = sorted(tuple(int(v) for v in r) for r in duckdb_rows(DISCOVERY_STREAM_IDS_SQL, sf001)[1])
    assert _rows(result, ["id", "first_seq", "pages"]) == want


def test_single_file_tables_stream_through_an_exact_glob():
    assert landed.stream_path("/data/film_details.parquet") == "/data/film_details.parque[t]"
    assert landed.stream_path(tempfile.gettempdir()) == tempfile.gettempdir().rstrip("/")


def test_stream_job_on_a_table_folder(spark, tiny):
    got = streams.details_stream_latest(spark, tiny)
    assert got.count() == spark.read.parquet(f"{tiny}/film_details.parquet").where("id is not null") \
        .select("id").distinct().count()


def test_build_all_reuses_tables_built_with_the_same_parameters(spark, tiny):
    out = tempfile.mkdtemp(prefix="catalog-build-")
    first = {r.table_name: (r.status, r.rows) for r in build_all.build_all(spark, tiny, out).collect()}
    second = {r.table_name: (r.status, r.rows) for r in build_all.build_all(spark, tiny, out).collect()}
    assert {s for s, _ in first.values()} == {"built"}
    assert {s for s, _ in second.values()} == {"reused"}
    assert {k: n for k, (_, n) in first.items()} == {k: n for k, (_, n) in second.items()}
    assert len(first) == 12


def test_parse_report_flags_values_that_are_not_numbers(spark):
    # Made-up dump rows with malformed numbers.
    rows = [("tt1", "movie", "A", "A", "0", "2000", "\\N", "90", "Drama"),
            ("tt2", "movie", "B", "B", "0", "Drama", "\\N", "\\N\\N", "\\N"),
            ("tt3", "movie", "C", "C", " 1", "1e3", None, "12.5", "Drama"),
            ("tt3", "movie", "C", "C", "+1", "-5", "2001", "007", "Drama")]
    text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
        "runtimeMinutes", "genres"]))
    report = {r.column_name: (r.rows, r.missing, r.unparsable)
              for r in validation.parse_report({"title_basics": text}).collect()}
    assert report == {"isAdult": (4, 0, 1), "startYear": (4, 0, 2), "endYear": (4, 3, 0),
                      "runtimeMinutes": (4, 0, 2)}
    bad = validation.unparsable_rows(text, "title_basics").collect()
    assert sorted((r.table_name, tuple(r.bad_columns)) for r in bad) == [
        ("title_basics", ("isAdult", "startYear", "runtimeMinutes")),
        ("title_basics", ("startYear", "runtimeMinutes"))]


def test_dump_parse_report_writes_the_quarantine(spark, sf001):
    out = tempfile.mkdtemp(prefix="parse-report-")
    report = catalog.dump_parse_report(spark, sf001, out)
    quarantined = spark.read.parquet(f"{out}/dump_quarantine")
    total = report.agg(F.sum("unparsable")).first()[0]
    assert total > 0
    assert quarantined.count() <= total
    assert quarantined.where("size(bad_columns) = 0").count() == 0


def test_vote_quartiles_are_values_of_the_data_within_one_percent_of_rank(spark, sf001):
    got = {r.q: r.votes for r in analytics.vote_quartiles_approx(spark, sf001).collect()}
    votes = sorted(r[0] for r in SourceTables(spark, sf001).title_ratings()
                   .where("numVotes is not null").select("numVotes").collect())
    n = len(votes)
    assert set(got) == {0.25, 0.5, 0.75}
    for q, v in got.items():
        assert v in votes
        lo, hi = votes.index(v), n - 1 - votes[::-1].index(v)
        assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_distinct_persons_per_decade_within_two_percent(spark, sf001):
    got = {r.cuts: r.persons for r in analytics.persons_by_decade_approx(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in duckdb_rows(EXACT_PERSONS_BY_DECADE_SQL, sf001)[1]}
    assert set(got) == set(exact)
    for label, n in exact.items():
        assert abs(got[label] - n) <= 0.02 * n
