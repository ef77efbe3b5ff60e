"""Readers of raw inputs: tab-separated dumps (plain and gzipped) and landed JSON records."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

from reelframe.sources import dumps, landed
from reelframe.sources.sinks import input_fingerprint, materialize, write_table

# Made-up dump rows: a stray quote in a title, a missing year, an extra column at the end.
BASICS = (
    "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\textra\n"
    "tt1\tmovie\t\"Open quote\tOpen\t0\t1999\t\\N\t90\tDrama\tx\n"
    "tt2\tmovie\tPlain\tPlain\t0\t\\N\t\\N\t\\N\\N\tComedy,Drama\ty\n"
)


def _write(folder, name, text, gz=False):
    path = os.path.join(folder, name)
    if gz:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return path


def test_tsv_dumps_read_with_quoting_off_plain_and_gzipped(spark):
    folder = tempfile.mkdtemp(prefix="dumps-")
    for gz, name in ((False, "title_basics.tsv"), (True, "title_basics.tsv.gz")):
        path = _write(folder, name, BASICS, gz)
        rows = dumps.read_dump(spark, path, "title_basics").orderBy("tconst").collect()
        assert [r.primaryTitle for r in rows] == ['"Open quote', "Plain"]
        assert [r.startYear for r in rows] == [1999, None]
        assert [r.runtimeMinutes for r in rows] == [90, None]
        assert [r.genres for r in rows] == ["Drama", "Comedy,Drama"]
        assert "extra" not in dumps.read_dump_text(spark, path, "title_basics").columns


def test_inferred_csv_keeps_the_missing_marker_as_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = _write(folder, "t.csv", "a,b\n1,\\N\n2,x\n")
    df = dumps.read_csv_inferred(spark, path)
    assert [tuple(r) for r in df.orderBy("a").collect()] == [(1, "\\N"), (2, "x")]


def test_landed_json_records_keep_error_bodies_as_null_fields(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    # Made-up landed responses: one film and one error body.
    records = [{"seq": 1, "id": 7, "title": "A", "genres": [{"id": 18, "name": "Drame"}],
                "credits": {"cast": [{"id": 1, "name": "X", "order": 0}], "crew": []}},
               {"seq": 2, "success": False, "status_code": 34, "status_message": "not found"}]
    path = _write(folder, "film_details.json", "\n".join(json.dumps(r) for r in records))
    rows = landed.read_landed(spark, path, "film_details").orderBy("seq").collect()
    assert rows[0].id == 7 and rows[0].genres[0].name == "Drame" and rows[0].credits.cast[0].name == "X"
    assert rows[1].id is None and rows[1].title is None and rows[1].status_code == 34


def test_tables_are_written_to_every_destination_and_materialized_once(spark):
    folder = tempfile.mkdtemp(prefix="sinks-")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    stored = write_table(df, [f"{folder}/one", f"{folder}/two"])
    assert stored.count() == 2 and spark.read.parquet(f"{folder}/two").count() == 2
    calls = []

    def build():
        calls.append(1)
        return df

    _, built_first = materialize(spark, f"{folder}/m", build, {"p": 1})
    _, built_again = materialize(spark, f"{folder}/m", build, {"p": 1})
    _, built_changed = materialize(spark, f"{folder}/m", build, {"p": 2})
    assert (built_first, built_again, built_changed) == (True, False, True) and len(calls) == 2


def test_input_fingerprint_follows_file_changes(spark):
    folder = tempfile.mkdtemp(prefix="fingerprint-")
    path = _write(folder, "x.txt", "one")
    before = input_fingerprint(spark, [path, f"{folder}/absent"])
    assert before == input_fingerprint(spark, [path, f"{folder}/absent"])
    _write(folder, "x.txt", "one more")
    assert before != input_fingerprint(spark, [path, f"{folder}/absent"])


def test_gzipped_dumps_convert_to_parquet_text_tables(spark):
    from reelframe.jobs.catalog import convert_dumps
    from reelframe.sources.tables import SourceTables
    src, out = tempfile.mkdtemp(prefix="dump-src-"), tempfile.mkdtemp(prefix="dump-out-")
    _write(src, "title_basics.tsv.gz", BASICS, gz=True)
    report = {r.table_name: r.rows for r in convert_dumps(spark, src, out).collect()}
    assert report == {"title_basics": 2}
    basics = SourceTables(spark, out).title_basics().orderBy("tconst").collect()
    assert [r.startYear for r in basics] == [1999, None]


def test_command_line_runs_a_job_into_a_new_folder(spark, tiny):
    import pytest
    from reelframe.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top_countries")
    main(["analytics.top_countries", tiny, "--out", out])
    assert spark.read.parquet(out).columns == ["rank", "country", "films"]
    with pytest.raises(Exception):
        main(["analytics.top_countries", tiny, "--out", out])
