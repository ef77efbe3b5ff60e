"""Reasons for films left out, catalogs by region, and refreshes that build on each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelframe.jobs import catalog, recommender
from reelframe.plans import people
from reelframe.sources.sinks import current_version


@pytest.fixture(scope="module")
def curated(spark, sf001):
    return {r.titre_id for r in catalog.movies_cleaned(spark, sf001).collect()}


def test_reasons_agree_with_the_film_tables(spark, sf001, curated):
    rows = catalog.catalog_exclusions(spark, sf001).collect()
    assert len(rows) == len({r.titre_id for r in rows})
    assert {r.titre_id for r in rows if r.reason == "kept"} == curated
    films = {r.titre_id for r in catalog.movies(spark, sf001).collect()}
    assert {r.titre_id for r in rows if r.reason in {"kept", "year", "rating", "votes", "runtime", "genre"}} == films


def test_region_catalogs_hold_the_curated_films_and_those_with_several_aliases(spark, sf001, curated):
    rows = catalog.region_catalogs(spark, sf001).where("region = 'FR'").collect()
    found = {r.titre_id for r in rows}
    assert len(rows) == len(found) and curated <= found
    aliases = spark.read.parquet(f"{sf001}/title_akas.parquet").where("region = 'FR'").groupBy("titleId").count()
    assert found - curated <= {r.titleId for r in aliases.where("count > 1").collect()}


def test_refreshes_build_on_each_other(spark, sf001, tmp_path):
    runs = catalog.refresh_metadata_monthly(spark, sf001, str(tmp_path / "out")).orderBy("month").collect()
    assert len(runs) > 1 and all(b.films == a.films + b.added for a, b in zip(runs, runs[1:]))
    table = spark.read.parquet(current_version(spark, str(tmp_path / "out" / "film_metadata")))
    assert table.count() == runs[-1].films == table.select("imdb_id").distinct().count()
    # A later refresh finds only the last month's files: it adds nothing and loses nothing.
    later = tmp_path / "later"
    details = spark.read.parquet(f"{sf001}/film_details.parquet")
    details.where(F.col("fetched_at") >= F.lit(runs[-1].month)).write.parquet(str(later / "film_details.parquet"))
    again = catalog.refresh_metadata_monthly(spark, str(later), str(tmp_path / "out")).collect()
    assert sum(r.added for r in again) == 0 and again[-1].films == runs[-1].films


def test_rated_seeds_have_the_neighbours_of_the_full_search(spark, sf001):
    rated = {r.film_id for r in spark.read.parquet(f"{sf001}/user_ratings.parquet").select("film_id").distinct().collect()}
    full = {tuple(r) for r in recommender.similar_films(spark, sf001).collect() if r.seed_id in rated}
    assert {tuple(r) for r in recommender.similar_films_for_seeds(spark, sf001).collect()} == full


def test_a_refresh_takes_the_place_of_the_one_before(spark, tiny, tmp_path):
    first = catalog.refresh_metadata(spark, tiny, str(tmp_path))
    rows = first.count()
    assert catalog.refresh_metadata(spark, tiny, str(tmp_path)).count() == rows
    assert first.count() == rows  # readers of the earlier version are not disturbed


def test_months_do_not_depend_on_the_time_zone(spark, tiny):
    expected = sorted(map(tuple, catalog.refresh_metadata_monthly(spark, tiny).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, catalog.refresh_metadata_monthly(spark, tiny).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_person_listed_twice_keeps_both_lists_of_titles(spark):
    films = spark.createDataFrame([tuple([f"tt{k}", f"Film {k}"] + [None] * 14) for k in (1, 2)],
                                  ", ".join(f"{c} string" for c in people.MOVIE_COLUMNS))
    persons = spark.createDataFrame([("nm1", "A", 1, ["tt1"]), ("nm1", "A", 1, ["tt2", "tt9", "Unknow"])],
                                    "nconst string, primaryName string, birthYear int, person_movies array<string>")
    credits = spark.createDataFrame([("tt1", "nm1", ["actor"]), ("tt2", "nm1", ["self"])], "tconst string, nconst string, category array<string>")
    got = sorted((r.titre_id, r.person_film) for r in people.build_actor_films(credits, persons, films).collect())
    assert got == [(t, f) for t in ("tt1", "tt2") for f in (["Film 1"], ["Film 2", "Unknow"])]
