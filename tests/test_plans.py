"""Physical plans: what must never appear, what must reach the scans, and partition independence."""

from __future__ import annotations

import pytest

from reelframe.jobs import analytics, discovery, recommender, serving
from reelframe.jobs.inputs import Build

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lazy_tables(spark, data_dir):
    b = Build(spark, data_dir, stored=False)
    return {"metadata": b.metadata, "movies": b.movies, "catalog": b.catalog, "persons": b.persons,
            "credits": b.credits, "flat": b.flat, "display": b.display, "features": b.features,
            "roles": b.roles()}


JOBS = [analytics.films_by_decade, analytics.votes_by_decade, analytics.runtime_box,
        analytics.top_rated_films, analytics.country_names, analytics.top_person_by_genre,
        analytics.persons_by_decade_approx, discovery.discovered_ids, recommender.lookup_films,
        recommender.similar_films_approx, serving.genre_shelves, serving.sorted_titles,
        serving.person_pages, serving.cast_characters]


def test_built_tables_have_no_cross_products_or_row_python(spark, sf001):
    for name, df in lazy_tables(spark, sf001).items():
        plan = plan_text(df)
        assert not [w for w in FORBIDDEN if w in plan], name


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_jobs_have_no_cross_products_or_row_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not [w for w in FORBIDDEN if w in plan]


def test_text_filters_reach_the_dump_scans(spark, sf001):
    plan = plan_text(Build(spark, sf001, stored=False).movies)
    assert "EqualTo(titleType,movie)" in plan
    assert "EqualTo(region,FR)" in plan


def test_catalog_lineage_runs_without_python(spark, sf001):
    assert "ArrowEvalPython" not in plan_text(Build(spark, sf001, stored=False).catalog)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(analytics.vote_quartiles_approx(spark, sf001))
    assert "ReadSchema: struct<numVotes:string>" in plan


@pytest.mark.parametrize("job", [analytics.films_by_genre, analytics.top_persons_by_votes,
                                 discovery.discovered_ids, serving.sorted_titles],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(sorted(map(tuple, job(spark, sf001).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_stored_tables_are_reused_and_keyed_by_the_inputs(spark, sf001, tiny):
    first = Build(spark, sf001).catalog
    again = Build(spark, sf001).catalog
    assert first.inputFiles() == again.inputFiles()
    assert set(Build(spark, tiny).catalog.inputFiles()).isdisjoint(first.inputFiles())
    lazy = Build(spark, sf001, stored=False).catalog
    assert sorted(map(tuple, lazy.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)


def test_built_tables_have_their_declared_columns_in_order(spark, tiny):
    from reelframe.plans.catalog import MOVIE_COLUMNS
    from reelframe.plans.details import DISPLAY_COLUMNS, FEATURE_COLUMNS, FLAT_COLUMNS
    from reelframe.plans.metadata import METADATA_COLUMNS
    from reelframe.plans.people import PERSON_FILM_COLUMNS
    b = Build(spark, tiny, stored=False)
    assert b.metadata.columns == METADATA_COLUMNS
    assert b.movies.columns == MOVIE_COLUMNS and b.catalog.columns == MOVIE_COLUMNS
    assert b.actor_films().columns == PERSON_FILM_COLUMNS
    assert b.director_films().columns == PERSON_FILM_COLUMNS
    assert b.flat.columns == FLAT_COLUMNS
    assert b.display.columns == DISPLAY_COLUMNS
    assert b.features.columns == FEATURE_COLUMNS
