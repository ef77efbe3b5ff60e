"""Every job with reference SQL returns exactly what the SQL computes, on two data sets.

``sf0.01`` is an ordinary scale; ``odd`` is a small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from comparing import difference, duckdb_rows, spark_rows
from reelframe.jobs import analytics, audience, build_all, catalog, discovery, recommender, serving, streams
from reelframe.jobs.reference_sql import reference_queries

JOBS = {
    "refresh_metadata": catalog.refresh_metadata,
    "build_movies": catalog.movies,
    "build_movies_cleaned": catalog.movies_cleaned,
    "build_persons": catalog.persons,
    "build_credits": catalog.credits,
    "build_actor_films": catalog.actor_films,
    "build_director_films": catalog.director_films,
    "cleaning_audit": catalog.cleaning_audit,
    "catalog_changes": catalog.catalog_changes,
    "threshold_drift": catalog.threshold_drift,
    "filter_adult_genre": catalog.filter_adult_genre,
    "replace_sentinel": catalog.replace_sentinel,
    "empty_list_to_null": catalog.empty_list_to_null,
    "strip_and_split": catalog.strip_and_split,
    "prefer_original_title": catalog.prefer_original_title,
    "decade_labels": catalog.decade_labels,
    "dump_parse_report": catalog.dump_parse_report,
    "rating_histogram": analytics.rating_histogram,
    "rating_summary": analytics.rating_summary,
    "films_by_decade": analytics.films_by_decade,
    "votes_by_decade": analytics.votes_by_decade,
    "rating_by_decade": analytics.rating_by_decade,
    "films_by_genre": analytics.films_by_genre,
    "rating_by_genre": analytics.rating_by_genre,
    "modal_genre": analytics.modal_genre,
    "runtime_box": analytics.runtime_box,
    "runtime_box_by_decade": analytics.runtime_box_by_decade,
    "decade_overview": analytics.decade_overview,
    "distinct_genre_combinations": analytics.distinct_genre_combinations,
    "films_above_vote_quantile": analytics.films_above_vote_quantile,
    "longest_films": analytics.longest_films,
    "top_countries": analytics.top_countries,
    "top_countries_rating": analytics.top_countries_rating,
    "top_rated_films": analytics.top_rated_films,
    "top_voted_films": analytics.top_voted_films,
    "country_names": analytics.country_names,
    "top_persons_by_films": analytics.top_persons_by_films,
    "top_persons_by_votes": analytics.top_persons_by_votes,
    "top_persons_rating": analytics.top_persons_rating,
    "top_person_by_decade": analytics.top_person_by_decade,
    "top_person_by_genre": analytics.top_person_by_genre,
    "discovered_ids": discovery.discovered_ids,
    "pending_detail_ids": discovery.pending_detail_ids,
    "refresh_discovery_ids": discovery.refresh_discovery_ids,
    "details_stream_latest": streams.details_stream_latest,
    "discovery_stream_ids": streams.discovery_stream_ids,
    "flatten_details": recommender.flatten_details,
    "build_display_catalog": recommender.display_catalog,
    "filter_keyword": recommender.filter_keyword,
    "pair_names_ids": recommender.pair_names_ids,
    "lookup_films": recommender.lookup_films,
    "disambiguate_titles": serving.disambiguate_titles,
    "sorted_titles": serving.sorted_titles,
    "film_cards": serving.film_cards,
    "genre_shelves": serving.genre_shelves,
    "person_profiles": serving.person_profiles,
    "credits_in_catalog": serving.credits_in_catalog,
    "credit_display_titles": serving.credit_display_titles,
    "actor_filmography": serving.actor_filmography,
    "director_filmography": serving.director_filmography,
    "cast_characters": serving.cast_characters,
    "person_pages": serving.person_pages,
    "catalog_totals": analytics.catalog_totals,
    "search_gaps": discovery.search_gaps,
    "popularity_runs": discovery.popularity_runs,
    "landed_by_day": streams.landed_by_day,
    "ratings_as_of": audience.ratings_as_of,
    "weekly_charts": audience.weekly_charts,
    "reconcile_catalogs": catalog.reconcile_catalogs,
    "details_after_discovery": streams.details_after_discovery,
}
SQL = reference_queries()


def test_every_reference_has_a_job():
    assert set(SQL) == set(JOBS)
    assert build_all.catalog_build_all is not None


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    reference = duckdb_rows(SQL[name], data_dir)
    got = spark_rows(JOBS[name](spark, data_dir))
    assert difference(got, reference) is None, difference(got, reference)
