"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each statement sits beside its job as a top-level constant and computes the job's result
directly from the raw tables, registered as views under their table names. Approximate jobs
and jobs built on Unicode normalization have none; their tests use other checks.
"""

from __future__ import annotations

from reelframe.jobs import analytics, audience, catalog, discovery, recommender, serving, streams


def reference_queries() -> dict[str, str]:
    """Every reference statement by job name."""
    return {
        "refresh_metadata": catalog.REFRESH_METADATA_SQL,
        "build_movies": catalog.BUILD_MOVIES_SQL,
        "build_movies_cleaned": catalog.BUILD_MOVIES_CLEANED_SQL,
        "build_persons": catalog.BUILD_PERSONS_SQL,
        "build_credits": catalog.BUILD_CREDITS_SQL,
        "build_actor_films": catalog.BUILD_ACTOR_FILMS_SQL,
        "build_director_films": catalog.BUILD_DIRECTOR_FILMS_SQL,
        "cleaning_audit": catalog.CLEANING_AUDIT_SQL,
        "catalog_changes": catalog.CATALOG_CHANGES_SQL,
        "threshold_drift": catalog.THRESHOLD_DRIFT_SQL,
        "filter_adult_genre": catalog.FILTER_ADULT_GENRE_SQL,
        "replace_sentinel": catalog.REPLACE_SENTINEL_SQL,
        "empty_list_to_null": catalog.EMPTY_LIST_TO_NULL_SQL,
        "strip_and_split": catalog.STRIP_AND_SPLIT_SQL,
        "prefer_original_title": catalog.PREFER_ORIGINAL_TITLE_SQL,
        "decade_labels": catalog.DECADE_LABELS_SQL,
        "dump_parse_report": catalog.DUMP_PARSE_REPORT_SQL,
        "rating_histogram": analytics.RATING_HISTOGRAM_SQL,
        "rating_summary": analytics.RATING_SUMMARY_SQL,
        "films_by_decade": analytics.FILMS_BY_DECADE_SQL,
        "votes_by_decade": analytics.VOTES_BY_DECADE_SQL,
        "rating_by_decade": analytics.RATING_BY_DECADE_SQL,
        "films_by_genre": analytics.FILMS_BY_GENRE_SQL,
        "rating_by_genre": analytics.RATING_BY_GENRE_SQL,
        "modal_genre": analytics.MODAL_GENRE_SQL,
        "runtime_box": analytics.RUNTIME_BOX_SQL,
        "runtime_box_by_decade": analytics.RUNTIME_BOX_BY_DECADE_SQL,
        "decade_overview": analytics.DECADE_OVERVIEW_SQL,
        "distinct_genre_combinations": analytics.DISTINCT_GENRE_COMBINATIONS_SQL,
        "films_above_vote_quantile": analytics.FILMS_ABOVE_VOTE_QUANTILE_SQL,
        "longest_films": analytics.LONGEST_FILMS_SQL,
        "top_countries": analytics.TOP_COUNTRIES_SQL,
        "top_countries_rating": analytics.TOP_COUNTRIES_RATING_SQL,
        "top_rated_films": analytics.TOP_RATED_FILMS_SQL,
        "top_voted_films": analytics.TOP_VOTED_FILMS_SQL,
        "country_names": analytics.COUNTRY_NAMES_SQL,
        "top_persons_by_films": analytics.TOP_PERSONS_BY_FILMS_SQL,
        "top_persons_by_votes": analytics.TOP_PERSONS_BY_VOTES_SQL,
        "top_persons_rating": analytics.TOP_PERSONS_RATING_SQL,
        "top_person_by_decade": analytics.TOP_PERSON_BY_DECADE_SQL,
        "top_person_by_genre": analytics.TOP_PERSON_BY_GENRE_SQL,
        "discovered_ids": discovery.DISCOVERED_IDS_SQL,
        "pending_detail_ids": discovery.PENDING_DETAIL_IDS_SQL,
        "refresh_discovery_ids": discovery.REFRESH_DISCOVERY_IDS_SQL,
        "details_stream_latest": streams.DETAILS_STREAM_LATEST_SQL,
        "discovery_stream_ids": streams.DISCOVERY_STREAM_IDS_SQL,
        "flatten_details": recommender.FLATTEN_DETAILS_SQL,
        "build_display_catalog": recommender.BUILD_DISPLAY_CATALOG_SQL,
        "filter_keyword": recommender.FILTER_KEYWORD_SQL,
        "pair_names_ids": recommender.PAIR_NAMES_IDS_SQL,
        "lookup_films": recommender.LOOKUP_FILMS_SQL,
        "disambiguate_titles": serving.DISAMBIGUATE_TITLES_SQL,
        "sorted_titles": serving.SORTED_TITLES_SQL,
        "film_cards": serving.FILM_CARDS_SQL,
        "genre_shelves": serving.GENRE_SHELVES_SQL,
        "person_profiles": serving.PERSON_PROFILES_SQL,
        "credits_in_catalog": serving.CREDITS_IN_CATALOG_SQL,
        "credit_display_titles": serving.CREDIT_DISPLAY_TITLES_SQL,
        "actor_filmography": serving.ACTOR_FILMOGRAPHY_SQL,
        "director_filmography": serving.DIRECTOR_FILMOGRAPHY_SQL,
        "cast_characters": serving.CAST_CHARACTERS_SQL,
        "person_pages": serving.PERSON_PAGES_SQL,
        "catalog_totals": analytics.CATALOG_TOTALS_SQL,
        "search_gaps": discovery.SEARCH_GAPS_SQL,
        "popularity_runs": discovery.POPULARITY_RUNS_SQL,
        "landed_by_day": streams.LANDED_BY_DAY_SQL,
        "ratings_as_of": audience.RATINGS_AS_OF_SQL,
        "weekly_charts": audience.WEEKLY_CHARTS_SQL,
        "reconcile_catalogs": catalog.RECONCILE_CATALOGS_SQL,
        "details_after_discovery": streams.DETAILS_AFTER_DISCOVERY_SQL,
    }
