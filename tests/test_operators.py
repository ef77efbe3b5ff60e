"""Operators on small hand-built tables with the cases the contracts spell out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelframe.operators import aggregates, cleaning, filters, joins, leaderboards
from reelframe.plans import catalog, serving
from reelframe.settings import CatalogThresholds

MOVIE_DDL = ("titre_id string, titre_str string, titre_date_sortie int, titre_duree int, "
             "titre_genres array<string>, rating_avg double, rating_votes bigint, cuts string, "
             "production_countries array<string>")


def movies(spark, rows):
    return spark.createDataFrame(rows, MOVIE_DDL)


def film(i, votes=10, rating=7.0, runtime=100, genres=("Drama",), year=2000, title=None,
         countries=("FR",), cuts="2000-2009"):
    return (f"tt{i}", title or f"T{i}", year, runtime, list(genres) if genres is not None else None,
            rating, votes, cuts, list(countries) if countries is not None else None)


def test_vote_quartile_is_linear_and_strict(spark):
    df = movies(spark, [film(i, votes=v) for i, v in enumerate([1, 2, 4, 9, 20, 21])])
    rows = leaderboards.films_above_vote_quantile(df).orderBy("rating_votes").collect()
    assert [r.rating_votes for r in rows] == [20, 21]
    assert {r.threshold for r in rows} == {17.25}


def test_rows_at_max_keeps_ties_and_ignores_nulls(spark):
    df = movies(spark, [film(1, runtime=120), film(2, runtime=120), film(3, runtime=None), film(4, runtime=90)])
    assert sorted(r.titre_id for r in filters.rows_at_max(df, "titre_duree").collect()) == ["tt1", "tt2"]
    empty = movies(spark, [film(3, runtime=None)])
    assert filters.rows_at_max(empty, "titre_duree").count() == 0


def test_excluded_genres_ignore_nulls_and_pass_empty_arrays(spark):
    df = movies(spark, [film(1, genres=["Drama", None]), film(2, genres=[]), film(3, genres=["News"]),
                        film(4, genres=None), film(5, genres=["news"])])
    kept = filters.without_genres(df, CatalogThresholds().excluded_genres)
    assert sorted(r.titre_id for r in kept.collect()) == ["tt1", "tt2", "tt4", "tt5"]


def test_thresholds_are_inclusive(spark):
    df = movies(spark, [film(1, votes=5013, rating=6.3, runtime=63, year=1960),
                        film(2, votes=5013, rating=6.3, runtime=230, year=1960),
                        film(3, votes=5012), film(4, votes=6000, runtime=231),
                        film(5, votes=6000, rating=6.29), film(6, votes=6000, year=1959)])
    kept = filters.within_thresholds(df, CatalogThresholds())
    assert sorted(r.titre_id for r in kept.collect()) == ["tt1", "tt2"]


def test_repeated_ids_vanish_entirely(spark):
    df = spark.createDataFrame([("tt1", "a"), ("tt1", "b"), ("tt2", "c")], "titre_id string, region string")
    assert [r.titre_id for r in cleaning.drop_repeated_keys(df, "titre_id").collect()] == ["tt2"]


def test_film_with_two_french_aliases_is_dropped_by_the_build(spark):
    basics = spark.createDataFrame(
        [("tt1", "movie", "One", 0, 2000, 100), ("tt2", "movie", "Two", 0, 2001, 100),
         ("tt3", "short", "Three", 0, 2001, 10), ("tt4", "movie", "Four", 1, 2001, 100)],
        "tconst string, titleType string, primaryTitle string, isAdult int, startYear int, runtimeMinutes int")
    ratings = spark.createDataFrame([(t, 7.0, 100) for t in ("tt1", "tt2", "tt3", "tt4")],
                                    "tconst string, averageRating double, numVotes bigint")
    akas = spark.createDataFrame([("tt1", "FR"), ("tt1", "FR"), ("tt2", "FR"), ("tt2", "fr"), ("tt3", "FR"),
                                  ("tt4", "FR")], "titleId string, region string")
    meta = spark.createDataFrame(
        [(t, ["Drama"], "fr", "O", 1.0, ["FR"], 0, ["fr"], "Released") for t in ("tt1", "tt2", "tt3", "tt4")],
        "imdb_id string, genres array<string>, original_language string, original_title string, "
        "popularity double, production_countries array<string>, revenue bigint, "
        "spoken_languages array<string>, status string")
    built = catalog.build_movies(basics, ratings, akas, meta, catalog.MovieBuildParams(as_of_year=2024))
    rows = built.collect()
    assert [r.titre_id for r in rows] == ["tt2"]
    assert rows[0].cuts == "2000-2009" and rows[0].region == "FR"


def test_genre_counts_rank_and_mode(spark):
    df = movies(spark, [film(1, genres=["B", "A", "B"]), film(2, genres=["A", None]), film(3, genres=[])])
    ranked = {r.genre: (r.films, r["rank"]) for r in aggregates.films_by_genre(df).collect()}
    assert ranked == {"A": (2, 1), "B": (2, 2)}
    modal = aggregates.modal_genre(df).collect()
    assert [(r.genre, r.films) for r in modal] == [("A", 2)]
    assert aggregates.modal_genre(movies(spark, [])).count() == 0


def test_rating_summary_on_empty_input_is_one_null_row(spark):
    rows = aggregates.rating_summary(movies(spark, [])).collect()
    assert len(rows) == 1 and rows[0].median_rating is None and rows[0].modal_count is None


def test_histogram_bins_on_integer_tenths(spark):
    df = movies(spark, [film(1, rating=6.3), film(2, rating=6.5), film(3, rating=7.0), film(4, rating=None)])
    got = {r.bin_start: r.films for r in aggregates.rating_histogram(df, 0.5).collect()}
    assert got == {6.0: 1, 6.5: 1, 7.0: 1}


def test_runtime_box_whiskers_and_outliers(spark):
    runtimes = [100, 102, 104, 106, 108, 300, 10]
    df = movies(spark, [film(i, runtime=r) for i, r in enumerate(runtimes)])
    row = aggregates.runtime_box(df).first()
    assert (row.q1, row.median, row.q3) == (101.0, 104.0, 107.0)
    assert (row.lower_whisker, row.upper_whisker) == (100, 108)
    assert row.outliers == 2 and row.outlier_ids == ["tt5", "tt6"]


def test_threshold_drift_on_empty_catalog_is_all_true(spark):
    row = aggregates.threshold_drift(movies(spark, [])).first()
    assert all(row)


def test_country_names_keep_order_and_mark_unknown_codes(spark):
    df = movies(spark, [film(1, countries=["FR", "ZZ", "US"]), film(2, countries=[]), film(3, countries=None)])
    codes = spark.createDataFrame([("FR", "France"), ("US", "Etats")], "code string, name string")
    got = {r.titre_id: r.countries for r in joins.country_names(df, codes).collect()}
    assert got == {"tt1": "France, Inconnu, Etats", "tt2": "", "tt3": None}


def test_known_for_titles_resolve_in_order(spark):
    people = spark.createDataFrame([("nm1", ["tt2", "Unknow", "tt9", "tt1"]), ("nm2", ["tt9"])],
                                   "nconst string, person_movies array<string>")
    titles = spark.createDataFrame([("tt1", "One"), ("tt2", "ttwo")], "titre_id string, titre_str string")
    got = {r.nconst: r.person_film for r in joins.resolve_known_for(
        people, "nconst", "person_movies", titles, "titre_id", "titre_str", "person_film").collect()}
    assert got == {"nm1": ["Unknow", "One"], "nm2": []}


DISPLAY_DDL = ("tmdb_id bigint, titre_id string, titre_str string, titre_genres string, date int, "
               "popularity double, rating_avg double, rating_vote bigint, runtime int, keywords string, "
               "actors string, actors_ids array<bigint>, director string, director_ids array<bigint>")


def display(spark, rows):
    return spark.createDataFrame(rows, DISPLAY_DDL)


def disp(i, title, date=2000, genres="Drama", pop=1.0, rating=7.0, runtime=100, keywords="",
         actors="", actors_ids=(), director="", director_ids=()):
    return (i, f"tt{i}", title, genres, date, pop, rating, 10, runtime, keywords, actors,
            list(actors_ids), director, list(director_ids))


def test_repeated_titles_get_their_year(spark):
    df = display(spark, [disp(1, "Dune", 1984), disp(2, "Dune", 2021), disp(3, "Heat", 1995),
                         disp(4, "Solo", None), disp(5, "Solo", None)])
    got = {r.tmdb_id: r.title for r in serving.disambiguate_titles(df).collect()}
    assert got == {1: "Dune (1984)", 2: "Dune (2021)", 3: "Heat", 4: "Solo", 5: "Solo"}


def test_sorted_titles_use_code_points(spark):
    df = display(spark, [disp(1, "b"), disp(2, "B"), disp(3, "é"), disp(4, "a"), disp(5, "a")])
    rows = serving.sorted_titles(serving.disambiguate_titles(df)).orderBy("rank").collect()
    assert [(r["rank"], r.title, r.tmdb_id) for r in rows] == [
        (1, "B", 2), (2, "a (2000)", 4), (3, "a (2000)", 5), (4, "b", 1), (5, "é", 3)]


def test_film_cards(spark):
    df = display(spark, [disp(1, "Dune", 1984, rating=6.96, runtime=125), disp(2, "Dune", 2021, rating=4.95, runtime=45),
                         disp(3, "Up (12345)", rating=6.25, runtime=None)])
    got = {r.tmdb_id: (r.title, r.duration, r.rating, r.band) for r in serving.film_cards(df).collect()}
    assert got == {1: ("Dune", "2h 5m", 7.0, 3), 2: ("Dune", "0h 45m", 5.0, 2),
                   3: ("Up (12345)", None, 6.2, 2)}


def test_genre_shelves_put_animation_only_on_its_shelf(spark):
    df = display(spark, [disp(1, "A", genres="Animation, Comedy"), disp(2, "B", genres="Comedy", date=2001),
                         disp(3, "C", genres="Science-Fiction", date=None), disp(4, "D", genres="Comedy, Fiction")])
    rows = serving.genre_shelves(df, ["Animation", "Comedy", "Fiction"]).collect()
    got = sorted((r.genre, r["rank"], r.tmdb_id) for r in rows)
    assert got == [("Animation", 1, 1), ("Comedy", 1, 2), ("Comedy", 2, 4),
                   ("Fiction", 1, 4), ("Fiction", 2, 3)]


def test_pairs_stop_at_the_shorter_list_and_keep_the_last_id(spark):
    df = display(spark, [disp(1, "A", actors="X, Y, X, Z", actors_ids=[1, 2, 3], director="D", director_ids=[])])
    got = sorted((r.role, r.name, r.person_id) for r in serving.pair_names_ids(df).collect())
    assert got == [("actor", "X", 3), ("actor", "Y", 2)]


def test_lookup_prefers_titles_then_ids_and_the_smallest_id(spark):
    df = display(spark, [disp(5, "Dune"), disp(2, "Dune"), disp(7, "tt9"), disp(9, "Other")])
    req = spark.createDataFrame([("Dune",), ("tt9",), ("tt5",), ("nothing",), ("Dune",)], "request string")
    got = {r.request: r.tmdb_id for r in serving.lookup_films(df, req).collect()}
    assert got == {"Dune": 2, "tt9": 7, "tt5": 5, "nothing": None}


def test_keyword_filter_is_literal_and_case_sensitive(spark):
    df = display(spark, [disp(1, "A", keywords="space war, robots"), disp(2, "B", keywords="Space"),
                         disp(3, "C", keywords=None), disp(4, "D", keywords="sp.ce")])
    assert [r.tmdb_id for r in serving.filter_keyword(df, "space").collect()] == [1]
    assert [r.tmdb_id for r in serving.filter_keyword(df, "p.c").collect()] == [4]


def test_search_title_folds_and_squashes_both_sides(spark):
    rows = [(1, "tt0001", "Star Wars", "star wars"), (2, "tt0002", "Amélie", "amélie"),
            (3, "tt0103", "Starwarsy", "starwarsy"), (4, "tt0004", "Other", None)]
    feats = spark.createDataFrame(rows, "tmdb_id bigint, titre_id string, titre_str string, titre_clean string")
    assert [r.tmdb_id for r in filters.search_title(feats, "STAR wars", 5).collect()] == [1, 3]
    assert [r.tmdb_id for r in filters.search_title(feats, "amelie", 5).collect()] == [2]
    assert [r.tmdb_id for r in filters.search_title(feats, "tt01", 5).collect()] == [3]
    assert [r.tmdb_id for r in filters.search_title(feats, "", 2).collect()] == [1, 2]
    assert [r.tmdb_id for r in filters.search_title(feats, "a.", 5).collect()] == []


def test_person_profiles(spark):
    persons = spark.createDataFrame(
        [(1, "A", "2000-01-05", None, "Long enough"), (2, "B", "", "", "."), (3, "C", "1950-02-01", "2000-01-31", None),
         (4, "D", "bad", None, "")],
        "id bigint, name string, birthday string, deathday string, biography string")
    got = {r.id: (r.age, r.birth, r.death, r.biography)
           for r in serving.person_profiles(persons, dt.date(2024, 1, 1)).collect()}
    # Ages count whole 365-day years, so leap days make person 3 (18261 days) 50, not 49.
    assert got == {1: (24, "05-01-2000", None, "Long enough"), 2: (0, "Unknow", None, None),
                   3: (50, "01-02-1950", "31-01-2000", None), 4: (0, "Unknow", None, None)}


def test_upsert_keeps_the_last_whole_row_and_one_null_group(spark):
    df = spark.createDataFrame([("a", 0, 1, "old"), ("a", 1, 1, "new"), ("a", 1, 1, "new"), (None, 0, 3, "x"),
                                (None, 0, 4, "y"), ("b", 0, 2, "only")],
                               "imdb_id string, _batch int, seq bigint, v string")
    kept = cleaning.keep_last(df, "imdb_id", [F.col("_batch").desc(), F.col("seq").desc()])
    assert sorted((r.imdb_id or "", r.v) for r in kept.collect()) == [("", "y"), ("a", "new"), ("b", "only")]
    again = cleaning.keep_last(kept, "imdb_id", [F.col("_batch").desc(), F.col("seq").desc()])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, kept.collect()), key=str)


def test_projection_helpers(spark):
    from reelframe.operators.projection import drop_columns, rename_columns, select_rename
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    assert select_rename(df, ["z", "x"], ["zz", "xx"]).columns == ["zz", "xx"]
    assert rename_columns(df, ["y"], ["why"]).columns == ["x", "why", "z"]
    assert drop_columns(df, ["y", "absent"]).columns == ["x", "z"]


def test_keep_first_keeps_the_earliest_arrival(spark):
    df = spark.createDataFrame([(1, 5, "late"), (1, 2, "early"), (2, 9, "only")], "id int, seq int, v string")
    assert sorted((r.id, r.v) for r in cleaning.keep_first(df, "id").collect()) == [(1, "early"), (2, "only")]


def test_tables_are_named_case_insensitively(spark, tiny):
    import tempfile
    import pytest
    from reelframe.jobs.build_all import materialize_table
    out = tempfile.mkdtemp(prefix="named-table-")
    movies = materialize_table(spark, tiny, out, "MOVIES_cleaned")
    assert "titre_id" in movies.columns
    with pytest.raises(KeyError):
        materialize_table(spark, tiny, out, "no_such_table")
