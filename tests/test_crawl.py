"""Crawl checks, film pages and daily counts on small hand-made rows."""

from __future__ import annotations

from datetime import datetime

from reelframe import settings
from reelframe.plans.crawl import recover_imdb_ids
from reelframe.plans.serving import film_pages
from reelframe.session import fresh_subdir
from reelframe.streaming.daily import landed_by_day


def test_lost_ids_are_found_by_title_and_year(spark):
    latest = spark.createDataFrame([
        (1, None, "L'Été", "Summer", "2001-05-01"),     # fits one title, under both names
        (2, "", "Twins", None, "2001-01-01"),           # fits two titles
        (3, None, "Taken", "Taken", "2001-01-01"),      # belongs to film 4
        (4, "tt4", "Taken", "Taken", "2001-01-01"),
        (5, None, "Twins", "Twins", "soon"),            # no year
        (6, None, None, " - ", "2001-01-01"),           # no title
        (7, None, "N", None, "2001-01-01")], "id bigint, imdb_id string, title string, original_title string, release_date string")
    basics = spark.createDataFrame([
        ("tt1", "movie", "L ete", "SUMMER", 2001), ("tt2", "movie", "TWINS", "x", 2001), ("tt3", "movie", "y", "Twins", 2001), ("tt4", "movie", "Taken", "Taken", 2001),
        ("tt5", "short", "Summer", "Summer", 2001), ("tt6", "movie", "Summer", "Summer", 2002), ("tt7", "movie", "-", None, 2001),
        ("tt8", "movie", None, None, None)], "tconst string, titleType string, primaryTitle string, originalTitle string, startYear int")
    got = {r.id: (r.candidates, r.titre_id) for r in recover_imdb_ids(latest, basics).collect()}
    assert got == {1: (1, "tt1"), 2: (2, None), 3: (0, None), 5: (0, None), 6: (0, None), 7: (0, None)}


def test_film_pages_list_people_in_order(spark):
    display = spark.createDataFrame([
        (1, "Up (1999)", 1999, "i", "Drama", "t", 7.04, 61, "o", "https://y/watch?v=k", "Bo, Al, Bo, Cy", [2, 1, 3], "Al", [1]),
        (2, "No", None, None, "", None, None, None, None, "z", "", [], "", [])],
        "tmdb_id bigint, titre_str string, date int, image string, titre_genres string, tagline string, rating_avg double, runtime int, overview string,"
        "youtube string, actors string, actors_ids array<bigint>, director string, director_ids array<bigint>")
    characters = spark.createDataFrame([(1, 1, "Hero"), (1, 3, None)], "film_id bigint, person_id bigint, character string")
    persons = spark.createDataFrame([(1, "/p.jpg"), (2, "")], "id bigint, profile_path string")
    similar = spark.createDataFrame([(1, 2, 9), (1, 1, 10)], "seed_id bigint, rank int, film_id bigint")
    one, two = film_pages(display, characters, persons, similar).orderBy("tmdb_id").collect()
    portrait = settings.PORTRAIT_URL + "/p.jpg"
    # The repeated name keeps its first place and its last id.
    assert [tuple(p) for p in one.people] == [
        ("director", 1, "Al", "Hero", portrait), ("actor", 3, "Bo", None, settings.NO_PORTRAIT_URL), ("actor", 1, "Al", "Hero", portrait)]
    assert (one.title, one.duration, one.rating, one.band, one.trailer, one.similar) == (
        "Up", "1h 1m", 7.0, 3, "https://y/embed/k?autoplay=0&mute=1", [10, 9])
    assert (two.people, two.similar, two.duration) == ([], [], None)


def test_daily_counts_survive_a_restart_and_take_late_rows(spark):
    source, work = fresh_subdir(spark, "landed"), fresh_subdir(spark, "daily")

    def land(*rows: tuple) -> dict:
        spark.createDataFrame(rows, "fetched_at timestamp_ntz, id bigint").coalesce(1).write.mode("append").parquet(source)
        return {str(r.day): (r.landed, r.errors) for r in landed_by_day(spark, {"film_details": source}, work).collect()}

    first, late = datetime(2026, 3, 1, 23, 59), datetime(2026, 9, 1)
    assert land((first, 1), (first, 1), (first, None)) == {"2026-03-01": (3, 1)}
    assert land((late, 2)) == {"2026-03-01": (3, 1), "2026-09-01": (1, 0)}
    assert land((first, 3)) == {"2026-03-01": (4, 1), "2026-09-01": (1, 0)}
    assert {str(r.day): r.landed for r in landed_by_day(spark, {"film_details": source}, work).collect()} == {"2026-03-01": 4, "2026-09-01": 1}
