"""Texts of unusual length or ending, and tables with many distinct names."""

from __future__ import annotations

import ast

import pytest
from pyspark.sql import functions as F

from reelframe.functions import text as tx
from reelframe.functions.lists import parse_list_literal
from reelframe.operators.ranking import global_rank
from reelframe.plans.serving import credit_display_titles, genre_shelves


@pytest.mark.parametrize("values", [["x" * 100_000], ["L'A", "b\\"] * 10_000], ids=["one long item", "many items"])
def test_long_list_literals_parse_as_python_does(spark, values):
    literal = repr(values)
    rows = spark.createDataFrame([(literal,), (literal[:-3],)], "text string").select(parse_list_literal(F.col("text")).alias("l"))
    assert [r.l for r in rows.collect()] == [ast.literal_eval(literal), []]


def test_a_final_line_separator_is_not_latin1(spark):
    rows = spark.createDataFrame([("AmÃ©lie",), ("AmÃ©lie ",), ("a ",), ("é\n",)], "text string")
    got = rows.select(tx.is_latin1(F.col("text")).alias("latin"), tx.repair_mojibake(F.col("text")).alias("text")).collect()
    assert [tuple(r) for r in got] == [(True, "Amélie"), (False, "AmÃ©lie "), (False, "a "), (True, "é\n")]


def test_global_rank_numbers_each_row_once_with_other_columns(spark):
    rows = spark.range(1_200_000).select((F.xxhash64("id") % 1_000_003).alias("key"), "id", F.lit("x").alias("other"))
    ranked = global_rank(rows, [F.col("key"), F.col("id")], partitions=8)
    least, most, distinct = ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert (least, most, distinct) == (1, 1_200_000, 1_200_000)


def test_every_genre_name_gets_a_shelf(spark):
    # Invented films: one per genre, one name that contains others, and an animated film.
    films = [(k, f"Film {k}", f"g{k:04d}") for k in range(1001)] + [(2001, "Both", "g0001 g0002, g0003"), (2002, "Toon", "Animation, g0004")]
    display = spark.createDataFrame(films, "tmdb_id long, titre_str string, titre_genres string").select(
        "*", F.lit("2001-01-01").cast("date").alias("date"), F.lit(1.0).alias("popularity"), F.lit(1.0).alias("rating_avg"),
        F.lit(1).alias("rating_vote"))
    shelves = genre_shelves(display)
    assert shelves.select("genre").distinct().count() == 1003
    assert {r.genre for r in shelves.where("tmdb_id = 2001").collect()} == {"g0001 g0002", "g0001", "g0002", "g0003"}
    assert {r.genre for r in shelves.where("tmdb_id = 2002").collect()} == {"Animation"}
    names = [r.genre for r in shelves.select("genre").distinct().collect()]
    assert sorted(map(str, genre_shelves(display, names).collect())) == sorted(map(str, shelves.collect()))


def test_a_film_without_a_title_hides_the_credits_own_title(spark):
    credits = spark.createDataFrame([(1, "cast", 0, 5, "Old"), (1, "cast", 1, 6, "Other")],
                                    "person_id int, kind string, position int, film_id int, title string")
    titles = spark.createDataFrame([(5, None)], "tmdb_id int, title string")
    assert {r.film_id: r.title for r in credit_display_titles(credits, titles).collect()} == {5: None, 6: "Other"}
