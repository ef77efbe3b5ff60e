"""Checks of the crawl: missing ids and films, and how films develop over their detail records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.functions import text as tx

#: Days that a search window covers after its first one.
WINDOW_DAYS = 30


def _title_keys(rows: DataFrame, key: list[str], titles: list[str]) -> DataFrame:
    """One row per distinct title of each row, folded and squashed; empty ones are left out."""
    folded = rows.select(*key, *[tx.squash(tx.fold_accents(F.col(t))).alias(f"_t{k}") for k, t in enumerate(titles)])
    keys: Column = F.array_distinct(F.array_compact(F.array(*[f"_t{k}" for k in range(len(titles))])))
    return folded.select(*key, F.explode(keys).alias("_title")).where("_title != ''")


def recover_imdb_ids(latest: DataFrame, basics: DataFrame) -> DataFrame:
    """For each film without an IMDb id, how many titles of the dump fit it, and the id if only one does.

    ``latest`` holds the counted record per film, ``basics`` the parsed title dump. A title fits by
    kind, year and name and must not belong to another film.
    """
    lacking = latest.where("imdb_id IS NULL OR imdb_id = ''").select(
        "id", "title", "original_title", F.year(F.try_to_date("release_date", "yyyy-MM-dd")).alias("_year"))
    taken = latest.where("imdb_id != ''").select(F.col("imdb_id").alias("tconst")).distinct()
    movies = basics.where("titleType = 'movie' AND startYear IS NOT NULL").select(
        "tconst", F.col("startYear").alias("_year"), "primaryTitle", "originalTitle")
    names = _title_keys(movies, ["tconst", "_year"], ["primaryTitle", "originalTitle"])
    fitting = (_title_keys(lacking.where("_year IS NOT NULL"), ["id", "_year"], ["title", "original_title"])
               .join(names, ["_year", "_title"]).join(taken, "tconst", "left_anti").select("id", "tconst").distinct()
               .groupBy("id").agg(F.count(F.lit(1)).alias("candidates"), F.min("tconst").alias("titre_id")))
    return lacking.select("id").join(fitting, "id", "left").select(
        "id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("titre_id")).alias("titre_id"))


def search_gaps(pages: DataFrame, films: DataFrame) -> DataFrame:
    """Films released inside a search window that no page of that window lists.

    Windows become one row per day they cover, so films meet them by an equal date. ``elsewhere``
    tells whether another window lists the film.
    """
    windows = pages.select("window_start").distinct().select("window_start", F.explode(
        F.sequence("window_start", F.date_add("window_start", WINDOW_DAYS))).alias("release_date"))
    listed = pages.select("window_start", F.explode("results.id").alias("id")).where("id IS NOT NULL").distinct()
    missing = windows.join(films.select("id", "release_date"), "release_date").join(listed, ["window_start", "id"], "left_anti")
    anywhere = listed.select("id", F.lit(True).alias("_listed")).distinct()
    return missing.join(anywhere, "id", "left").select(
        "window_start", "id", "release_date", F.coalesce("_listed", F.lit(False)).alias("elsewhere"))


def popularity_runs(details: DataFrame) -> DataFrame:
    """Every longest stretch of a film's successive records with growing popularity, of two records or more."""
    records = (details.where("id IS NOT NULL AND popularity IS NOT NULL AND NOT isnan(popularity)")
               .select("seq", "id", "fetched_at", "popularity").dropDuplicates(["seq"]))
    order = Window.partitionBy("id").orderBy("fetched_at", "seq")
    before = F.lag("popularity").over(order)
    breaks = records.withColumn("_break", F.when(F.col("popularity") > before, 0).otherwise(1))
    runs = breaks.withColumn("_run", F.sum("_break").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    record = F.struct("fetched_at", "seq", "popularity")
    return (runs.groupBy("id", "_run").agg(F.min(record).alias("a"), F.max(record).alias("z"), F.count(F.lit(1)).alias("records"))
            .where("records > 1").select(
                "id", F.col("a.seq").alias("first_seq"), F.col("a.fetched_at").alias("started_at"), F.col("z.fetched_at").alias("ended_at"),
                "records", F.col("a.popularity").alias("popularity_from"), F.col("z.popularity").alias("popularity_to")))
