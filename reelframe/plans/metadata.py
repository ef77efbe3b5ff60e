"""The film metadata table: the previous snapshot refreshed with newly landed details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.lists import parse_list_literal, pluck
from reelframe.operators.cleaning import keep_last, union_by_name

SCALAR_COLUMNS = [
    "imdb_id", "seq", "id", "title", "original_title", "original_language", "overview",
    "tagline", "status", "release_date", "runtime", "budget", "revenue", "popularity",
    "vote_average", "vote_count", "adult", "video", "homepage", "poster_path", "backdrop_path",
]
LIST_COLUMNS = [
    "genres", "spoken_languages", "production_companies_name", "production_companies_country",
    "production_countries",
]
METADATA_COLUMNS = SCALAR_COLUMNS + LIST_COLUMNS


def details_as_metadata(details: DataFrame) -> DataFrame:
    """Landed detail records in the metadata layout (records without an IMDb id are dropped).

    Nested lists become arrays of their name or code fields, in order; the per-company
    country is not landed in details and is null.
    """
    return (details.where(F.col("imdb_id").isNotNull())
            .select(*[F.col(c) for c in SCALAR_COLUMNS],
                    pluck(F.col("genres"), "name").alias("genres"),
                    pluck(F.col("spoken_languages"), "iso_639_1").alias("spoken_languages"),
                    pluck(F.col("production_companies"), "name").alias("production_companies_name"),
                    F.lit(None).cast("array<string>").alias("production_companies_country"),
                    pluck(F.col("production_countries"), "iso_3166_1").alias("production_countries")))


def parse_snapshot(snapshot: DataFrame) -> DataFrame:
    """The snapshot with its list-literal text columns parsed to string arrays.

    A null company-country list becomes ``[]`` (it was written that way for films without
    companies); other null lists stay null.
    """
    parsed = {c: parse_list_literal(F.col(c)) for c in LIST_COLUMNS}
    parsed["production_companies_country"] = F.coalesce(
        parsed["production_companies_country"], F.array().cast("array<string>"))
    return snapshot.select(*[F.col(c) for c in SCALAR_COLUMNS],
                           *[parsed[c].alias(c) for c in LIST_COLUMNS])


def refresh_metadata(snapshot: DataFrame, details: DataFrame | None) -> DataFrame:
    """Upsert the new detail batch into the snapshot; the last row per IMDb id wins whole.

    Rows are ordered snapshot first, then the batch, each by ``seq``; null ids form one group.
    One shuffle on ``imdb_id`` serves the whole upsert. Without a batch the snapshot is only
    parsed and deduplicated the same way.
    """
    return upsert_metadata(parse_snapshot(snapshot), details)


def upsert_metadata(table: DataFrame, details: DataFrame | None) -> DataFrame:
    """The metadata ``table`` an earlier refresh left, with a new detail batch merged in."""
    merged = table.withColumn("_batch", F.lit(0))
    if details is not None:
        merged = union_by_name(merged, details_as_metadata(details).withColumn("_batch", F.lit(1)))
    latest = keep_last(merged, "imdb_id", [F.col("_batch").desc(), F.col("seq").desc()])
    return latest.select(*METADATA_COLUMNS)


def batch_changes(table: DataFrame, details: DataFrame) -> DataFrame:
    """One row: how many IMDb ids of a detail batch are new to ``table`` and how many it holds."""
    ids = details.select("imdb_id").where("imdb_id IS NOT NULL").distinct()
    held = table.select("imdb_id", F.lit(True).alias("_held"))
    return ids.join(held, "imdb_id", "left").agg(F.count_if(F.col("_held").isNull()).alias("added"),
                                                 F.count("_held").alias("replaced"))
