"""Landed API responses: film details, discovery result pages and person details.

Each response was stored as one record, in arrival order (``seq``). Records may be landed as
JSON lines or already as Parquet; both are read with a declared schema so that an error body
(which lacks most fields) yields nulls rather than a different inferred schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CREDIT_FIELDS = (
    "id bigint, media_type string, title string, poster_path string, genre_ids array<int>, "
    "popularity double, vote_average double, vote_count bigint, release_date string"
)

FILM_DETAILS_DDL = (
    "seq bigint, fetched_at timestamp, id bigint, imdb_id string, title string, "
    "original_title string, original_language string, overview string, tagline string, "
    "status string, release_date string, runtime int, budget bigint, revenue bigint, "
    "popularity double, vote_average double, vote_count bigint, adult boolean, video boolean, "
    "homepage string, poster_path string, backdrop_path string, "
    "genres array<struct<id:int,name:string>>, "
    "spoken_languages array<struct<iso_639_1:string,name:string>>, "
    "production_companies array<struct<id:bigint,name:string,origin_country:string>>, "
    "production_countries array<struct<iso_3166_1:string,name:string>>, "
    "keywords struct<keywords:array<struct<id:bigint,name:string>>>, "
    "videos struct<results:array<struct<key:string,site:string,type:string>>>, "
    "credits struct<cast:array<struct<id:bigint,name:string,known_for_department:string,"
    "order:int,character:string>>,crew:array<struct<id:bigint,name:string,job:string,"
    "department:string>>>, "
    "success boolean, status_code int, status_message string"
)

DISCOVERY_PAGES_DDL = (
    "seq bigint, fetched_at timestamp, window_start date, page int, total_pages int, "
    "status_code int, results array<struct<id:bigint,title:string,release_date:string,"
    "popularity:double,adult:boolean>>"
)

SNAPSHOT_DDL = (
    "seq bigint, imdb_id string, id bigint, title string, original_title string, "
    "original_language string, overview string, tagline string, status string, "
    "release_date string, runtime int, budget bigint, revenue bigint, popularity double, "
    "vote_average double, vote_count bigint, adult boolean, video boolean, homepage string, "
    "poster_path string, backdrop_path string, genres string, spoken_languages string, "
    "production_companies_name string, production_companies_country string, "
    "production_countries string"
)


def _struct_fields(fields: str) -> str:
    return ",".join(f.strip().replace(" ", ":", 1) for f in fields.split(","))


PERSON_DETAILS_DDL = (
    "id bigint, imdb_id string, name string, birthday string, deathday string, "
    "biography string, profile_path string, known_for_department string, popularity double, "
    "fetched_at timestamp, combined_credits struct<"
    f"cast:array<struct<{_struct_fields(_CREDIT_FIELDS)},order:int,character:string>>,"
    f"crew:array<struct<{_struct_fields(_CREDIT_FIELDS)},job:string,department:string>>>"
)

SCHEMAS = {
    "film_details": FILM_DETAILS_DDL,
    "discovery_pages": DISCOVERY_PAGES_DDL,
    "person_details": PERSON_DETAILS_DDL,
    "metadata_snapshot": SNAPSHOT_DDL,
}


def read_landed(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read landed records of one kind from Parquet or JSON lines with the declared schema.

    Parquet is read as stored (nested column pruning then reaches the scan); JSON is read with
    the declared schema, so error bodies parse to null fields.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.schema(SCHEMAS[kind]).json(path)
