"""Comparison of a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["title_basics", "title_ratings", "title_akas", "title_principals", "name_basics",
          "film_details", "metadata_snapshot", "discovery_pages", "person_details",
          "country_codes", "lemmas", "user_ratings", "title_queries"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    return v


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], Counter]:
    return list(df.columns), Counter(tuple(_norm(v) for v in r) for r in df.collect())


def difference(spark_result: tuple[list[str], Counter], reference: tuple[list[str], Counter]) -> str | None:
    """A short description of how two results differ, or None when they are equal."""
    (sc, sr), (rc, rr) = spark_result, reference
    if sc != rc:
        return f"columns differ: {sc} vs {rc}"
    if sr == rr:
        return None
    only_s = list((sr - rr).elements())[:3]
    only_r = list((rr - sr).elements())[:3]
    return (f"{sum(sr.values())} vs {sum(rr.values())} rows; only in spark: {only_s}; "
            f"only in reference: {only_r}")
