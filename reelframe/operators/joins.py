"""Lookups and joins that keep list order or resolve codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.settings import UNKNOWN_COUNTRY


def resolve_known_for(people: DataFrame, key: str, ids: str, titles: DataFrame,
                      title_id: str, title: str, out: str, drop_prefix: str = "tt") -> DataFrame:
    """Replace each id of an array by its title, keeping order.

    ``people`` has one row per ``key`` with an array column ``ids``; ``titles`` maps
    ``title_id`` to ``title``. An entry whose (replaced) value still starts with
    ``drop_prefix`` is dropped, which removes ids without a title; other text, such as a fill
    value, is kept. A person with no surviving entry gets ``[]``.

    Only id-like entries go through the title join; fill values bypass it, so a fill value
    shared by many people cannot become one hot join key. One grouping per person puts the
    survivors back in order; people with empty lists keep a row through the outer explode.
    """
    entries = people.select(key, F.posexplode_outer(ids).alias("_pos", "_entry"))
    idlike = F.coalesce(F.col("_entry").startswith(drop_prefix), F.lit(False))
    lookup = titles.select(F.col(title_id).alias("_entry"), F.col(title).alias("_title"))
    resolved = (entries.where(idlike).join(lookup, "_entry", "left")
                .select(key, "_pos", F.coalesce("_title", "_entry").alias("_value")))
    values = resolved.unionByName(entries.where(~idlike).select(key, "_pos", F.col("_entry").alias("_value")))
    survives = F.col("_pos").isNotNull() & ~F.coalesce(F.col("_value").startswith(drop_prefix), F.lit(False))
    return values.groupBy(key).agg(F.transform(F.array_sort(F.collect_list(
        F.when(survives, F.struct("_pos", "_value")))), lambda s: s["_value"]).alias(out))


def country_names(films: DataFrame, codes: DataFrame, key: str = "titre_id",
                  countries: str = "production_countries", out: str = "countries") -> DataFrame:
    """Country codes of each row as readable names joined by ``", "``, in array order.

    Unknown codes give ``Inconnu``; an empty array gives ``''`` and a null array null. The
    code table is a small fixed-size lookup: adaptive execution measures it at run time and
    broadcasts it, and would fall back to a shuffle join if it were ever large.
    """
    exploded = films.select(key, F.posexplode_outer(countries).alias("_pos", "_code"),
                            F.col(countries).isNull().alias("_null"))
    names = codes.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    named = exploded.join(names, "_code", "left").withColumn(
        "_label", F.when(F.col("_pos").isNotNull(), F.coalesce("_name", F.lit(UNKNOWN_COUNTRY))))
    return named.groupBy(key).agg(
        F.when(F.max("_null"), F.lit(None)).otherwise(
            F.array_join(F.transform(F.array_sort(F.collect_list(
                F.when(F.col("_label").isNotNull(), F.struct("_pos", "_label")))),
                lambda s: s["_label"]), ", ")).alias(out))


def first_match(requests: DataFrame, films: DataFrame, request: str, match_cols: Sequence[str],
                order_col: str, keep: Sequence[str]) -> DataFrame:
    """Resolve each request to the film with the smallest ``order_col`` matching it.

    ``match_cols`` are tried in turn: a later column is used only when no film matched an
    earlier one. Unmatched requests keep null film columns.
    """
    result = requests.select(request).distinct()
    best = None
    for rank, col in enumerate(match_cols):
        hits = (films.select(F.col(col).alias(request), F.lit(rank).alias("_rank"),
                             F.struct(order_col, *keep).alias("_film")))
        best = hits if best is None else best.unionByName(hits)
    picked = (best.join(result, request, "left_semi")
              .groupBy(request).agg(F.min_by("_film", F.struct("_rank", F.col(f"_film.{order_col}"))).alias("_film")))
    return result.join(picked, request, "left").select(
        request, *[F.col(f"_film.{c}").alias(c) for c in [order_col, *keep]])
