"""Row and cell cleaning: fills, sentinels, encodings, deduplication and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.functions import text as tx
from reelframe.settings import UNKNOWN_TEXT
from reelframe.sources.dumps import MISSING


def fill_nulls_by_type(df: DataFrame, text_fill: str = UNKNOWN_TEXT, number_fill: int = 0) -> DataFrame:
    """Null text becomes ``text_fill`` and null numbers become ``number_fill``."""
    return df.na.fill(text_fill).na.fill(number_fill)


def replace_sentinel(df: DataFrame, sentinel: str = MISSING, value: str = "0") -> DataFrame:
    """Every text cell exactly equal to the missing-value marker becomes ``value``."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(sentinel), F.lit(value)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def empty_list_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The text ``[]`` becomes null in the listed columns; other cells are untouched."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("[]")) for c in columns})


def repair_encoding(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repair UTF-8 misread as Latin-1 in the listed text columns (see ``repair_mojibake``)."""
    return df.withColumns({c: tx.repair_mojibake(F.col(c)) for c in columns})


def prefer_original_title(df: DataFrame, language: str = "fr", title: str = "title",
                          original: str = "original_title",
                          original_language: str = "original_language") -> DataFrame:
    """Use the original title for films in ``language`` when it is Latin-1 text."""
    o = F.col(original)
    use = (F.col(original_language) == F.lit(language)) & o.isNotNull() & tx.is_latin1(o)
    return df.withColumn(title, F.when(use, o).otherwise(F.col(title)))


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any column of ``subset`` (default: all columns)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def drop_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove *every* row whose key occurs more than once (not just the extra copies)."""
    counted = df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return counted.where(F.col("_key_rows") == 1).drop("_key_rows")


def keep_last(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, keep the whole row that sorts first under ``order`` (give it descending).

    Ties are not possible when ``order`` ends with a unique sequence column; rows that are
    exact copies collapse to one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def keep_first(df: DataFrame, key: str | Sequence[str], arrival: str = "seq") -> DataFrame:
    """Per key, keep the whole row that arrived first (smallest ``arrival``)."""
    return keep_last(df, key, [F.col(arrival).asc()])


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a frame become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
