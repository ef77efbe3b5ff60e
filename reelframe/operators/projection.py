"""Column selection and renaming used by the table builds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Keep only ``columns``, in that order, renamed to ``names``."""
    if len(columns) != len(names):
        raise ValueError("columns and names differ in length")
    return df.select(*[F.col(c).alias(n) for c, n in zip(columns, names)])


def rename_columns(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Rename ``columns`` to ``names``; other columns survive and the order is unchanged."""
    if len(columns) != len(names):
        raise ValueError("columns and names differ in length")
    return df.withColumnsRenamed(dict(zip(columns, names)))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns; names the table does not have are ignored."""
    return df.drop(*names)
