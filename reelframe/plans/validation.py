"""Validation of the delimited dumps: missing and unparsable cells of the typed columns.

Each dump is scanned once: one aggregation counts, per typed column, the cells that are missing
(null or ``\\N``) and the other cells that do not parse as the column's type. The same test
selects the rows to quarantine, tagged with their table name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.sources.dumps import DUMP_COLUMNS, MISSING, parses_as


def typed_columns(table: str) -> dict[str, str]:
    """The non-text columns of a dump and their types."""
    return {c: t for c, t in DUMP_COLUMNS[table].items() if t != "string"}


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(MISSING))


def _unparsable(c: Column, type_name: str) -> Column:
    return ~_missing(c) & ~F.coalesce(parses_as(c, type_name), F.lit(False))


def parse_report(texts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and typed column: rows, missing cells and unparsable cells."""
    reports = []
    for table, text in texts.items():
        typed = typed_columns(table)
        if not typed:
            continue
        stats = [F.count(F.lit(1)).alias("rows")]
        for c, t in typed.items():
            stats.append(F.count_if(_missing(F.col(c))).alias(f"m_{c}"))
            stats.append(F.count_if(_unparsable(F.col(c), t)).alias(f"u_{c}"))
        counts = text.agg(*stats)
        per_column = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("missing"),
                     F.col(f"u_{c}").alias("unparsable")) for c in typed]))
        reports.append(counts.select(F.lit(table).alias("table_name"), "rows",
                                     per_column.alias("r"))
                       .select("table_name", "r.column_name", "rows", "r.missing", "r.unparsable"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def unparsable_rows(text: DataFrame, table: str) -> DataFrame:
    """Rows of a text dump with at least one unparsable typed cell, as JSON text, with the
    table name and the names of the offending columns."""
    typed = typed_columns(table)
    bad = F.array_compact(F.array(*[F.when(_unparsable(F.col(c), t), F.lit(c))
                                    for c, t in typed.items()]))
    return (text.withColumn("bad_columns", bad).where(F.size("bad_columns") > 0)
            .select(F.lit(table).alias("table_name"), "bad_columns",
                    F.to_json(F.struct(*[F.col(c) for c in text.columns])).alias("row")))


def quarantine(texts: Mapping[str, DataFrame]) -> DataFrame:
    """The unparsable rows of every dump in one table."""
    parts = [unparsable_rows(text, table) for table, text in texts.items() if typed_columns(table)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
