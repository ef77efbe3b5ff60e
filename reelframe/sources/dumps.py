"""The delimited title and name dumps.

A dump arrives as a headed, tab-separated text file (plain or gzipped) in which every cell is
text and ``\\N`` marks a missing value. :func:`read_dump_text` reads it verbatim, by column
*name* so that extra columns in newer dumps are ignored, and :func:`parse_dump` turns it into
typed columns: ``\\N`` becomes null and a cell that does not parse as the needed number becomes
null too. The same dump already converted to Parquet text columns is read by the same entry
point, so a build can convert gzipped dumps once (gzip is not splittable) and rerun cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MISSING = "\\N"

# Columns each dump must provide, in the order the jobs use them, with their parsed types.
DUMP_COLUMNS: dict[str, dict[str, str]] = {
    "title_basics": {
        "tconst": "string", "titleType": "string", "primaryTitle": "string",
        "originalTitle": "string", "isAdult": "int", "startYear": "int", "endYear": "int",
        "runtimeMinutes": "int", "genres": "string",
    },
    "title_ratings": {"tconst": "string", "averageRating": "double", "numVotes": "bigint"},
    "title_akas": {
        "titleId": "string", "ordering": "int", "title": "string", "region": "string",
        "language": "string", "types": "string", "attributes": "string",
        "isOriginalTitle": "string",
    },
    "title_principals": {
        "tconst": "string", "ordering": "int", "nconst": "string", "category": "string",
        "job": "string", "characters": "string",
    },
    "name_basics": {
        "nconst": "string", "primaryName": "string", "birthYear": "int", "deathYear": "int",
        "primaryProfession": "string", "knownForTitles": "string",
    },
}

_INT_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed tab-separated text with quoting and escaping off; every column is text.

    Quoting is off on purpose: titles such as ``"Open quote`` must not swallow the rest of the
    row. ``\\N`` is kept as text here; :func:`parse_dump` decides what it means.
    """
    return (spark.read.option("sep", "\t").option("header", True)
            .option("quote", "").option("escape", "").option("inferSchema", False)
            .option("mode", "PERMISSIVE").csv(path))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited files with inferred column types; ``\\N`` stays text."""
    return spark.read.option("header", True).option("inferSchema", True).option("sep", sep).csv(path)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_dump_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The named dump as text columns, selected by name (extra columns are ignored)."""
    raw = spark.read.parquet(path) if _is_parquet(path) else read_tsv(spark, path)
    return raw.select(*[F.col(c).cast("string").alias(c) for c in DUMP_COLUMNS[table]])


def parses_as(text: Column, type_name: str) -> Column:
    """True when a text cell is a valid literal of the type (no surrounding white space)."""
    pattern = _INT_PATTERN if type_name in ("int", "bigint") else _DECIMAL_PATTERN
    return text.rlike(pattern) & text.try_cast(type_name).isNotNull()


def parse_cell(text: Column, type_name: str) -> Column:
    """``\\N`` and unparsable text become null; other text is cast to the type."""
    if type_name == "string":
        return F.when(text != F.lit(MISSING), text)
    return F.when(parses_as(text, type_name), text.try_cast(type_name))


def parse_dump(text_df: DataFrame, table: str) -> DataFrame:
    """Typed view of a text dump (see module docstring)."""
    return text_df.select(*[parse_cell(F.col(c), t).alias(c) for c, t in DUMP_COLUMNS[table].items()])


def read_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read and parse a dump in one step."""
    return parse_dump(read_dump_text(spark, path, table), table)
