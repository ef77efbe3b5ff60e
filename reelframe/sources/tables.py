"""Access to the raw input tables of one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelframe.sources import dumps, landed


@dataclass
class SourceTables:
    """The raw tables of a build, found in ``data_dir``.

    Dumps are looked up as ``<name>.parquet`` (text columns) by default, or as
    ``<name>.tsv``/``<name>.tsv.gz`` when ``dump_suffix`` says so. Landed records and the two
    lookups are Parquet unless ``landed_suffix`` is ``.json``.
    """

    spark: SparkSession
    data_dir: str
    dump_suffix: str = ".parquet"
    landed_suffix: str = ".parquet"

    def path(self, name: str, suffix: str = ".parquet") -> str:
        return f"{self.data_dir.rstrip('/')}/{name}{suffix}"

    # delimited dumps -------------------------------------------------------------------------
    def dump_text(self, table: str) -> DataFrame:
        return dumps.read_dump_text(self.spark, self.path(table, self.dump_suffix), table)

    def dump(self, table: str) -> DataFrame:
        return dumps.parse_dump(self.dump_text(table), table)

    def title_basics(self) -> DataFrame:
        return self.dump("title_basics")

    def title_ratings(self) -> DataFrame:
        return self.dump("title_ratings")

    def title_akas(self) -> DataFrame:
        return self.dump("title_akas")

    def title_principals(self) -> DataFrame:
        return self.dump("title_principals")

    def name_basics(self) -> DataFrame:
        return self.dump("name_basics")

    # landed API records ------------------------------------------------------------------------
    def landed(self, kind: str) -> DataFrame:
        return landed.read_landed(self.spark, self.path(kind, self.landed_suffix), kind)

    def film_details(self) -> DataFrame:
        return self.landed("film_details")

    def discovery_pages(self) -> DataFrame:
        return self.landed("discovery_pages")

    def person_details(self) -> DataFrame:
        return self.landed("person_details")

    def metadata_snapshot(self) -> DataFrame:
        return self.spark.read.parquet(self.path("metadata_snapshot"))

    # lookups ----------------------------------------------------------------------------------
    def country_codes(self) -> DataFrame:
        return self.spark.read.parquet(self.path("country_codes"))

    def lemmas(self) -> DataFrame:
        return self.spark.read.parquet(self.path("lemmas"))
