"""Build every catalog, person, credit and recommender table, resuming where a run stopped.

Each table is materialized with its build parameters; a table already stored with the same
parameters is read instead of rebuilt. Later tables are built from the stored earlier ones,
so each plan starts from written files rather than from the whole lineage. Every build of a
table is kept in its own version folder below ``out_dir/<name>``; the table's marker names the
current one, and the report gives its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.jobs.inputs import Build
from reelframe.jobs.store import BUILDERS, TableStore, shared_folder
from reelframe.sources.sinks import current_version


def materialize_table(spark: SparkSession, data_dir: str, out_dir: str, name: str,
                      force: bool = False) -> DataFrame:
    """One named table (case-insensitive), built with what it depends on unless already stored;
    unknown names raise ``KeyError``."""
    return TableStore(Build(spark, data_dir, stored=False), out_dir, force).table(name)


def build_all(spark: SparkSession, data_dir: str, out_dir: str, force: bool = False) -> DataFrame:
    """Build (or reuse) every table below ``out_dir``; returns one row per table with the
    folder of its current version."""
    store = TableStore(Build(spark, data_dir, stored=False), out_dir, force)
    for name in BUILDERS:
        store.table(name)
    rows = [(name, current_version(spark, f"{store.out_dir}/{name}"),
             "built" if store.built[name] else "reused", store.stored[name].count())
            for name in BUILDERS]
    return spark.createDataFrame(rows, "table_name string, path string, status string, rows bigint")


def catalog_build_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """:func:`build_all` into ``out_dir``, by default into the shared store of these inputs, so
    that calling it again resumes or reuses the same build and later jobs read its tables."""
    folder = out_dir or shared_folder(spark, data_dir)
    return build_all(spark, data_dir, folder).withColumn("out_dir", F.lit(folder))
