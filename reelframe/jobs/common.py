"""Helpers shared by the jobs: where stored tables go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.session import fresh_subdir
from reelframe.sources.sinks import write_table


def store(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` and return the stored table.

    With ``out_dir`` the table goes to ``out_dir/name``, which must not exist yet (nothing is
    replaced); otherwise to a new folder below the session's shared work folder.
    """
    path = f"{out_dir.rstrip('/')}/{name}" if out_dir else fresh_subdir(spark, name)
    return write_table(df, path)
