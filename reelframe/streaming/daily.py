"""Counts per day of fetching over the streams of landed responses.

Every micro-batch adds its own counts to a log, and a day's count is the sum of its log rows. No
state is held between batches, so nothing has to expire, and a late row still reaches its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.streaming.landed import BATCH, stream_path

#: What tells, per landed table, that a response has no content.
NO_CONTENT = {"film_details": "id IS NULL", "discovery_pages": "results IS NULL", "person_details": "false"}


def landed_days(spark: SparkSession, path: str, kind: str, files_per_batch: int | None = None) -> DataFrame:
    """Source, day of fetching (as stored) and lack of content of every landed response, as a stream."""
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path)).select(
        F.lit(kind).alias("source"), F.to_date("fetched_at").alias("day"), F.expr(NO_CONTENT[kind]).alias("error"))


def landed_by_day(spark: SparkSession, sources: dict[str, str], work: str, files_per_batch: int | None = None) -> DataFrame:
    """``(source, day, landed, errors)`` over all that has landed below the paths in ``sources``.

    ``work`` holds the checkpoint and the log. A restarted run goes on after the last complete
    batch; a batch that runs again repeats its own log rows, which count once.
    """
    log = f"{work.rstrip('/')}/log"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("source", "day").agg(F.count(F.lit(1)).alias("landed"), F.count_if("error").alias("errors"))
         .write.mode("append").parquet(f"{log}/{BATCH}={batch_id}"))

    rows = None
    for kind, path in sources.items():
        days = landed_days(spark, path, kind, files_per_batch)
        rows = days if rows is None else rows.union(days)
    (rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{work.rstrip('/')}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return (spark.read.parquet(log).dropDuplicates([BATCH, "source", "day"]).groupBy("source", "day")
            .agg(F.sum("landed").alias("landed"), F.sum("errors").alias("errors")))
