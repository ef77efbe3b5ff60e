"""Newly discovered films followed until their detail record lands, over both streams.

Each micro-batch writes the first sightings and the detail records that it holds to a log, and the
answer joins the two by film. Nothing is held in memory between batches, so no film has to expire,
and a record that arrives after its film was reported as overdue still corrects the film's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.streaming.landed import BATCH, stream_path

LIMIT_DAYS = 30


def _landed(spark: SparkSession, path: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def follow_films(spark: SparkSession, pages: str, details: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Log what has landed below both paths since the last run, and return the whole log.

    One row ``(found, id, at, seq)`` per sighting (``found``) or detail record that a batch saw. A batch keeps
    the earliest page per film only. A batch that runs again repeats its own rows, which changes no answer.
    """
    log = f"{work.rstrip('/')}/log"
    sightings = (_landed(spark, pages, files_per_batch).select(F.lit(True).alias("found"), F.explode("results.id").alias("id"),
                                                               F.col("fetched_at").alias("at"), "seq"))
    records = _landed(spark, details, files_per_batch).select(F.lit(False).alias("found"), "id", F.col("fetched_at").alias("at"), "seq")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # All records of a film count, but only its first page.
        (batch.groupBy("found", "id", F.when(~F.col("found"), F.col("seq")).alias("_record"))
         .agg(F.min(F.struct("seq", "at")).alias("first")).select("found", "id", "first.at", "first.seq")
         .write.mode("append").parquet(f"{log}/{BATCH}={batch_id}"))

    (sightings.union(records).where("id IS NOT NULL").writeStream.foreachBatch(write_batch)
     .option("checkpointLocation", f"{work.rstrip('/')}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(log).drop(BATCH)


def details_in_time(log: DataFrame, limit_days: int = LIMIT_DAYS) -> DataFrame:
    """``(id, found_at, details_at, details_seq)`` per discovered film: its first record within the limit, if any."""
    found = log.where("found").groupBy("id").agg(F.min(F.struct("seq", "at")).alias("first")).select("id", F.col("first.at").alias("found_at"))
    records = log.where("NOT found").select("id", "at", "seq")
    until = F.col("found_at") + F.make_dt_interval(F.lit(limit_days))
    first = (found.join(records, "id").where(F.col("at").between(F.col("found_at"), until))
             .groupBy("id").agg(F.min(F.struct("at", "seq")).alias("details")))
    return found.join(first, "id", "left").select("id", "found_at", F.col("details.at").alias("details_at"), F.col("details.seq").alias("details_seq"))


def overdue(films: DataFrame, log: DataFrame, limit_days: int = LIMIT_DAYS) -> DataFrame:
    """The films without details whose limit had passed when the latest response was fetched."""
    now = log.agg(F.max("at").alias("now")).select("now").scalar()
    return films.where(F.col("details_at").isNull() & (F.col("found_at") + F.make_dt_interval(F.lit(limit_days)) < now)).select("id", "found_at")
