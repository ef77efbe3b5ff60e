"""Incremental state over landed records, as Structured Streaming queries.

Landed responses arrive as files in a folder. Each query deduplicates exact repeats with
streaming state, keeps a per-key aggregate, and writes every micro-batch's updated keys to a
change log (one folder per batch id). The current table
is the last logged row per key. The checkpoint records which files and batches are done, so a
restarted query neither loses nor double-counts records: a batch is either committed or
replayed identically, and a replayed batch only repeats rows of its own batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelframe.sources.landed import SCHEMAS

BATCH = "batch_id"


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob
    that matches only that file."""
    clean = path.rstrip("/")
    if os.path.splitext(clean)[1] and not os.path.isdir(clean):
        return f"{clean[:-1]}[{clean[-1]}]"
    return clean


def read_landed_stream(spark: SparkSession, path: str, kind: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Landed records of one kind as a stream (Parquet files), with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[kind])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path))


def latest_details_updates(records: DataFrame) -> DataFrame:
    """Per film id: the record with the largest ``seq`` and the number of distinct ``seq``.

    Error bodies (null id) are skipped and exact repeats (same id and ``seq``) count once.
    ``fetched_at`` may run backwards, so only ``seq`` decides.
    """
    fields = ["imdb_id", "seq", "fetched_at", "popularity", "vote_count"]
    return (records.where(F.col("id").isNotNull()).dropDuplicates(["id", "seq"])
            .groupBy("id").agg(F.max_by(F.struct(*fields), "seq").alias("latest"),
                               F.count(F.lit(1)).alias("records"))
            .select("id", *[F.col(f"latest.{f}").alias(f) for f in fields], "records"))


def discovered_ids_updates(pages: DataFrame) -> DataFrame:
    """Per discovered id: the smallest page ``seq`` listing it and the number of such pages."""
    entries = (pages.where(F.col("results").isNotNull())
               .select("seq", F.explode("results.id").alias("id")).where(F.col("id").isNotNull()))
    return (entries.dropDuplicates(["id", "seq"]).groupBy("id")
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("pages")))


def start_change_log(updates: DataFrame, log_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Run an aggregating stream in update mode, logging each batch's updated rows."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Appending is safe on replay: a replayed batch repeats identical rows under the same
        # batch id, and the current table keeps one row per key from the latest batch.
        (batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(f"{log_dir.rstrip('/')}/{BATCH}={batch_id}"))

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, log_dir: str, key: str, columns: list[str]) -> DataFrame:
    """The latest logged row per key."""
    log = spark.read.parquet(log_dir)
    w = Window.partitionBy(key).orderBy(F.col(BATCH).desc())
    return log.withColumn("_n", F.row_number().over(w)).where("_n = 1").select(*columns)


def run_to_current(spark: SparkSession, updates: DataFrame, work: str, key: str,
                   columns: list[str]) -> DataFrame:
    """Process everything available now, then return the current table."""
    log_dir, checkpoint = f"{work}/log", f"{work}/checkpoint"
    query = start_change_log(updates, log_dir, checkpoint, available_now=True)
    query.awaitTermination()
    return current_table(spark, log_dir, key, columns)


LATEST_DETAILS_COLUMNS = ["id", "imdb_id", "seq", "fetched_at", "popularity", "vote_count", "records"]
DISCOVERED_COLUMNS = ["id", "first_seq", "pages"]


def details_stream_latest(spark: SparkSession, source: str, work: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Latest successful detail record per film, maintained over a stream of landed files."""
    updates = latest_details_updates(read_landed_stream(spark, source, "film_details", files_per_batch))
    return run_to_current(spark, updates, work, "id", LATEST_DETAILS_COLUMNS)


def discovery_stream_ids(spark: SparkSession, source: str, work: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Discovered film ids, maintained over a stream of landed result pages."""
    updates = discovered_ids_updates(read_landed_stream(spark, source, "discovery_pages", files_per_batch))
    return run_to_current(spark, updates, work, "id", DISCOVERED_COLUMNS)
