"""Top-k, per-group top-k and global ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.sources.sinks import stage


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a distributed partial top-k (``TakeOrderedAndProject``);
    only the ``k`` survivors are numbered.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with rank 1..k.

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit`` before the shuffle,
    so a large group only ships its own top ``k``.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], rank: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1..n under ``order`` without funnelling the table through one task.

    Rows are range-partitioned and sorted on the order; each partition numbers its rows and
    the partition sizes (one small row per partition) give each partition its offset. The
    ranged rows are stored once, so that both steps see the same partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "ranged")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(rank, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
