"""As-of joins: each row with the latest record known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, records: DataFrame, key: str, time: str, record_key: str, record_time: str, tie: str,
               fields: Sequence[str]) -> DataFrame:
    """``rows`` with the ``fields`` of the latest of ``records`` at or before ``time``, or nulls.

    Among records of the same time the greatest ``tie`` counts. The fields of one record stay
    together, nulls included. Rows without a key or time are kept. A key's rows are handled day by
    day, so a frequent key is spread over many tasks: each day starts from the last record of the
    days before.
    """
    known = records.where(F.col(record_key).isNotNull() & F.col(record_time).isNotNull()).select(
        F.col(record_key).alias("_key"), F.to_date(record_time).alias("_day"), F.col(record_time).alias("_time"), F.col(tie).alias("_tie"),
        F.struct(*fields).alias("_record"))
    asked = rows.select(F.col(key).alias("_key"), F.to_date(time).alias("_day"), F.col(time).alias("_time"), F.struct("*").alias("_row"))

    last = known.groupBy("_key", "_day").agg(F.max_by("_record", F.struct("_time", "_tie")).alias("_last"))
    days = (last.unionByName(asked.select("_key", "_day").distinct(), allowMissingColumns=True)
            .groupBy("_key", "_day").agg(F.first("_last", ignorenulls=True).alias("_last")))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))

    both = known.withColumn("_asks", F.lit(0)).unionByName(asked.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    so_far = (Window.partitionBy("_key", "_day").orderBy("_time", "_asks", "_tie")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (both.withColumn("_today", F.last("_record", ignorenulls=True).over(so_far)).where("_asks = 1")
             .join(carried, ["_key", "_day"], "left").withColumn("_found", F.coalesce("_today", "_before")))
    return found.select("_row.*", *[F.col(f"_found.{f}").alias(f) for f in fields])
