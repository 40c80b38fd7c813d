"""At-least-once delivery: drop redelivered copies of topic records, report on them.

A redelivered record is an exact copy with the same place in the topic: its
partition and its position there, as positions may repeat across partitions.
Nearly every place is unique, so a hash aggregate over the row (``distinct``)
gains nothing from map-side combining and spends its time building hash maps of
unique keys. Shuffling by place and keeping the first row of each (a window
over the sorted partition) does the same work as a plain sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.running import DEFAULT_BUCKET_WIDTH

PLACE = ("partition_id", "pos")


def drop_redelivered(records: DataFrame, place: Sequence[str] = PLACE) -> DataFrame:
    """One row per ``place``; copies sharing it are identical, so any one is kept."""
    first = Window.partitionBy(*place).orderBy(*place)
    return (
        records.withColumn("_copy", F.row_number().over(first))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def delivery_report(records: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Copies, nulls and lateness per ``topic`` and ``partition_id``.

    ``records`` has ``topic, partition_id, pos, ts, null_key, null_value``. A
    record is late if one before it in its partition has a greater ``ts``; the
    greatest such difference is its lateness. Each partition is cut into
    buckets of positions, and the greatest ``ts`` of earlier buckets comes from
    one row per bucket, so no task needs a whole partition.
    """
    place = ["topic", "partition_id"]
    records = records.withColumn("bucket", F.floor(F.col("pos") / bucket_width))
    buckets = records.groupBy(*place, "bucket").agg(F.max("ts").alias("latest"))
    before = Window.partitionBy(*place).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*place, "bucket", F.max("latest").over(before).alias("earlier"))

    in_order = Window.partitionBy(*place, "bucket").orderBy("pos")
    preceding = F.max("ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    placed = records.withColumns(
        {"preceding": preceding, "copy": F.coalesce(F.lag("pos").over(in_order) == F.col("pos"), F.lit(False))}
    ).join(buckets, [*place, "bucket"])
    lateness = F.unix_micros(F.greatest("preceding", "earlier")) - F.unix_micros("ts")
    placed = placed.withColumn("lateness", F.greatest(lateness, F.lit(0)))
    record = ~F.col("copy")
    return placed.groupBy(*place).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(record).alias("records"),
        F.count_if(record & F.col("null_key")).alias("null_keys"),
        F.count_if(record & F.col("null_value")).alias("null_values"),
        F.count_if(record & (F.col("lateness") > 0)).alias("late_records"),
        F.max("lateness").alias("max_lateness_us"),
    )
