"""Moving a click counter to another number of state partitions.

Spark fixes the number of state partitions when a stream first starts. To change it, stop
the counter, save its counts from the state store, and start a new one from them with the
records that follow the stop: for a broker, those from the old query's last ``endOffset``
(``startingOffsets``); for a folder, the files that the old one has not read.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.state import save_state, shown_click_counts
from keyflow.sources.topics import COUNT_CHECKPOINT, stream_snapshot, table_path
from keyflow.streaming.jobs import CLICK_COUNTS, checkpoint_of, click_count_store
from keyflow.streaming.stored import located_values

PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int):
    """Streams first started in this block keep their state in so many partitions."""
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def moved_click_counts(spark: SparkSession, from_dir: str, to_dir: str) -> DataFrame:
    """All counts of the stopped counter in ``from_dir``, as ``saved`` for a new one in ``to_dir``.

    They are saved below ``to_dir``, where nothing may be saved yet: a move that was
    interrupted is repeated into another folder, and the old counter stays as it is.
    """
    save_state(click_count_store(spark, from_dir), table_path(to_dir, COUNT_CHECKPOINT))
    return stream_snapshot(spark, to_dir, COUNT_CHECKPOINT)


def click_counts_by_partition(spark: SparkSession, out_dir: str) -> DataFrame:
    """``scope, key, count, partition``: the current counts and the state partition of each."""
    counts = located_values(spark, checkpoint_of(out_dir, "click-counts"), CLICK_COUNTS)
    return shown_click_counts(counts).select("scope", "key", "count", F.col("partition_id").alias("partition"))
