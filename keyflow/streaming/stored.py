"""Current values and their changes, read from the state of a streaming aggregate.

Spark's state store holds every key's aggregate as of the last committed micro-batch.
Reading it through the state data source needs no table of results beside it. Its change
feed lists the values that each batch set, as far back as Spark keeps old versions
(``spark.sql.streaming.minBatchesToRetain``, 100 batches unless set).

The store names neither keys nor buffers as the job does, so both are read by place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

# What the reader says of a stream that has not finished its first batch, and of changes
# since a batch that is still to come.
NOTHING_YET = (
    "STDS_OFFSET_LOG_UNAVAILABLE",
    "STDS_COMMITTED_BATCH_UNAVAILABLE",
    "STDS_INVALID_OPTION_VALUE.WITH_MESSAGE",
)


@dataclass(frozen=True)
class StateLayout:
    """The grouping keys and aggregate buffers of a query, in the order it declares them."""

    keys: str
    values: str

    def read(self, reader: DataFrameReader, checkpoint: str, extra: dict[str, str]) -> DataFrame:
        """The state below ``checkpoint`` with the columns ``extra`` (names and types) in front."""
        columns = ", ".join([*(f"{n} {t}" for n, t in extra.items()), self.keys, self.values])
        try:
            rows = reader.format("statestore").load(checkpoint)
        except PySparkException as error:
            if error.getCondition() not in NOTHING_YET:
                raise
            spark = SparkSession.getActiveSession()
            return spark.createDataFrame([], columns)
        key = F.col("key").cast(f"struct<{self.keys}>").alias("key")
        value = F.col("value").cast(f"struct<{self.values}>").alias("value")
        return rows.select(*extra, key, value).select(*extra, "key.*", "value.*")


def current_values(spark: SparkSession, checkpoint: str, layout: StateLayout) -> DataFrame:
    """One row per key: its aggregate as of the last committed batch."""
    return layout.read(spark.read, checkpoint, {})


def located_values(spark: SparkSession, checkpoint: str, layout: StateLayout) -> DataFrame:
    """``current_values`` with the ``partition_id`` of the state partition that holds each."""
    return layout.read(spark.read, checkpoint, {"partition_id": "int"})


def changed_values(spark: SparkSession, checkpoint: str, layout: StateLayout, since: int = 0) -> DataFrame:
    """``batch_id`` and the new value of every key that a batch from ``since`` on has changed."""
    reader = spark.read.option("readChangeFeed", "true").option("changeStartBatchId", since)
    return layout.read(reader, checkpoint, {"batch_id": "long"})
