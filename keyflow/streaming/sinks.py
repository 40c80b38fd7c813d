"""Where jobs publish their records, and readers of what they have published.

A sink gets a job's ``key, value`` records, the name of the output and the output mode,
and returns the stream writer. ``topic_folders`` keeps each output as a folder with a
subfolder per micro-batch; ``keyflow.sources.kafka.kafka_sink`` sends it to a broker.

The folders take both kinds of output. Records that are only ever added go through the
``topic_folder`` data source. Updates of an aggregate, which Spark hands to no file
sink, are written batch by batch, each into its own folder, which a replayed batch
replaces.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from keyflow.sources.topic_folder import TopicFolder

BATCH_COLUMN = "batch_id"
# Rows per output file of a micro-batch.
ROWS_PER_FILE = 1_000_000

# Makes the stream writer for the ``key, value`` records of a job's named output,
# which are added (``append``) or replace earlier ones of their key (``update``).
Sink = Callable[[DataFrame, str, str], DataStreamWriter]

PUBLISHED = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ]
)


def write_batch(df: DataFrame, path: str, batch_id: int, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write one micro-batch to its own folder, replacing any earlier attempt.

    Stateful streaming stages keep one partition per state partition, most of
    them nearly empty for a small micro-batch; writing them as they are would
    leave one tiny file per partition and batch. The batch is counted from a
    cached copy and coalesced to one file per ``rows_per_file`` rows; an empty
    batch writes nothing.
    """
    df.persist()
    try:
        rows = df.count()
        if rows:
            files = math.ceil(rows / rows_per_file)
            folder = os.path.join(path, f"{BATCH_COLUMN}={batch_id}")
            df.coalesce(files).write.mode("overwrite").parquet(folder)
    finally:
        df.unpersist()


def topic_folders(path: str, topics: Mapping[str, str] | None = None) -> Sink:
    """A sink that keeps outputs as folders below ``path``.

    ``topics`` maps outputs to folder names; others keep the output's name.
    """

    def write(records: DataFrame, output: str, mode: str) -> DataStreamWriter:
        folder = os.path.join(path, (topics or {}).get(output, output))
        if mode == "update":
            return records.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, folder, batch_id))
        records.sparkSession.dataSource.register(TopicFolder)
        return records.writeStream.format(TopicFolder.name()).option("path", folder)

    return write


def published_records(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """``key, value, batch_id``: every record of a topic below ``path``, in no order."""
    return read_output(spark, os.path.join(path, topic), PUBLISHED).select(*PUBLISHED.fieldNames())


def last_records(published: DataFrame) -> DataFrame:
    """``key, value``: each key's last update, reduced in every task before the shuffle."""
    return published.groupBy("key").agg(F.max_by("value", BATCH_COLUMN).alias("value"))


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A job's output folder as a table; empty before anything is written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
