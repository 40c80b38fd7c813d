"""Readers for keyed topics and state snapshots stored as Parquet tables.

A topic is an append-only log of keyed records. Each table carries the record
envelope: ``pos`` (position in the topic, the stream order), ``partition_id``,
``ts`` (producer timestamp), and a nullable ``key`` and ``value``. Delivery is
at-least-once, so a record may appear more than once with the same ``pos``.

Schemas are always declared, never inferred: column pruning and filter
pushdown then reach the Parquet scan, and a streaming read can start before
any file exists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_TOPIC = "text_messages"
WEATHER_TOPIC = "weather_lines"
CLICK_TOPIC = "click_events"
COUNT_CHANGELOG_TOPIC = "count_changelog"
PAYLOAD_TOPIC = "reading_payloads"
CLICK_SUBMISSIONS = "click_submissions"
STATION_CHECKPOINT = "station_checkpoint"
COUNT_CHECKPOINT = "count_checkpoint"

# Size of a micro-batch where no number of files is given; the rest waits for the next.
BYTES_PER_TRIGGER = 64 << 30


def envelope(value_type: T.DataType = T.StringType()) -> T.StructType:
    """The record envelope shared by every topic table."""
    return T.StructType(
        [
            T.StructField("pos", T.LongType(), True),
            T.StructField("partition_id", T.IntegerType(), True),
            T.StructField("ts", T.TimestampType(), True),
            T.StructField("key", T.StringType(), True),
            T.StructField("value", value_type, True),
        ]
    )


SCHEMAS: dict[str, T.StructType] = {
    TEXT_TOPIC: envelope(),
    WEATHER_TOPIC: envelope(),
    CLICK_TOPIC: envelope(),
    COUNT_CHANGELOG_TOPIC: envelope(),
    PAYLOAD_TOPIC: envelope(T.BinaryType()),
    CLICK_SUBMISSIONS: T.StructType(
        [
            T.StructField("request_id", T.LongType(), True),
            T.StructField("received_at", T.TimestampType(), True),
            T.StructField("user_param", T.StringType(), True),
        ]
    ),
    STATION_CHECKPOINT: T.StructType(
        [
            T.StructField("station", T.StringType(), True),
            T.StructField("temp_sum", T.DoubleType(), True),
            T.StructField("temp_count", T.LongType(), True),
            T.StructField("temp_average", T.DoubleType(), True),
            T.StructField("humidity_sum", T.DoubleType(), True),
            T.StructField("humidity_count", T.LongType(), True),
            T.StructField("humidity_average", T.DoubleType(), True),
        ]
    ),
    COUNT_CHECKPOINT: T.StructType(
        [
            T.StructField("key", T.StringType(), True),
            T.StructField("store", T.StringType(), True),
            T.StructField("count", T.LongType(), True),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a topic or snapshot table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a topic table from its earliest record.

    The declared envelope is applied on read. A table may be a single Parquet
    file or a folder that producers keep appending files to.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    # A glob names the table whether it is one file or a folder of files; the
    # file stream source refuses a plain path to a single file.
    return reader.parquet(os.path.join(tables_dir, "{" + name + ".parquet}"))


def stream_snapshot(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Streaming read of a saved snapshot; all of it comes with the first micro-batch."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(os.path.join(tables_dir, "{" + name + ".parquet}"))
