"""Kafka topics as the keyed-record envelope, and Kafka as a sink.

These use Spark's Kafka connector (``spark-sql-kafka``), which must be on the
classpath; nothing here imports it. A Kafka record becomes the envelope used
throughout the library: ``pos`` is the record offset, ``partition_id`` the
Kafka partition, ``ts`` the record timestamp, and key and value are decoded
as UTF-8 text (or kept as bytes for binary payloads).

Offsets order records within a partition only. Records with the same key
always share a partition, so per-key results (counts, means, per-key
changelogs) keep their meaning. A global changelog needs one order across
partitions: ``in_topic_order`` numbers the records by time, partition and offset.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.ordering import global_rank
from keyflow.streaming.sinks import Sink


def kafka_envelope(raw: DataFrame, binary_value: bool = False) -> DataFrame:
    """Map Kafka source rows (key, value, partition, offset, timestamp) to the envelope."""
    value = F.col("value") if binary_value else F.col("value").cast("string")
    return raw.select(
        F.col("offset").alias("pos"),
        F.col("partition").alias("partition_id"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        value.alias("value"),
    )


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    binary_value: bool = False,
    **options: str,
) -> DataFrame:
    """Batch read of a whole topic, from the earliest to the latest offsets."""
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .options(**options)
        .load()
    )
    return kafka_envelope(raw, binary_value)


def stream_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    binary_value: bool = False,
    **options: str,
) -> DataFrame:
    """Streaming read of a topic, from its earliest record on the first start."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )
    return kafka_envelope(raw, binary_value)


def in_topic_order(records: DataFrame) -> DataFrame:
    """``records`` of all partitions with ``pos`` counted through the whole topic, from 0.

    The order is that of ``ts``, then ``partition_id``, then the offset in ``pos``.
    Drop redelivered copies first, as each row gets a number of its own.
    """
    ranked = global_rank(records, [F.col("ts"), F.col("partition_id"), F.col("pos")], "_place")
    return ranked.withColumn("pos", F.col("_place") - 1).select(*records.columns)


def kafka_writer(df: DataFrame, bootstrap_servers: str, topic: str):
    """A stream writer appending ``key, value`` records to a Kafka topic.

    Kafka sinks are at-least-once: a micro-batch replayed after a failure may
    be written again.
    """
    records = df.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )


def kafka_sink(bootstrap_servers: str, topics: Mapping[str, str]) -> Sink:
    """A ``sink`` for the streaming jobs that sends each named output to its topic."""

    def write(records: DataFrame, output: str, mode: str):
        return kafka_writer(records, bootstrap_servers, topics[output])

    return write
