"""The text cleaner with a block list that is a table instead of three fixed words."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.blocklist import classify_by_list
from keyflow.operators.text import routed_output
from keyflow.sources.topics import TEXT_TOPIC, stream_table
from keyflow.streaming.jobs import DEFAULT_TRIGGER, start_into
from keyflow.streaming.sinks import read_output

OUTPUT = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("route", T.StringType()),
    ]
)


def start_listed_cleaner(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    block_list: str,
    available_now: bool = True,
    processing_time: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Write each message to ``messages/``, a folder per micro-batch and route.

    ``block_list`` is the path of a Parquet table with upper-case words in ``word``. Every
    micro-batch reads it anew, so words may be added while the job runs. A batch that is
    replayed after a stop replaces its folder.
    """
    messages = source if source is not None else stream_table(spark, tables_dir, TEXT_TOPIC, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_by_list(batch, batch.sparkSession.read.schema("word string").parquet(block_list))
        values = routed_output(classified, keep=["reason"])
        folder = os.path.join(out_dir, "messages", f"batch_id={batch_id}")
        values.write.mode("overwrite").partitionBy("route").parquet(folder)

    writer = messages.select("pos", "key", "value").writeStream.foreachBatch(write)
    return [start_into(writer, out_dir, "listed-cleaner", available_now, processing_time).start()]


def listed_cleaner_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """``pos, key, reason, value``: both outputs; a rejected text is replaced by the marker."""
    return read_output(spark, os.path.join(out_dir, "messages"), OUTPUT).select("pos", "key", "reason", "value")
