"""All jobs publishing to their topics, and the results a consumer ends up with.

Text messages are published once each. Stations and click counts are published as
updates: the last record of a key is its current value.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.clicks import TOTAL_KEY
from keyflow.session import run_folder
from keyflow.streaming import jobs
from keyflow.streaming.sinks import Sink, last_records, published_records, topic_folders

# The topic of each output.
TOPICS = {
    "clean": "text-clean",
    "dead-letter": "text-dead-letter",
    "station_averages": "station-averages",
    "click_counts": "click-counts",
}


def start_all(
    spark: SparkSession, tables_dir: str, out_dir: str, sink: Sink, **options
) -> list[StreamingQuery]:
    """Run the text cleaner, the weather analyzer and the click counter, publishing to ``sink``.

    Progress and state lie below ``out_dir``; started again, every job goes on where it
    stopped. ``options`` are those that all three jobs share.
    """
    starters = (jobs.start_text_cleaner, jobs.start_weather_analyzer, jobs.start_click_counter)
    return [query for start in starters for query in start(spark, tables_dir, out_dir, sink=sink, **options)]


def published_results(spark: SparkSession, out_dir: str, folder: str) -> DataFrame:
    """``topic, key, value``: every message, and the last record of each station and count.

    A user named like the key of the global count has the same key in the topic. These
    two counts come from the counter's state, where they are kept apart.
    """
    found = []
    for output, topic in TOPICS.items():
        records = published_records(spark, folder, topic)
        if output == "click_counts":
            counts = jobs.click_counter_output(spark, out_dir).where(F.col("key") == TOTAL_KEY)
            known = counts.select("key", F.col("count_text").alias("value"))
            records = last_records(records.where(F.col("key") != TOTAL_KEY)).unionByName(known)
        elif output == "station_averages":
            records = last_records(records)
        found.append(records.select(F.lit(topic).alias("topic"), "key", "value"))
    first, *others = found
    for records in others:
        first = first.unionByName(records)
    return first


def publish_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all results of the three jobs to topic folders, and return what they hold."""
    out_dir = run_folder(spark, "publish-topics")
    folder = os.path.join(out_dir, "topics")
    jobs.await_all(start_all(spark, tables_dir, out_dir, topic_folders(folder, TOPICS)))
    return published_results(spark, out_dir, folder)


# Reference SQL (DuckDB dialect) for what the topics hold in the end.
PUBLISHED_RESULTS_SQL = f"""
SELECT CASE WHEN route = 'clean' THEN 'text-clean' ELSE 'text-dead-letter' END AS topic, key, value
FROM ({jobs.TEXT_CLEANER_OUTPUT_SQL})
UNION ALL SELECT 'station-averages', station, report FROM ({jobs.WEATHER_ANALYZER_STATE_SQL})
UNION ALL SELECT 'click-counts', key, count_text FROM ({jobs.CLICK_COUNTER_STATE_SQL})
"""
