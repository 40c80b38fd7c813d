"""Queries over all topics, whatever their records mean."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.delivery import delivery_report
from keyflow.sources.topics import (
    CLICK_TOPIC,
    COUNT_CHANGELOG_TOPIC,
    PAYLOAD_TOPIC,
    TEXT_TOPIC,
    WEATHER_TOPIC,
    read_table,
)

TOPICS = (TEXT_TOPIC, WEATHER_TOPIC, CLICK_TOPIC, COUNT_CHANGELOG_TOPIC, PAYLOAD_TOPIC)


def topic_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, records, nulls and lateness of every topic partition."""
    records = [
        read_table(spark, tables_dir, topic).select(
            F.lit(topic).alias("topic"),
            "partition_id",
            "pos",
            "ts",
            F.col("key").isNull().alias("null_key"),
            F.col("value").isNull().alias("null_value"),
        )
        for topic in TOPICS
    ]
    return delivery_report(reduce(DataFrame.unionByName, records))


# Reference SQL (DuckDB dialect) over the topic tables registered as views.
DELIVERY_REPORT_SQL = (
    "WITH deliveries AS ("
    + " UNION ALL ".join(
        f"SELECT '{topic}' AS topic, partition_id, pos, ts, key IS NULL AS null_key,"
        f" value IS NULL AS null_value FROM {topic}"
        for topic in TOPICS
    )
    + """), records AS (
  SELECT topic, partition_id, ts, null_key, null_value, n,
         greatest(0, epoch_us(max(ts) OVER (PARTITION BY topic, partition_id ORDER BY pos)) - epoch_us(ts)) AS late
  FROM (SELECT *, count(*) AS n FROM deliveries GROUP BY ALL)
)
SELECT topic, partition_id, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS records,
       count_if(null_key) AS null_keys, count_if(null_value) AS null_values,
       count_if(late > 0) AS late_records, max(late) AS max_lateness_us
FROM records GROUP BY topic, partition_id
"""
)
