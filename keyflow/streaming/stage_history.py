"""How many records the text, weather and click jobs read, passed on and set aside per hour.

One stream reads the three topics beside the jobs and applies their own rules, so the
jobs' output stays as it is. The counts are kept in the state store: a record counts once
per delivery, also across restarts, and for the hour of its own time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.text import normalize_text, reject_reason, route_for
from keyflow.functions.times import HOUR_SECONDS, slice_start
from keyflow.operators import readings
from keyflow.operators.clicks import counts_for_user, counts_globally
from keyflow.operators.projection import project_once
from keyflow.plans import text as text_plans
from keyflow.plans import weather as weather_plans
from keyflow.session import run_folder
from keyflow.sources.topics import CLICK_TOPIC, TEXT_TOPIC, WEATHER_TOPIC, stream_table
from keyflow.streaming import jobs
from keyflow.streaming.stored import StateLayout, current_values

NAME = "stage-history"
COUNTS = StateLayout("job string, hour timestamp, stage string", "records bigint")


def message_stages(messages: DataFrame) -> DataFrame:
    """``ts, stage``: the route of each text message."""
    normalized = project_once(messages, ["ts"], {"normalized": normalize_text(F.col("value"))})
    return normalized.select("ts", route_for(reject_reason(F.col("normalized"))).alias("stage"))


def reading_stages(lines: DataFrame) -> DataFrame:
    """``ts, stage``: whether each weather line is rejected, and else whether it is hot."""
    hot = F.when(readings.is_hot("celsius"), "hot").otherwise("not_hot")
    stage = F.when(F.col("reject").isNotNull(), "rejected").otherwise(hot)
    return readings.parse_lines(lines, keep=["ts"]).select("ts", stage.alias("stage"))


def click_stages(events: DataFrame) -> DataFrame:
    """``ts, stage``: whether each click has a value and a user."""
    stage = F.when(~counts_globally(), "no_value").when(~counts_for_user(), "no_user").otherwise("counted")
    return events.select("ts", stage.alias("stage"))


# Each job's topic, and the stage that its records reach.
STAGES = {
    "text": (TEXT_TOPIC, message_stages),
    "weather": (WEATHER_TOPIC, reading_stages),
    "clicks": (CLICK_TOPIC, click_stages),
}


def stage_counts(topics: dict[str, DataFrame]) -> DataFrame:
    """``job, hour, stage, records`` for the jobs' input; stage ``read`` counts all records."""
    found = [STAGES[job][1](records).withColumn("job", F.lit(job)) for job, records in topics.items()]
    reached = reduce(DataFrame.unionByName, found)
    hour = slice_start(F.col("ts"), HOUR_SECONDS).alias("hour")
    rows = reached.select("job", hour, F.explode(F.array(F.lit("read"), "stage")).alias("stage"))
    return rows.groupBy("job", "hour", "stage").agg(F.count(F.lit(1)).alias("records"))


def start_stage_history(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    available_now: bool = True,
    processing_time: str = jobs.DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Keep the counts of all three jobs, from the topics' earliest records on."""
    topics = {job: stream_table(spark, tables_dir, topic, max_files_per_trigger) for job, (topic, _) in STAGES.items()}
    writer = stage_counts(topics).writeStream.format("noop").outputMode("update")
    return [jobs.start_into(writer, out_dir, NAME, available_now, processing_time).start()]


def stage_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """``job, hour, stage, records`` as of the last batch."""
    return current_values(spark, jobs.checkpoint_of(out_dir, NAME), COUNTS)


def stage_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observe the three jobs over their whole topics and return the counts per hour."""
    out_dir = run_folder(spark, NAME)
    jobs.await_all(start_stage_history(spark, tables_dir, out_dir))
    return stage_history(spark, out_dir)


# Reference SQL (DuckDB dialect) for the counts of all hours. Rows with the same ``pos`` are
# copies of one record, so they have the same time.
STAGE_HISTORY_SQL = f"""
WITH reached AS (
  SELECT 'text' AS job, ts, route AS stage
  FROM ({text_plans.CLASSIFIED_MESSAGES_SQL} SELECT pos, route FROM routed)
  JOIN (SELECT DISTINCT pos, ts FROM text_messages) USING (pos)
  UNION ALL
  SELECT 'weather', ts,
         CASE WHEN reject IS NOT NULL THEN 'rejected'
              WHEN celsius > 30.0 AND NOT isnan(celsius) THEN 'hot' ELSE 'not_hot' END
  FROM ({weather_plans.PARSED_LINES_SQL} SELECT pos, reject, celsius FROM lines)
  JOIN (SELECT DISTINCT pos, ts FROM weather_lines) USING (pos)
  UNION ALL
  SELECT 'clicks', ts, CASE WHEN value IS NULL THEN 'no_value' WHEN key IS NULL THEN 'no_user' ELSE 'counted' END
  FROM click_events
), stages AS (
  SELECT job, ts, stage FROM reached UNION ALL SELECT job, ts, 'read' FROM reached
)
SELECT job, date_trunc('hour', CAST(ts AS TIMESTAMP)) AS hour, stage, count(*) AS records
FROM stages GROUP BY ALL
"""
