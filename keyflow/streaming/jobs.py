"""The streaming jobs: text cleaner, weather analyzer, click counter and friends.

Each job reads a topic table as a stream from its earliest record, applies the
same operators as the batch queries, and writes to output folders under
``out_dir``. Progress and aggregate state live in checkpoints under
``out_dir/_checkpoints``: a stopped job started again with the same
``out_dir`` resumes where it left off, losing nothing and counting nothing
twice. Aggregates keep their state in the configured state store (RocksDB in
``build_session``), so state larger than memory spills to local disk and is
backed up in the checkpoint.

``start_*`` functions start the queries and return them. With
``available_now=True`` they process everything present and stop, which is how
the ``*_job`` functions run a job to completion and return its final output.
``max_files_per_trigger`` bounds the size of each micro-batch, so a large
backlog is worked off in steps that each commit their progress and state.
``source`` replaces the topic table with any streaming DataFrame carrying
the same columns, for example ``keyflow.sources.kafka.stream_kafka_topic``.
``sink`` says where a job's ``key, value`` records go, for example
``keyflow.sources.kafka.kafka_sink``; without one they go to folders below ``out_dir``
(``sinks.topic_folders``). ``saved`` starts an aggregate from a saved snapshot, read as a
stream of its own: the snapshot's rows all come with the first micro-batch and count
for as much as they hold, so every value published is a full one.
Current values are read from the state store (``*_output``, ``click_count_store``,
``station_state``), and what each batch changed from its change feed (``*_changes``).
The number of shuffle partitions of an aggregate is fixed by its checkpoint:
choose ``spark.sql.shuffle.partitions`` before the first run.
"""

from __future__ import annotations

import os
import zlib
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.formatting import count_text, json_record, report_line
from keyflow.functions.text import ROUTE_CLEAN, ROUTE_DEAD_LETTER
from keyflow.operators import payloads as payload_ops
from keyflow.operators import activity, readings
from keyflow.operators import text as text_ops
from keyflow.operators.clicks import ingest_submissions
from keyflow.operators.state import (
    add_click_counts,
    add_station_readings,
    new_click_contributions,
    new_station_contributions,
    repair_station_state,
    resumable_station_state,
    save_state,
    saved_click_contributions,
    saved_counts,
    saved_station_contributions,
    shown_click_counts,
    summed_station_state,
)
from keyflow.plans import clicks as click_plans
from keyflow.plans import text as text_plans
from keyflow.plans import weather as weather_plans
from keyflow.session import run_folder
from keyflow.sources.topics import (
    CLICK_SUBMISSIONS,
    CLICK_TOPIC,
    COUNT_CHECKPOINT,
    STATION_CHECKPOINT,
    PAYLOAD_TOPIC,
    SCHEMAS,
    TEXT_TOPIC,
    WEATHER_TOPIC,
    read_table,
    stream_snapshot,
    stream_table,
    table_path,
)
from keyflow.streaming.once import bitmap_state, each_record_once
from keyflow.streaming.sinks import Sink, read_output, topic_folders
from keyflow.streaming.stored import StateLayout, changed_values, current_values

# Default trigger intervals: counts are published every second, the text and
# weather outputs every thirty seconds.
CLICK_TRIGGER = "1 second"
DEFAULT_TRIGGER = "30 seconds"

MESSAGE_OUTPUT = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("route", T.StringType()),
    ]
)
# How the state store keeps the jobs' aggregates.
CLICK_COUNTS = StateLayout("scope string, key string", "count bigint")
STATION_READINGS = StateLayout(
    "station string",
    "temp_sum double, temp_count bigint, humidity_sum double, humidity_count bigint,"
    " saved_temp_average double, saved_humidity_average double, has_new boolean",
)
PAYLOAD_READINGS = StateLayout("station string", "reading_count bigint, temp_sum double, humidity_sum double")
SESSION_SLICES = StateLayout(
    "key string, slice timestamp", "first timestamp, last timestamp, clicks bigint"
)
HOURLY_READINGS = StateLayout(
    "station string, hour timestamp", "hot_count bigint, temp_sum double, humidity_sum double"
)


def checkpoint_of(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, "_checkpoints", name)


def start_into(writer, out_dir: str, name: str, available_now: bool, processing_time: str):
    # Active queries need distinct names: two runs of a job into different
    # folders may share a session. The checkpoint keeps the plain name.
    unique = f"{name}-{zlib.crc32(os.path.abspath(out_dir).encode()):08x}"
    writer = writer.queryName(unique).option("checkpointLocation", checkpoint_of(out_dir, name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def _topic(spark, tables_dir, name, max_files_per_trigger, source):
    """The job's input: ``source`` when given (any streaming DataFrame with the
    topic's columns, such as a Kafka topic), else the topic table's files."""
    if source is not None:
        return source
    return stream_table(spark, tables_dir, name, max_files_per_trigger)


def _publish(records: DataFrame, output: str, mode: str, out_dir: str, sink: Sink | None):
    """The writer of a job's ``key, value`` records to ``sink``, or to a folder of its own."""
    return (sink or topic_folders(out_dir))(records, output, mode).outputMode(mode)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()


# Text cleaner -----------------------------------------------------------------


def start_text_cleaner(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    available_now: bool = True,
    processing_time: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
    sink: Sink | None = None,
) -> list[StreamingQuery]:
    """Normalize, validate and route messages to ``messages/``, one folder per route.

    One pass writes both routes, and the file sink's commit log keeps a
    replayed micro-batch from landing twice. A ``sink`` gets the outputs
    ``clean`` and ``dead-letter``, each published by a query of its own.
    """
    messages = _topic(spark, tables_dir, TEXT_TOPIC, max_files_per_trigger, source)
    messages = messages.select("pos", "key", "value")
    routed = text_ops.routed_output(text_ops.classify(messages))
    if sink is not None:
        outputs = {"clean": ROUTE_CLEAN, "dead-letter": ROUTE_DEAD_LETTER}
        return [
            start_into(
                _publish(routed.where(F.col("route") == route).select("key", "value"), output, "append", out_dir, sink),
                out_dir,
                f"text-cleaner-{output}",
                available_now,
                processing_time,
            ).start()
            for output, route in outputs.items()
        ]
    writer = (
        routed.select("pos", "key", "value", "route")
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("route")
        .option("path", os.path.join(out_dir, "messages"))
    )
    return [start_into(writer, out_dir, "text-cleaner", available_now, processing_time).start()]


def text_cleaner_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """``pos, key, route, value``: both outputs of the text cleaner."""
    return read_output(spark, os.path.join(out_dir, "messages"), MESSAGE_OUTPUT).select(
        "pos", "key", "route", "value"
    )


def text_cleaner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the text cleaner over the whole topic and return both outputs."""
    out_dir = run_folder(spark, "text-cleaner")
    await_all(start_text_cleaner(spark, tables_dir, out_dir))
    return text_cleaner_output(spark, out_dir)


# Weather analyzer ---------------------------------------------------------------


def station_reports(added: DataFrame) -> DataFrame:
    """Each station's state with its report line, from ``add_station_readings``."""
    report = report_line(F.col("station"), F.col("temp_average"), F.col("humidity_average"))
    return summed_station_state(added).select(
        "station",
        F.col("temp_count").alias("hot_count"),
        "temp_sum",
        "temp_average",
        "humidity_sum",
        "humidity_average",
        report.alias("report"),
    )


def start_weather_analyzer(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    available_now: bool = True,
    processing_time: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    dedupe: bool = False,
    source: DataFrame | None = None,
    sink: Sink | None = None,
    saved: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Publish each station's report line to ``station_averages``, rejects to ``rejected/``.

    Stage counts of every micro-batch are reported as observed metrics named
    ``weather_stages`` in the query progress, without touching the data. With
    ``dedupe``, redelivered copies (same partition and ``pos``) are dropped
    before parsing (``once``). ``saved`` is a stream of saved station state to go on from. Rejects stay in their folder, whatever the sink.
    """
    lines = _topic(spark, tables_dir, WEATHER_TOPIC, max_files_per_trigger, source)
    columns = ["pos", "key", "value"]
    lines = each_record_once(lines, columns) if dedupe else lines.select(*columns)
    classified = readings.parse_lines(lines)
    reject = F.col("reject")
    hot = reject.isNull() & readings.is_hot("celsius")
    observed = classified.observe(
        "weather_stages",
        F.count(F.lit(1)).alias("read"),
        F.count_if(reject.isNotNull()).alias("rejected"),
        F.count_if(reject.isNull()).alias("parsed"),
        F.count_if(hot).alias("hot"),
    )
    converted = observed.where(hot).select(
        "pos", "station", readings.to_fahrenheit("celsius").alias("temperature_f"), "humidity"
    )
    contributions = new_station_contributions(converted)
    if saved is not None:
        contributions = saved_station_contributions(saved).unionByName(contributions)
    reports = station_reports(add_station_readings(contributions))
    records = reports.select(F.col("station").alias("key"), F.col("report").alias("value"))
    means = _publish(records, "station_averages", "update", out_dir, sink)
    rejects = (
        classified.where(reject.isNotNull())
        .select("pos", "value", "reject")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", os.path.join(out_dir, "rejected"))
    )
    with bitmap_state(spark) if dedupe else nullcontext():
        return [
            start_into(means, out_dir, "station-averages", available_now, processing_time).start(),
            start_into(rejects, out_dir, "weather-rejects", available_now, processing_time).start(),
        ]


def weather_analyzer_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-station sums, means and report line."""
    checkpoint = checkpoint_of(out_dir, "station-averages")
    return station_reports(current_values(spark, checkpoint, STATION_READINGS))


def station_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-station state in the state schema, ready to be saved."""
    checkpoint = checkpoint_of(out_dir, "station-averages")
    return summed_station_state(current_values(spark, checkpoint, STATION_READINGS))


def weather_analyzer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the weather analyzer over the whole topic and return the final state."""
    out_dir = run_folder(spark, "weather-analyzer")
    await_all(start_weather_analyzer(spark, tables_dir, out_dir))
    return weather_analyzer_output(spark, out_dir)


def weather_analyzer_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the weather analyzer counting each topic record once; return the final state."""
    out_dir = run_folder(spark, "weather-analyzer-dedupe")
    await_all(start_weather_analyzer(spark, tables_dir, out_dir, dedupe=True))
    return weather_analyzer_output(spark, out_dir)


# Click counter ------------------------------------------------------------------


def start_click_counter(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    available_now: bool = True,
    processing_time: str = CLICK_TRIGGER,
    dedupe: bool = False,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
    sink: Sink | None = None,
    saved: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Publish per-user and global counts as decimal text to the one output ``click_counts``.

    One aggregate keyed by (scope, key) keeps both counts. With ``dedupe``,
    redelivered copies (same partition and ``pos``) are dropped first, however late they
    come, for about a bit of state per record (``once``). ``saved`` is a stream of saved counts (``key, store, count``)
    to go on from: a user saved at 40 is published as 41 after the next click.
    """
    events = _topic(spark, tables_dir, CLICK_TOPIC, max_files_per_trigger, source)
    contributions = new_click_contributions(
        each_record_once(events, ["key", "value"]) if dedupe else events
    )
    if saved is not None:
        contributions = saved_click_contributions(saved).unionByName(contributions)
    counts = shown_click_counts(add_click_counts(contributions))
    records = counts.select("key", count_text(F.col("count")).alias("value"))
    writer = _publish(records, "click_counts", "update", out_dir, sink)
    with bitmap_state(spark) if dedupe else nullcontext():
        return [start_into(writer, out_dir, "click-counts", available_now, processing_time).start()]


def click_counter_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """``scope, key, count, count_text``: the current counts."""
    counts = current_values(spark, checkpoint_of(out_dir, "click-counts"), CLICK_COUNTS)
    return shown_click_counts(counts).withColumn("count_text", count_text(F.col("count")))


def click_count_changes(spark: SparkSession, out_dir: str, since: int = 0) -> DataFrame:
    """``batch_id, scope, key, count``: the counts that each batch from ``since`` on has set."""
    checkpoint = checkpoint_of(out_dir, "click-counts")
    return shown_click_counts(changed_values(spark, checkpoint, CLICK_COUNTS, since))


def click_count_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts as a ``key, store, count`` snapshot, for state queries or a resume."""
    return saved_counts(click_counter_output(spark, out_dir))


def click_counter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the click counter over the whole topic and return the final counts."""
    out_dir = run_folder(spark, "click-counter")
    await_all(start_click_counter(spark, tables_dir, out_dir))
    return click_counter_output(spark, out_dir)


def click_counter_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the click counter counting each topic record once, and return its counts.

    Redelivered copies (same partition and ``pos``) are dropped by streaming deduplication
    before counting, so the counts equal those of distinct records even when
    copies arrive in later micro-batches or after a restart.
    """
    out_dir = run_folder(spark, "click-counter-dedupe")
    await_all(start_click_counter(spark, tables_dir, out_dir, dedupe=True))
    return click_counter_output(spark, out_dir)


# Resuming from a saved snapshot -------------------------------------------------


def click_state_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Go on from the saved counts over the whole click topic; return the full counts."""
    out_dir = run_folder(spark, "click-counter-resumed")
    saved = stream_snapshot(spark, tables_dir, COUNT_CHECKPOINT)
    await_all(start_click_counter(spark, tables_dir, out_dir, saved=saved))
    return click_counter_output(spark, out_dir).select("scope", "key", "count")


def repaired_snapshot(spark: SparkSession, saved: DataFrame, tables_dir: str) -> DataFrame:
    """Saved station state without torn rows, as a stream to resume from.

    The repaired state is saved below ``tables_dir``, where nothing may be saved yet.
    A station whose counts cannot be decided raises ``InconsistentStateError``.
    """
    save_state(resumable_station_state(repair_station_state(saved)), table_path(tables_dir, STATION_CHECKPOINT))
    return stream_snapshot(spark, tables_dir, STATION_CHECKPOINT)


def weather_state_resume_job(spark: SparkSession, tables_dir: str, repair: bool = False) -> DataFrame:
    """Go on from the saved station state over the whole weather topic; return the full state.

    With ``repair``, torn rows of the saved state are mended first.
    """
    out_dir = run_folder(spark, "weather-analyzer-resumed")
    if repair:
        saved = read_table(spark, tables_dir, STATION_CHECKPOINT)
        saved = repaired_snapshot(spark, saved, os.path.join(out_dir, "repaired"))
    else:
        saved = stream_snapshot(spark, tables_dir, STATION_CHECKPOINT)
    await_all(start_weather_analyzer(spark, tables_dir, out_dir, saved=saved))
    return station_state(spark, out_dir)


# Click ingestion and topic landing ----------------------------------------------


def start_click_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    available_now: bool = True,
    processing_time: str = CLICK_TRIGGER,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
    sink: Sink | None = None,
) -> list[StreamingQuery]:
    """Turn submitted user ids into click events appended to ``clicks/``, or sent to ``sink``."""
    submissions = _topic(spark, tables_dir, CLICK_SUBMISSIONS, max_files_per_trigger, source)
    clicks = ingest_submissions(submissions)
    if sink is not None:
        writer = sink(clicks.select("key", "value"), "clicks", "append")
    else:
        writer = (
            clicks.writeStream.format("parquet")
            .outputMode("append")
            .option("path", os.path.join(out_dir, "clicks"))
        )
    return [start_into(writer, out_dir, "click-ingest", available_now, processing_time).start()]


def click_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every submission and return the written click events."""
    out_dir = run_folder(spark, "click-ingest")
    await_all(start_click_ingest(spark, tables_dir, out_dir))
    return spark.read.parquet(os.path.join(out_dir, "clicks")).select("request_id", "key", "value")


INGESTED_CLICKS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def ingested_click_stream(spark: SparkSession, ingest_dir: str) -> DataFrame:
    """The click events written by the ingestion job, as a stream with the
    counter's columns; the request id orders them."""
    clicks = spark.readStream.schema(INGESTED_CLICKS).parquet(os.path.join(ingest_dir, "clicks"))
    return clicks.select(F.col("request_id").alias("pos"), "key", "value")


def submission_counter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every submission as a click, count the clicks, and return the counts.

    The two jobs are chained through the ingestion job's output folder, which
    the counter reads as a stream, the way submissions reach the counter
    through the clicks topic.
    """
    out_dir = run_folder(spark, "submission-counter")
    ingest_dir = os.path.join(out_dir, "ingest")
    count_dir = os.path.join(out_dir, "count")
    await_all(start_click_ingest(spark, tables_dir, ingest_dir))
    source = ingested_click_stream(spark, ingest_dir)
    await_all(start_click_counter(spark, tables_dir, count_dir, source=source))
    return click_counter_output(spark, count_dir)


def start_topic_landing(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    topic: str = CLICK_TOPIC,
    available_now: bool = True,
    processing_time: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Append every record of ``topic``, unchanged, to the table ``landed/``.

    The file sink's commit log makes the append exactly-once: a replayed
    micro-batch never lands twice, and delivered copies are kept as they are.
    """
    records = _topic(spark, tables_dir, topic, max_files_per_trigger, source)
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("path", os.path.join(out_dir, "landed"))
    )
    return [start_into(writer, out_dir, f"landing-{topic}", available_now, processing_time).start()]


def landed_table(spark: SparkSession, out_dir: str, topic: str = CLICK_TOPIC) -> DataFrame:
    return spark.read.schema(SCHEMAS[topic]).parquet(os.path.join(out_dir, "landed"))


def topic_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the click topic as a table and return the landed rows."""
    out_dir = run_folder(spark, "topic-landing")
    await_all(start_topic_landing(spark, tables_dir, out_dir))
    return landed_table(spark, out_dir)


# JSON payload means -------------------------------------------------------------


def start_payload_means(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    available_now: bool = True,
    processing_time: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
    sink: Sink | None = None,
) -> list[StreamingQuery]:
    """Publish each station's means to ``station_means``, as JSON; quarantine bad payloads.

    Undecodable payloads go to ``quarantine/`` with their ``pos`` and a reason;
    the job never stops for them.
    """
    payloads = _topic(spark, tables_dir, PAYLOAD_TOPIC, max_files_per_trigger, source)
    decoded = payload_ops.decode_with_errors(payloads)
    means = payload_ops.means_of_sums(payload_ops.add_payload_readings(decoded))
    record = json_record(*[F.col(name) for name in means.columns])
    records = means.select(F.col("station").alias("key"), record.alias("value"))
    means = _publish(records, "station_means", "update", out_dir, sink)
    quarantine = (
        payload_ops.quarantine(decoded)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", os.path.join(out_dir, "quarantine"))
    )
    return [
        start_into(means, out_dir, "payload-means", available_now, processing_time).start(),
        start_into(quarantine, out_dir, "payload-quarantine", available_now, processing_time).start(),
    ]


def payload_means_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current means per station."""
    checkpoint = checkpoint_of(out_dir, "payload-means")
    return payload_ops.means_of_sums(current_values(spark, checkpoint, PAYLOAD_READINGS))


def payload_station_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every payload, fold the means, and return the final per-station means."""
    out_dir = run_folder(spark, "payload-means")
    await_all(start_payload_means(spark, tables_dir, out_dir))
    return payload_means_output(spark, out_dir)


# Sessions and moving means --------------------------------------------------------
#
# Late records count however late they come, so no watermark drops them. The
# streams keep one small aggregate per key and slice of time; sessions and
# overlapping windows are put together from those when read.


def start_click_sessions(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    available_now: bool = True,
    processing_time: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Keep each user's clicks per half-hour slice in the state store."""
    events = _topic(spark, tables_dir, CLICK_TOPIC, max_files_per_trigger, source)
    writer = activity.session_slices(events).writeStream.format("noop").outputMode("update")
    return [start_into(writer, out_dir, "click-sessions", available_now, processing_time).start()]


def click_sessions_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """``key, session_start, session_end, clicks``: the sessions as of the last batch."""
    return activity.sessions(current_values(spark, checkpoint_of(out_dir, "click-sessions"), SESSION_SLICES))


def click_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the session counter over the whole click topic and return all sessions."""
    out_dir = run_folder(spark, "click-sessions")
    await_all(start_click_sessions(spark, tables_dir, out_dir))
    return click_sessions_output(spark, out_dir)


def start_moving_means(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    available_now: bool = True,
    processing_time: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
    source: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Keep each station's hot readings per hour in the state store."""
    lines = _topic(spark, tables_dir, WEATHER_TOPIC, max_files_per_trigger, source)
    writer = readings.hourly_readings(lines).writeStream.format("noop").outputMode("update")
    return [start_into(writer, out_dir, "moving-means", available_now, processing_time).start()]


def moving_means_output(spark: SparkSession, out_dir: str, hours: int = 24) -> DataFrame:
    """Each station's means over the last ``hours`` hours, for every full hour."""
    hourly = current_values(spark, checkpoint_of(out_dir, "moving-means"), HOURLY_READINGS)
    return readings.moving_means(hourly, hours)


def station_moving_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the moving means over the whole weather topic and return every window."""
    out_dir = run_folder(spark, "moving-means")
    await_all(start_moving_means(spark, tables_dir, out_dir))
    return moving_means_output(spark, out_dir)


# Reference SQL (DuckDB dialect) for the final output of each job, over the
# topic tables registered as views; used to test the jobs end to end.
TEXT_CLEANER_OUTPUT_SQL = text_plans.CLASSIFIED_MESSAGES_SQL + """
SELECT pos, key, route,
       CASE WHEN route = 'clean' THEN normalized ELSE 'Message rejeté' END AS value
FROM routed
"""
WEATHER_ANALYZER_STATE_SQL = weather_plans.PARSED_LINES_SQL + f"""
SELECT station, temp_count AS hot_count, temp_sum, temp_average, humidity_sum, humidity_average,
       {weather_plans.report_sql('station', 'temp_average', 'humidity_average')} AS report
FROM means
"""
DISTINCT_RECORD_WEATHER_STATE_SQL = weather_plans.PARSED_LINES_SQL.replace(
    "FROM weather_lines", "FROM (SELECT DISTINCT ON (pos) * FROM weather_lines)"
) + f"""
SELECT station, temp_count AS hot_count, temp_sum, temp_average, humidity_sum, humidity_average,
       {weather_plans.report_sql('station', 'temp_average', 'humidity_average')} AS report
FROM means
"""
CLICK_COUNTER_STATE_SQL = (
    "SELECT scope, key, count, CAST(count AS VARCHAR) AS count_text FROM ("
    + click_plans.CLICK_COUNTS_SQL
    + ")"
)
DISTINCT_RECORD_CLICK_COUNTER_STATE_SQL = (
    "SELECT scope, key, count, CAST(count AS VARCHAR) AS count_text FROM ("
    + click_plans.DISTINCT_RECORD_CLICK_COUNTS_SQL
    + ")"
)
INGESTED_CLICKS_SQL = """
SELECT request_id,
       coalesce(regexp_replace(user_param, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), 'anonymous')
         AS key,
       'click' AS value
FROM click_submissions
"""
SUBMISSION_COUNTER_STATE_SQL = """
WITH clicks AS (
  SELECT coalesce(regexp_replace(user_param, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), 'anonymous')
           AS key
  FROM click_submissions
)
SELECT 'user' AS scope, key, count(*) AS count, CAST(count(*) AS VARCHAR) AS count_text
FROM clicks GROUP BY key
UNION ALL
SELECT 'global', 'totalClicks', count(*), CAST(count(*) AS VARCHAR) FROM clicks HAVING count(*) > 0
"""
LANDED_CLICK_EVENTS_SQL = (
    "SELECT pos, partition_id, CAST(ts AS TIMESTAMP) AS ts, key, value FROM click_events"
)
