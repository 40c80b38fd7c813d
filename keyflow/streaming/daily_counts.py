"""Click counts kept day by day: a chain of saved states and a ledger of their days.

Every run counts the clicks of one UTC date on top of the state that the run before
saved, and saves the whole state in a folder of its own. Only then is the date entered
in the ledger with that folder. So a run that stopped halfway leaves nothing that
counts, and a date that the ledger has is never counted again.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.times import HOUR_SECONDS
from keyflow.operators.clicks import SCOPE_USER
from keyflow.operators.state import GLOBAL_STORE, USER_STORE, new_click_contributions
from keyflow.session import run_folder
from keyflow.sources.topics import CLICK_TOPIC, COUNT_CHECKPOINT, read_table
from keyflow.streaming.sinks import read_output

DAY_MICROS = 24 * HOUR_SECONDS * 1_000_000
EPOCH = datetime.date(1970, 1, 1)

LEDGER = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("state", T.StringType()),
    ]
)
STATE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("new_clicks", T.LongType()),
    ]
)


def add_clicks(saved: DataFrame, events: DataFrame) -> DataFrame:
    """``key, store, count, new_clicks``: every saved count with the clicks in ``events`` added.

    Counts without new clicks stay as they are, also those of 0.
    """
    store = F.when(F.col("scope") == F.lit(SCOPE_USER), F.lit(USER_STORE)).otherwise(F.lit(GLOBAL_STORE))
    new = new_click_contributions(events).select("key", store.alias("store"), F.col("n").alias("count"), "n")
    before = saved.select("key", "store", "count", F.lit(0).cast("bigint").alias("n"))
    added = before.unionByName(new).groupBy("key", "store")
    return added.agg(F.sum("count").alias("count"), F.sum("n").alias("new_clicks"))


def ledger(spark: SparkSession, folder: str) -> list[Row]:
    """``run, day, state`` of every finished run, one row per date, in their order."""
    return read_output(spark, os.path.join(folder, "ledger"), LEDGER).orderBy("run").collect()


def saved_state(spark: SparkSession, runs: list[Row], first: DataFrame) -> DataFrame:
    """``key, store, count`` as the last of ``runs`` saved it; ``first`` before any run."""
    return spark.read.schema(STATE).parquet(runs[-1].state).drop("new_clicks") if runs else first


def count_day(events: DataFrame, day: datetime.date, folder: str, first: DataFrame) -> bool:
    """Count the clicks of one UTC date, whatever their ``pos``; false if that was done before.

    ``first`` is the state before the first run.
    """
    spark = events.sparkSession
    runs = ledger(spark, folder)
    if any(r.day == day for r in runs):
        return False
    start = (day - EPOCH).days * DAY_MICROS
    begins, ends = (F.timestamp_micros(F.lit(micros)) for micros in (start, start + DAY_MICROS))
    clicks = events.where((F.col("ts") >= begins) & (F.col("ts") < ends))
    path = os.path.join(folder, "states", uuid.uuid4().hex)
    state = add_clicks(saved_state(spark, runs, first), clicks)
    # Reports read the changed counts only.
    state.withColumn("changed", F.col("new_clicks") > 0).write.partitionBy("changed").parquet(path)
    entry = spark.createDataFrame([(len(runs), day, path)], LEDGER)
    entry.coalesce(1).write.mode("append").parquet(os.path.join(folder, "ledger"))
    return True


def event_days(events: DataFrame) -> list[datetime.date]:
    """All UTC dates of ``ts``, in order."""
    days = events.select(F.floor(F.unix_micros("ts") / DAY_MICROS).alias("day")).distinct().collect()
    return [EPOCH + datetime.timedelta(days=r.day) for r in sorted(days)]


def daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """``day, store, key, new_clicks, count`` for every count that a day changed."""
    found = spark.createDataFrame([], "day date, store string, key string, new_clicks bigint, count bigint")
    for run in ledger(spark, folder):
        changed = read_output(spark, os.path.join(run.state, "changed=true"), STATE)
        found = found.unionByName(changed.withColumn("day", F.lit(run.day)))
    return found


def click_state_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the click topic day by day from the saved counts, and report what each day changed."""
    folder = run_folder(spark, "daily-click-counts")
    events, first = (read_table(spark, tables_dir, name) for name in (CLICK_TOPIC, COUNT_CHECKPOINT))
    for day in event_days(events):
        count_day(events, day, folder, first)
    return daily_changes(spark, folder)


# Reference SQL (DuckDB dialect) for the changes of all days.
DAILY_CHANGES_SQL = """
WITH clicks AS (
  SELECT CAST(CAST(ts AS TIMESTAMP) AS DATE) AS day, key
  FROM click_events WHERE value IS NOT NULL
), added AS (
  SELECT day, 'user-clicks-store' AS store, key, count(*) AS new_clicks
  FROM clicks WHERE key IS NOT NULL GROUP BY day, key
  UNION ALL
  SELECT day, 'global-clicks-store', 'totalClicks', count(*) FROM clicks GROUP BY day
)
SELECT day, store, key, new_clicks,
       CAST(coalesce(saved.count, 0)
            + sum(new_clicks) OVER (PARTITION BY store, key ORDER BY day) AS BIGINT) AS count
FROM added LEFT JOIN count_checkpoint AS saved USING (store, key)
"""
