"""Click activity over time: counts per hour and sessions.

Both first reduce the clicks to one row per user and slice of time, with
map-side combining, so a user with a large share of all clicks leaves few rows
for the steps that need a user's history together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.times import HOUR_SECONDS, slice_start
from keyflow.operators.clicks import TOTAL_KEY, counts_for_user, counts_globally
from keyflow.operators.state import user_store

# The longest pause between two clicks of one session.
SESSION_PAUSE_SECONDS = 30 * 60


def hourly_activity(events: DataFrame, saved: DataFrame) -> DataFrame:
    """``hour, clicks, active_users, new_users`` for every hour with clicks.

    Clicks without a user count as clicks only, and so do those under the
    reserved global key. A user is new in the hour of the first click, unless
    ``saved`` (``key, store, count``) already has a count for that user.
    """
    hour = slice_start(F.col("ts"), HOUR_SECONDS).alias("hour")
    per_user = events.where(counts_globally()).groupBy("key", hour).agg(F.count(F.lit(1)).alias("n"))
    first = F.min("hour").over(Window.partitionBy("key"))
    known = user_store(saved).select("key", F.lit(True).alias("known")).distinct()
    marked = per_user.withColumn("first", first).join(known, "key", "left")
    is_user = F.col("key").isNotNull() & (F.col("key") != F.lit(TOTAL_KEY))
    is_new = is_user & (F.col("hour") == F.col("first")) & F.col("known").isNull()
    return marked.groupBy("hour").agg(
        F.sum("n").alias("clicks"),
        F.count_if(is_user).alias("active_users"),
        F.count_if(is_new).alias("new_users"),
    )


def session_slices(events: DataFrame, pause_seconds: int = SESSION_PAUSE_SECONDS) -> DataFrame:
    """``key, slice, first, last, clicks`` per user and slice of ``pause_seconds``.

    Clicks within one slice are less than a pause apart, so they always belong
    to the same session. The aggregate also runs on a stream.
    """
    slices = slice_start(F.col("ts"), pause_seconds).alias("slice")
    return events.where(counts_for_user()).groupBy("key", slices).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("clicks")
    )


def sessions(slices: DataFrame, pause_seconds: int = SESSION_PAUSE_SECONDS) -> DataFrame:
    """``key, session_start, session_end, clicks`` from ``session_slices``.

    A click at most ``pause_seconds`` after the one before belongs to its session.
    """
    in_order = Window.partitionBy("key").orderBy("slice")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.when(pause <= pause_seconds * 1_000_000, 0).otherwise(1)
    numbered = slices.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
    return (
        numbered.groupBy("key", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("clicks").alias("clicks"),
        )
        .drop("session")
    )
