"""Click counter operators: ingestion, per-user and global counts, reports.

A click event is a topic record keyed by user. It counts for its user when
both key and value are non-null, whatever the value says; keys are exact,
case-sensitive strings. It counts globally when its value is non-null, null
keys included, so the global count can exceed the sum of per-user counts.

The global count is the one key every record hits. Spark aggregates it
map-side (one partial count per task), so that hot key never concentrates
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.formatting import count_text
from keyflow.functions.text import strip_controls
from keyflow.operators.delivery import drop_redelivered
from keyflow.operators.running import DEFAULT_BUCKET_WIDTH, running_totals

# The key under which the global count is published, and the value of a click.
TOTAL_KEY = "totalClicks"
CLICK_VALUE = "click"
# Key given to a submission without a user id.
ANONYMOUS = "anonymous"

SCOPE_USER = "user"
SCOPE_GLOBAL = "global"


def counts_for_user(key: Column | None = None, value: Column | None = None) -> Column:
    key = F.col("key") if key is None else key
    value = F.col("value") if value is None else value
    return key.isNotNull() & value.isNotNull()


def counts_globally(value: Column | None = None) -> Column:
    value = F.col("value") if value is None else value
    return value.isNotNull()


def ingest_submissions(submissions: DataFrame) -> DataFrame:
    """Raw user ids to click events: ``request_id, key, value``.

    The key is the id stripped of characters at or below U+0020, or
    ``anonymous`` when the id is null; an id of only such characters becomes
    ''. Every submission gives one event.
    """
    key = F.coalesce(strip_controls(F.col("user_param")), F.lit(ANONYMOUS))
    return submissions.select("request_id", key.alias("key"), F.lit(CLICK_VALUE).alias("value"))


def clicks_per_user(events: DataFrame) -> DataFrame:
    """``key, clicks``: counted rows per user."""
    return (
        events.where(counts_for_user())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def clicks_total(events: DataFrame) -> DataFrame:
    """``key, clicks``: one ``totalClicks`` row with the global count, if positive."""
    total = events.where(counts_globally()).agg(F.count(F.lit(1)).alias("clicks"))
    return total.where(F.col("clicks") > 0).select(F.lit(TOTAL_KEY).alias("key"), "clicks")


def click_counts(events: DataFrame) -> DataFrame:
    """``scope, key, count``: per-user counts beside the global count.

    One aggregate serves both: ``rollup("key")`` over rows with a value counts
    each key and, in its grand-total group, every row (null keys included).
    ``grouping("key")`` tells that total apart from the group of null keys,
    which is then dropped. A user named ``totalClicks`` keeps its own
    ``user`` row, told apart from the total by ``scope``.
    """
    per_key = (
        events.where(counts_globally())
        .rollup("key")
        .agg(F.count(F.lit(1)).alias("count"), F.grouping("key").alias("_total"))
    )
    is_total = F.col("_total") == 1
    kept = per_key.where((is_total & (F.col("count") > 0)) | (~is_total & F.col("key").isNotNull()))
    return kept.select(
        F.when(is_total, F.lit(SCOPE_GLOBAL)).otherwise(F.lit(SCOPE_USER)).alias("scope"),
        F.when(is_total, F.lit(TOTAL_KEY)).otherwise(F.col("key")).alias("key"),
        "count",
    )


def click_counts_text(counts: DataFrame) -> DataFrame:
    """``scope, key, value``: counts as decimal text, as the output topic carries them."""
    return counts.select("scope", "key", count_text(F.col("count")).alias("value"))


def click_changelog(events: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``pos, key, count``: a user's running count after each of their clicks."""
    counted = events.where(counts_for_user()).select("pos", "key")
    running = running_totals(counted, ["key"], "pos", count_name="count", bucket_width=bucket_width)
    return running.select("pos", "key", "count")


def click_changelog_from(
    saved_users: DataFrame, events: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """``pos, key, count``: running per-user counts continuing from saved counts.

    ``saved_users`` holds ``key, count`` per user; users without a saved count
    start from zero.
    """
    counted = events.where(counts_for_user()).select("pos", "key")
    running = running_totals(
        counted,
        ["key"],
        "pos",
        count_name="count",
        bucket_width=bucket_width,
        initial=saved_users.select("key", "count"),
    )
    return running.select("pos", "key", "count")


def global_click_changelog(
    events: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """``pos, key, total``: the running global count after each counted event."""
    counted = events.where(counts_globally()).select("pos")
    running = running_totals(counted, [], "pos", count_name="total", bucket_width=bucket_width)
    return running.select("pos", F.lit(TOTAL_KEY).alias("key"), "total")


def global_click_changelog_from(
    saved_total: DataFrame, events: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """``pos, key, total``: the running global count continuing from a saved total.

    ``saved_total`` holds at most one row with the saved global count in
    ``total``; without one the count starts from zero.
    """
    counted = events.where(counts_globally()).select("pos")
    running = running_totals(
        counted, [], "pos", count_name="total", bucket_width=bucket_width, initial=saved_total
    )
    return running.select("pos", F.lit(TOTAL_KEY).alias("key"), "total")


def reconciliation(events: DataFrame) -> DataFrame:
    """One row reconciling the global count with per-user counts.

    ``global_clicks = user_clicks + null_key_clicks`` and
    ``rows = global_clicks + null_value_rows`` hold by construction. One scan:
    counts are taken per key (combined map-side, so a hot key costs one row
    per task), then rolled up, which also yields the number of users.
    """
    value = F.col("value")
    per_key = events.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("null_value_rows"),
        F.count_if(value.isNotNull()).alias("clicks"),
    )
    key = F.col("key")
    clicks = F.col("clicks")
    return per_key.agg(
        F.sum("rows").alias("rows"),
        F.sum("null_value_rows").alias("null_value_rows"),
        F.sum(F.when(key.isNull(), clicks).otherwise(0)).alias("null_key_clicks"),
        F.sum(F.when(key.isNotNull(), clicks).otherwise(0)).alias("user_clicks"),
        F.sum("clicks").alias("global_clicks"),
        F.count_if(key.isNotNull() & (clicks > 0)).alias("users"),
        F.sum(F.when(key == F.lit(TOTAL_KEY), clicks).otherwise(0)).alias("reserved_key_clicks"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in RECONCILIATION_COLUMNS])


RECONCILIATION_COLUMNS = (
    "rows",
    "null_value_rows",
    "null_key_clicks",
    "user_clicks",
    "global_clicks",
    "users",
    "reserved_key_clicks",
)


def top_clickers(events: DataFrame, k: int = 10) -> DataFrame:
    """``rank, key, clicks``: the ``k`` users with most clicks, ties by key.

    ``orderBy(...).limit(k)`` runs as a per-task top-k merged on one task, so
    only ``k`` rows per task move; the rank window then sees ``k`` rows.
    """
    per_user = clicks_per_user(events).where(F.col("key") != F.lit(TOTAL_KEY))
    top = per_user.orderBy(F.col("clicks").desc(), F.col("key").asc()).limit(k)
    order = Window.orderBy(F.col("clicks").desc(), F.col("key").asc())
    return top.select(F.row_number().over(order).alias("rank"), "key", "clicks")


def active_users_approx(events: DataFrame, log2_buckets: int = 12) -> DataFrame:
    """``active_users``: approximate distinct counted users, ``totalClicks`` excluded.

    HyperLogLog sketches are built per task and merged, so memory is fixed by
    ``log2_buckets`` whatever the number of users; 12 gives an error of about
    1.6%. Empty input gives 0.
    """
    users = events.where(counts_for_user() & (F.col("key") != F.lit(TOTAL_KEY)))
    return users.agg(F.hll_sketch_estimate(F.hll_sketch_agg("key", log2_buckets)).alias("active_users"))


def heavy_hitters(
    events: DataFrame,
    share: float = 0.01,
    sketch_support: float = 0.002,
) -> DataFrame:
    """``key, est_clicks``: users whose clicks are at least ``share`` of all counted clicks.

    A frequent-items summary with ``1 / sketch_support`` counters per task
    (merged across tasks) proposes at most that many candidates, and keeps
    every user above ``sketch_support``. Exact counts are then taken for the
    candidates only, through a broadcast join whose size is bounded by the
    counter budget, so memory stays bounded while the reported counts are
    exact. The two passes over the topic are the sketch and the exact count.
    """
    counted = events.where(counts_for_user()).select("key")
    candidates = counted.stat.freqItems(["key"], sketch_support).select(
        F.explode("key_freqItems").alias("key"), F.lit(True).alias("_candidate")
    )
    # One pass counts each candidate exactly and everyone else as one group,
    # which also gives the total; the broadcast side holds at most
    # 1 / sketch_support keys.
    grouped = (
        counted.join(F.broadcast(candidates), "key", "left")
        .groupBy(F.when(F.col("_candidate"), F.col("key")).alias("key"))
        .agg(F.count(F.lit(1)).alias("est_clicks"))
    )
    total = F.sum("est_clicks").over(Window.partitionBy())
    return (
        grouped.withColumn("_total", total)
        .where(F.col("key").isNotNull() & (F.col("est_clicks") >= F.lit(share) * F.col("_total")))
        .select("key", "est_clicks")
    )


def submission_click_counts(submissions: DataFrame) -> DataFrame:
    """``key, clicks``: clicks per user key as ingesting the submissions gives them."""
    return (
        ingest_submissions(submissions)
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def exactly_once_counts(events: DataFrame) -> DataFrame:
    """``scope, key, count`` counting each record once, however often redelivered.

    Copies share partition and position and are identical; they are dropped
    with one shuffle by both (which spreads evenly) before counting.
    """
    return click_counts(drop_redelivered(events.select("partition_id", "pos", "key", "value")))
