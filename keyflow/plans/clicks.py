"""Click counter queries over the click topic, submissions and saved counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import activity
from keyflow.operators import clicks as ops
from keyflow.operators import state as state_ops
from keyflow.sources.topics import (
    CLICK_SUBMISSIONS,
    CLICK_TOPIC,
    COUNT_CHANGELOG_TOPIC,
    COUNT_CHECKPOINT,
    read_table,
)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CLICK_TOPIC).select("pos", "key", "value")


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COUNT_CHECKPOINT)


def clicks_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted clicks per user."""
    return ops.clicks_per_user(_events(spark, tables_dir))


def clicks_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global click count under the key totalClicks."""
    return ops.clicks_total(_events(spark, tables_dir))


def click_activity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, active users and first-time users per hour."""
    events = read_table(spark, tables_dir, CLICK_TOPIC).select("ts", "key", "value")
    return activity.hourly_activity(events, _saved(spark, tables_dir))


def click_counts_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user and global counts as one keyed table, counts as text."""
    return ops.click_counts_text(ops.click_counts(_events(spark, tables_dir)))


def click_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's running count after each of their clicks."""
    return ops.click_changelog(_events(spark, tables_dir))


def click_changelog_since_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's running count after each click, continuing from the saved counts."""
    saved_users = state_ops.user_store(_saved(spark, tables_dir))
    return ops.click_changelog_from(saved_users, _events(spark, tables_dir))


def global_click_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running global count after each counted event."""
    return ops.global_click_changelog(_events(spark, tables_dir))


def global_click_changelog_since_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running global count after each counted event, continuing from the saved total."""
    saved_total = state_ops.global_count_lookup(_saved(spark, tables_dir)).select(
        F.col("total_clicks").alias("total")
    )
    return ops.global_click_changelog_from(saved_total, _events(spark, tables_dir))


def click_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global count reconciled with per-user counts."""
    return ops.reconciliation(_events(spark, tables_dir))


def top_clickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most clicks."""
    return ops.top_clickers(_events(spark, tables_dir), k=10)


def active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct active users."""
    return ops.active_users_approx(_events(spark, tables_dir))


def heavy_hitters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least one percent of all clicks."""
    return ops.heavy_hitters(_events(spark, tables_dir), share=0.01)


def submission_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click counts per user from ingesting the raw submissions."""
    return ops.submission_click_counts(read_table(spark, tables_dir, CLICK_SUBMISSIONS))


def click_counter_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user and global counts counting each topic record once."""
    return ops.exactly_once_counts(read_table(spark, tables_dir, CLICK_TOPIC))


def click_state_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved click counts with the topic's counts added."""
    return state_ops.resume_click_counts(_saved(spark, tables_dir), _events(spark, tables_dir))


def count_changelog_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current counts rebuilt from the published count changelog."""
    changelog = read_table(spark, tables_dir, COUNT_CHANGELOG_TOPIC).select("pos", "key", "value")
    return state_ops.restore_from_changelog(changelog)


def state_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved per-user count."""
    return state_ops.user_store(_saved(spark, tables_dir))


def global_count_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved global count, or 0."""
    return state_ops.global_count_lookup(_saved(spark, tables_dir))


def visible_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved users the dashboard shows."""
    return state_ops.visible_users(_saved(spark, tables_dir))


def active_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of saved users the dashboard counts as active."""
    return state_ops.active_user_count(_saved(spark, tables_dir))


def users_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved users in the dashboard's locale-aware order."""
    return state_ops.users_sorted(_saved(spark, tables_dir))


def dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's view of the counts over the whole click topic."""
    return state_ops.dashboard_snapshot(ops.click_counts(_events(spark, tables_dir)))


# Reference SQL (DuckDB dialect) over the tables registered as views, used to
# test the queries above. Users are ordered by the root-locale collation key,
# then by code points.
CLICKS_PER_USER_SQL = """
SELECT key, count(*) AS clicks FROM click_events
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""
GLOBAL_CLICK_COUNT_SQL = """
SELECT 'totalClicks' AS key, count(*) AS clicks FROM click_events
WHERE value IS NOT NULL HAVING count(*) > 0
"""
CLICK_COUNTS_SQL = """
SELECT 'user' AS scope, key, count(*) AS count FROM click_events
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
UNION ALL
SELECT 'global', 'totalClicks', count(*) FROM click_events
WHERE value IS NOT NULL HAVING count(*) > 0
"""
MERGED_CLICK_COUNTS_SQL = (
    "SELECT scope, key, CAST(count AS VARCHAR) AS value FROM (" + CLICK_COUNTS_SQL + ")"
)
USER_RUNNING_COUNTS_SQL = """
SELECT pos, key, count(*) OVER (PARTITION BY key ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM click_events WHERE key IS NOT NULL AND value IS NOT NULL
"""
RESUMED_USER_RUNNING_COUNTS_SQL = """
SELECT e.pos, e.key,
       coalesce(s.count, 0) + count(*) OVER (PARTITION BY e.key ORDER BY e.pos
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM click_events e
LEFT JOIN (SELECT key, count FROM count_checkpoint WHERE store = 'user-clicks-store') s ON e.key = s.key
WHERE e.key IS NOT NULL AND e.value IS NOT NULL
"""
GLOBAL_RUNNING_COUNTS_SQL = """
SELECT pos, 'totalClicks' AS key,
       count(*) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM click_events WHERE value IS NOT NULL
"""
RESUMED_GLOBAL_RUNNING_COUNTS_SQL = """
SELECT pos, 'totalClicks' AS key,
       (SELECT coalesce(max(count), 0) FROM count_checkpoint
        WHERE store = 'global-clicks-store' AND key = 'totalClicks')
       + count(*) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM click_events WHERE value IS NOT NULL
"""
CLICK_RECONCILIATION_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_value_rows,
       count(*) FILTER (WHERE key IS NULL AND value IS NOT NULL) AS null_key_clicks,
       count(*) FILTER (WHERE key IS NOT NULL AND value IS NOT NULL) AS user_clicks,
       count(*) FILTER (WHERE value IS NOT NULL) AS global_clicks,
       count(DISTINCT key) FILTER (WHERE key IS NOT NULL AND value IS NOT NULL) AS users,
       count(*) FILTER (WHERE key = 'totalClicks' AND value IS NOT NULL) AS reserved_key_clicks
FROM click_events
"""
TOP_TEN_CLICKERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, key) AS INTEGER) AS rank, key, clicks
FROM (SELECT key, count(*) AS clicks FROM click_events
      WHERE key IS NOT NULL AND value IS NOT NULL AND key <> 'totalClicks' GROUP BY key)
ORDER BY clicks DESC, key LIMIT 10
"""
SUBMISSION_CLICK_COUNTS_SQL = """
SELECT coalesce(regexp_replace(user_param, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), 'anonymous')
         AS key,
       count(*) AS clicks
FROM click_submissions GROUP BY 1
"""
DISTINCT_RECORD_CLICK_COUNTS_SQL = """
SELECT 'user' AS scope, key, count(DISTINCT pos) AS count FROM click_events
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
UNION ALL
SELECT 'global', 'totalClicks', count(DISTINCT pos) FROM click_events
WHERE value IS NOT NULL HAVING count(*) > 0
"""
RESUMED_CLICK_COUNTS_SQL = """
WITH saved AS (
  SELECT CASE WHEN store = 'user-clicks-store' THEN 'user' ELSE 'global' END AS scope, key, count
  FROM count_checkpoint
  WHERE store = 'user-clicks-store' OR (store = 'global-clicks-store' AND key = 'totalClicks')
), fresh AS (
""" + CLICK_COUNTS_SQL + """
)
SELECT scope, key, sum(count)::BIGINT AS count
FROM (SELECT * FROM saved UNION ALL SELECT * FROM fresh)
GROUP BY scope, key HAVING scope = 'user' OR sum(count) > 0
"""
RESTORED_COUNTS_SQL = """
SELECT key,
       CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(value, ' ') AS BIGINT) END AS count,
       pos
FROM (SELECT key, value, pos,
             row_number() OVER (PARTITION BY key ORDER BY pos DESC) AS latest
      FROM count_changelog WHERE key IS NOT NULL)
WHERE latest = 1 AND value IS NOT NULL
"""
SAVED_USER_COUNTS_SQL = """
SELECT key, count FROM count_checkpoint WHERE store = 'user-clicks-store'
"""
SAVED_GLOBAL_COUNT_SQL = """
SELECT coalesce(max(count), 0)::BIGINT AS total_clicks FROM count_checkpoint
WHERE store = 'global-clicks-store' AND key = 'totalClicks'
"""
VISIBLE_SAVED_USERS_SQL = """
SELECT key, count FROM count_checkpoint WHERE store = 'user-clicks-store' AND key <> 'totalClicks'
"""
ACTIVE_SAVED_USERS_SQL = """
SELECT count(*) AS active_users FROM count_checkpoint
WHERE store = 'user-clicks-store' AND key <> 'totalClicks'
"""
SAVED_USERS_IN_DASHBOARD_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY icu_sort_key(key, 'und'), key) AS position, key, count
FROM count_checkpoint WHERE store = 'user-clicks-store' AND key <> 'totalClicks'
"""
DASHBOARD_SQL = """
WITH counts AS (""" + CLICK_COUNTS_SQL + """),
users AS (SELECT key, count FROM counts WHERE scope = 'user' AND key <> 'totalClicks')
SELECT CAST(row_number() OVER (ORDER BY icu_sort_key(key, 'und'), key) AS INTEGER) AS rank,
       key, count,
       (SELECT coalesce(sum(count), 0) FROM counts WHERE scope = 'global')::BIGINT AS total_clicks,
       (SELECT count(*) FROM users) AS active_users
FROM users
"""

HOURLY_ACTIVITY_SQL = """
WITH clicks AS (
  SELECT date_trunc('hour', CAST(ts AS TIMESTAMP)) AS hour, nullif(key, 'totalClicks') AS user
  FROM click_events WHERE value IS NOT NULL
), firsts AS (
  SELECT user, min(hour) AS hour FROM clicks
  WHERE user NOT IN (SELECT key FROM count_checkpoint WHERE store = 'user-clicks-store' AND key IS NOT NULL)
  GROUP BY user
)
SELECT hour, count(*) AS clicks, count(DISTINCT user) AS active_users,
       (SELECT count(*) FROM firsts WHERE firsts.hour = clicks.hour) AS new_users
FROM clicks GROUP BY hour
"""
CLICK_SESSIONS_SQL = """
WITH clicks AS (
  SELECT key, CAST(ts AS TIMESTAMP) AS ts FROM click_events WHERE key IS NOT NULL AND value IS NOT NULL
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY key ORDER BY ts) <= INTERVAL 30 MINUTE, false) AS goes_on
  FROM clicks
), numbered AS (
  SELECT *, count_if(NOT goes_on) OVER (PARTITION BY key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS clicks
FROM numbered GROUP BY key, session
"""
