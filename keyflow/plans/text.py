"""Text cleaner queries over the text topic table.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import text as ops
from keyflow.sources.topics import TEXT_TOPIC, read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_TOPIC).select("pos", "key", "value")


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's normalized text."""
    return ops.normalize(_messages(spark, tables_dir))


def text_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message flagged valid or not."""
    return ops.validate(_messages(spark, tables_dir))


def text_reject_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's first failed validation rule, or null."""
    return ops.reject_reasons(_messages(spark, tables_dir))


def text_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's route, clean or dead-letter."""
    return ops.routes(_messages(spark, tables_dir))


def text_clean_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages with their normalized text."""
    return ops.clean_output(_messages(spark, tables_dir))


def text_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with the rejection marker as value."""
    return ops.dead_letter(_messages(spark, tables_dir))


def text_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message counts per route and rejection reason."""
    return ops.route_counts(_messages(spark, tables_dir))


def text_routes_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and dead-letter counts per message key."""
    return ops.routes_per_key(_messages(spark, tables_dir))


def text_forbidden_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages containing each forbidden word, and how many it rejected first."""
    return ops.forbidden_word_hits(_messages(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views, used to
# test the queries above. DuckDB upper-cases with simple case mapping, so the
# two full mappings that occur in message text (ß and the ﬁ ligature) are
# spelled out; UTF-16 length adds one unit per character beyond the BMP.
CLASSIFIED_MESSAGES_SQL = r"""
WITH normalized AS (
  SELECT pos, key,
         upper(replace(replace(
           regexp_replace(
             regexp_replace(coalesce(value, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
             '[ \t\n\x0B\f\r]+', ' ', 'g'),
           'ß', 'SS'), 'ﬁ', 'FI')) AS normalized
  FROM text_messages
), classified AS (
  SELECT pos, key, normalized,
         CASE WHEN normalized = '' THEN 'empty'
              WHEN length(normalized)
                   + length(regexp_replace(normalized, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100
                THEN 'too_long'
              WHEN contains(normalized, 'HACK') THEN 'forbidden:HACK'
              WHEN contains(normalized, 'SPAM') THEN 'forbidden:SPAM'
              WHEN contains(normalized, 'XXX') THEN 'forbidden:XXX'
         END AS reason
  FROM normalized
), routed AS (
  SELECT *, CASE WHEN reason IS NULL THEN 'clean' ELSE 'dead_letter' END AS route
  FROM classified
)
"""

NORMALIZED_MESSAGES_SQL = CLASSIFIED_MESSAGES_SQL + "SELECT pos, key, normalized FROM routed"
MESSAGE_VALIDITY_SQL = CLASSIFIED_MESSAGES_SQL + "SELECT pos, key, reason IS NULL AS valid FROM routed"
MESSAGE_REJECT_REASONS_SQL = CLASSIFIED_MESSAGES_SQL + "SELECT pos, key, reason FROM routed"
MESSAGE_ROUTES_SQL = CLASSIFIED_MESSAGES_SQL + "SELECT pos, key, route FROM routed"
CLEAN_MESSAGES_SQL = (
    CLASSIFIED_MESSAGES_SQL + "SELECT pos, key, normalized AS value FROM routed WHERE route = 'clean'"
)
DEAD_LETTER_MESSAGES_SQL = (
    CLASSIFIED_MESSAGES_SQL
    + "SELECT pos, key, 'Message rejeté' AS value FROM routed WHERE route = 'dead_letter'"
)
ROUTE_REASON_COUNTS_SQL = (
    CLASSIFIED_MESSAGES_SQL
    + "SELECT route, reason, count(*) AS messages FROM routed GROUP BY route, reason"
)
ROUTES_PER_KEY_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT key,
       count(*) FILTER (WHERE route = 'clean') AS clean_count,
       count(*) FILTER (WHERE route = 'dead_letter') AS dead_letter_count,
       count(*) AS total
FROM routed GROUP BY key
"""
FORBIDDEN_WORD_HITS_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT w.word,
       count(r.pos) FILTER (WHERE contains(r.normalized, w.word)) AS messages,
       count(r.pos) FILTER (WHERE r.reason = 'forbidden:' || w.word) AS first_reason_count
FROM (VALUES ('HACK'), ('SPAM'), ('XXX')) AS w(word) LEFT JOIN routed r ON TRUE
GROUP BY w.word
"""
