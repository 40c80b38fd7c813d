"""Text cleaner operators: normalize, validate, route and monitor messages.

All operators are ``DataFrame -> DataFrame`` projections or aggregates over
the topic envelope (``pos``, ``key``, ``value``), usable on batch tables and on
streaming DataFrames alike. Row-level operators never shuffle; the monitoring
aggregates shuffle only partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.projection import project_once
from keyflow.functions.text import (
    FORBIDDEN_PREFIX,
    FORBIDDEN_WORDS,
    MAX_TEXT_UNITS,
    REJECTION_MARKER,
    ROUTE_CLEAN,
    ROUTE_DEAD_LETTER,
    normalize_text,
    reject_reason,
    route_for,
)


def normalize(messages: DataFrame) -> DataFrame:
    """``pos, key, normalized``: one row per message."""
    return messages.select("pos", "key", normalize_text(F.col("value")).alias("normalized"))


def classify(
    messages: DataFrame,
    max_units: int = MAX_TEXT_UNITS,
    words: Sequence[str] = FORBIDDEN_WORDS,
) -> DataFrame:
    """``pos, key, normalized, reason, route`` for each message.

    ``reason`` is the first failed rule (null when valid) and ``route`` the
    branch the message takes.
    """
    normalized = project_once(
        messages, ["pos", "key"], {"normalized": normalize_text(F.col("value"))}
    )
    with_reason = normalized.withColumn(
        "reason", reject_reason(F.col("normalized"), max_units, words)
    )
    return with_reason.withColumn("route", route_for(F.col("reason")))


def validate(messages: DataFrame, **rules) -> DataFrame:
    """``pos, key, valid``: valid is never null."""
    return classify(messages, **rules).select("pos", "key", F.col("reason").isNull().alias("valid"))


def reject_reasons(messages: DataFrame, **rules) -> DataFrame:
    """``pos, key, reason``: the first failed rule, or null for a valid message."""
    return classify(messages, **rules).select("pos", "key", "reason")


def routes(messages: DataFrame, **rules) -> DataFrame:
    """``pos, key, route``: every message lands in exactly one route."""
    return classify(messages, **rules).select("pos", "key", "route")


def routed_output(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``pos, key, route, value`` and ``keep``: the normalized text, or the rejection marker."""
    value = F.when(F.col("route") == ROUTE_CLEAN, F.col("normalized")).otherwise(
        F.lit(REJECTION_MARKER)
    )
    return classified.select("pos", "key", "route", value.alias("value"), *keep)


def clean_output(messages: DataFrame, **rules) -> DataFrame:
    """``pos, key, value``: valid messages with their normalized text."""
    classified = classify(messages, **rules)
    return classified.where(F.col("route") == ROUTE_CLEAN).select(
        "pos", "key", F.col("normalized").alias("value")
    )


def dead_letter(messages: DataFrame, **rules) -> DataFrame:
    """``pos, key, value``: rejected messages, their text replaced by the marker."""
    classified = classify(messages, **rules)
    return classified.where(F.col("route") == ROUTE_DEAD_LETTER).select(
        "pos", "key", F.lit(REJECTION_MARKER).alias("value")
    )


def route_counts(messages: DataFrame, **rules) -> DataFrame:
    """``route, reason, messages``: one row per (route, reason) that occurs."""
    return (
        classify(messages, **rules)
        .groupBy("route", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def routes_per_key(messages: DataFrame, **rules) -> DataFrame:
    """``key, clean_count, dead_letter_count, total`` per message key.

    All null keys form one group. A hot key is harmless: counts are combined
    map-side before the shuffle.
    """
    classified = classify(messages, **rules)
    clean = F.col("route") == ROUTE_CLEAN
    return classified.groupBy("key").agg(
        F.count_if(clean).alias("clean_count"),
        F.count_if(~clean).alias("dead_letter_count"),
        F.count(F.lit(1)).alias("total"),
    )


def forbidden_word_hits(
    messages: DataFrame,
    max_units: int = MAX_TEXT_UNITS,
    words: Sequence[str] = FORBIDDEN_WORDS,
) -> DataFrame:
    """``word, messages, first_reason_count`` for every forbidden word.

    ``messages`` counts normalized texts containing the word anywhere, whatever
    their length; ``first_reason_count`` those whose first failed rule it is.
    One pass computes every word's two counts, then a constant-size unpivot
    gives one row per word, so words that never occur still get a row.
    """
    classified = classify(messages, max_units, words)
    text = F.col("normalized")
    aggs = []
    for i, word in enumerate(words):
        aggs.append(F.count_if(text.contains(word)).alias(f"m{i}"))
        aggs.append(F.count_if(F.col("reason") == FORBIDDEN_PREFIX + word).alias(f"f{i}"))
    totals = classified.agg(*aggs)
    per_word = F.array(
        *[
            F.struct(
                F.lit(word).alias("word"),
                F.col(f"m{i}").alias("messages"),
                F.col(f"f{i}").alias("first_reason_count"),
            )
            for i, word in enumerate(words)
        ]
    )
    return totals.select(F.inline(per_word))


__all__ = [
    "classify",
    "clean_output",
    "dead_letter",
    "forbidden_word_hits",
    "normalize",
    "reject_reasons",
    "route_counts",
    "routed_output",
    "routes",
    "routes_per_key",
    "validate",
]
