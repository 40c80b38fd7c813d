"""Groups of documents with the same text, and which of each group stays.

Rows are grouped by a 128-bit hash of their text. The texts under each hash are then
compared byte for byte, as a set that should hold one text. Tasks reduce their own
rows to such sets before anything is shuffled, so a text that a third of all documents
share costs no more than others. Texts that only collide in their hash form groups of
their own.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.scratch import written


def without_case(text: Column | str) -> Column:
    """The text with A-Z lower-cased; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _decided(rows: DataFrame, keys: list[str], keep_last: bool) -> DataFrame:
    """Each row with the id that stays of its group, and the group's size.

    Only groups of several rows are joined back, as a written table, so adaptive
    execution can split the rows of a very large group over many tasks.
    """
    keep = F.max("doc_id") if keep_last else F.min("doc_id")
    groups = rows.groupBy(*keys).agg(keep.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    shared = written(groups.where("group_size > 1"), "shared-texts")
    return rows.join(shared, keys, "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        "text_sha256",
    )


def duplicate_groups(
    docs: DataFrame,
    keep_last: bool = False,
    normalise: Callable[[str], Column] = without_case,
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal if ``normalise`` makes them so. The smallest ``doc_id`` of a group
    stays, or the largest with ``keep_last``. Null texts are empty texts. A null id stays
    only where its whole group has none. Rows that repeat an id count one by one and
    stay or go together. An empty table gives no rows; other columns are not read.
    """
    text = normalise("text")
    digest = content_hash(text).alias("digest")
    rows = written(docs.select("doc_id", digest, F.sha2(text, 256).alias("text_sha256")), "text-hashes")
    contents = docs.select("doc_id", digest, text.alias("content"), F.sha2(text, 256).alias("text_sha256"))
    differing = contents.groupBy("digest").agg((F.size(F.collect_set("content")) > 1).alias("differ"))
    collided = written(differing.where("differ").select("digest"), "collided-hashes")
    decided = _decided(rows.join(collided, "digest", "left_anti"), ["digest"], keep_last)
    if not collided.isEmpty():
        apart = contents.join(collided, "digest", "left_semi")
        decided = decided.unionByName(_decided(apart, ["digest", "content"], keep_last))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return decided.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
