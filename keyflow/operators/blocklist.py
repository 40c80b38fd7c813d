"""Text validation against a block list of any length, kept as a table.

Listed words are found through an index of short letter runs: every word is filed under
its first letters, every text under all runs of such lengths that it has. Where the list
has few runs of a length, as of short words, only those are looked for. Only texts and
words that share a run are compared in full, so no text meets the whole list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import FORBIDDEN_PREFIX, normalize_text, reject_reason, route_for
from keyflow.operators.projection import project_once

# Letters that a word is filed under; shorter words are filed under all of theirs.
RUN_LETTERS = 8
# Up to so many runs of one length are looked for in each text, instead of all runs that it has.
FEW_RUNS = 100


def first_listed_words(texts: DataFrame, block_list: DataFrame) -> DataFrame:
    """``normalized, word`` for each text that contains listed words: the first by code points.

    ``texts`` has different texts in ``normalized``, ``block_list`` words in ``word``.
    """
    words = block_list.where("word <> ''").select("word", F.left("word", F.lit(RUN_LETTERS)).alias("run")).distinct()
    # One row per length, eight at most.
    lengths = words.groupBy(F.length("run")).agg(F.count_distinct("run")).collect()
    few = [length for length, runs in lengths if runs <= FEW_RUNS]
    many = [length for length, runs in lengths if runs > FEW_RUNS]
    known = [r.run for r in words.where(F.length("run").isin(few)).select("run").distinct().collect()]
    text = F.col("normalized")

    def runs(length: int):
        last = F.length(text) - length + 1
        every = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substring(text, i, F.lit(length)))
        return F.when(last > 0, every).otherwise(F.array().cast("array<string>"))

    contained = F.filter(F.array(*map(F.lit, known)).cast("array<string>"), lambda run: F.contains(text, run))
    found = F.array_distinct(F.concat(contained, *map(runs, many)))
    # A text has up to hundreds of runs, and the list any length. Spark takes both sides for as
    # small as their files and would send one of them whole through the driver to every executor.
    pairs = texts.select("normalized", F.explode(found).alias("run")).join(words.hint("merge"), "run")
    return pairs.where(F.contains("normalized", "word")).groupBy("normalized").agg(F.min("word").alias("word"))


def classify_by_list(messages: DataFrame, block_list: DataFrame) -> DataFrame:
    """``pos, key, normalized, reason, route`` for each message, as ``operators.text.classify``.

    Of several listed words the first by code points is the reason.
    """
    normalized = project_once(messages, ["pos", "key"], {"normalized": normalize_text(F.col("value"))})
    judged = normalized.withColumn("rule", reject_reason(F.col("normalized"), words=()))
    # Copies of a text are looked up once.
    listed = first_listed_words(judged.where("rule IS NULL").select("normalized").distinct(), block_list)
    reason = F.coalesce("rule", F.concat(F.lit(FORBIDDEN_PREFIX), "word"))
    joined = judged.join(listed.hint("merge"), "normalized", "left").withColumn("reason", reason)
    return joined.select("pos", "key", "normalized", "reason", route_for(F.col("reason")).alias("route"))
