"""From raw documents to a training mixture, stage by stage.

Toxic documents go, one document of each group of near copies stays, passages
that an earlier document has are cut, documents that hold benchmark items go,
and the rest is sampled to the wanted shares of sources, languages and topics.
Each stage works on all that the one before has kept. Every result is written
to the shared checkpoint folder before the next stage reads it, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import decontamination, mixture, queries, simhash, toxicity, word_repeats
from keyflow.llm.scratch import written


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that aren't scored as toxic."""
    return toxicity.drop_toxic(docs, queries.fitted_toxicity_model(spark, docs, tables_dir))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the runs of 50 words or more that an earlier one has."""
    cut = word_repeats.remove_repeated_passages(docs, window_words=50)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontamination.drop_leaked(docs, queries.table(spark, tables_dir, "benchmark"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sampled mixture, with each document's topic, tokens, probability and weight."""
    return mixture.sample_mixture(docs, {"lang": queries.LANGUAGE_SHARES})


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("repeated-passages", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("mixture", mixed_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``tables_dir``."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
