"""The corpus operators applied to the standard tables, with production settings.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``benchmark.parquet`` and
``labels.parquet``, and covers its whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    byte_repeats,
    decontamination,
    exact_copies,
    extraction,
    fill_middle,
    mixture,
    simhash,
    tokens,
    toxicity,
    url_filter,
    vector_search,
    word_repeats,
)

#: Token limit that long documents are flagged against.
CONTEXT_TOKENS = 4096
#: Rules for hosts and the paths below them.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Shares of tokens by language; other languages, sources and topics are tempered.
LANGUAGE_SHARES = {"en": 0.54, "de": 0.15, "es": 0.15, "fr": 0.15}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of documents nearly equal to it."""
    return simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    text = extraction.extract_main_text("html").alias("text")
    pages = table(spark, tables_dir, "pages").select("page_id", "url", text)
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length.

    The model file lies in the folder named by the TOKENIZER_DIR setting.
    """
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    counted = table(spark, tables_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.count_tokens("text", model).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the evidence."""
    return decontamination.find_leaks(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return word_repeats.remove_repeated_passages(docs, window_words=50).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256")
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by the checksum of their id, that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fitted_toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """The model of the labelled documents that are not held out."""
    return toxicity.fit(docs, table(spark, tables_dir, "labels").where(~is_held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and class."""
    docs = table(spark, tables_dir, "documents")
    model = fitted_toxicity_model(spark, docs, tables_dir)
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), toxicity.toxicity_score("text", model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the links of its host."""
    return url_filter.judge_pages(table(spark, tables_dir, "pages"), PAGE_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, tables_dir, "embeddings").select(
        "vec_id", vector_search.quantised("embedding").alias("vector")
    )
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat an earlier one, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents")
    return byte_repeats.remove_repeated_bytes(docs, window_bytes=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents sampled for a mixture with the wanted shares, with their weights."""
    mixed = mixture.sample_mixture(table(spark, tables_dir, "documents"), {"lang": LANGUAGE_SHARES})
    return mixed.drop("text", "n_chars")


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text rebuilt from it."""
    examples = fill_middle.fill_in_middle(table(spark, tables_dir, "documents"))
    restored = fill_middle.restored_text("output", "form")
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text, the latest."""
    return exact_copies.duplicate_groups(table(spark, tables_dir, "documents"), keep_last=True)
