"""Cleaning with a block list: against plain substring search, and with the default words."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from keyflow.functions.text import FORBIDDEN_WORDS
from keyflow.operators import blocklist
from keyflow.operators import text as text_ops
from keyflow.operators.blocklist import classify_by_list, first_listed_words
from keyflow.sources.topics import TEXT_TOPIC, read_table
from keyflow.streaming import jobs, listed_words


def test_first_listed_word_of_each_text(spark):
    pick = random.Random(3)
    texts = {"".join(pick.choices("AB Éß😀", k=pick.randint(0, 40))) for _ in range(300)} | {"A", ""}
    words = {"".join(pick.choices("AB Éß😀", k=pick.randint(1, 12))) for _ in range(60)}
    block_list = spark.createDataFrame([(w,) for w in [*words, *words, "", None]], "word string")
    found = first_listed_words(spark.createDataFrame([(t,) for t in texts], "normalized string"), block_list)
    expected = {t: min((w for w in words if w in t), key=lambda w: w.encode(), default=None) for t in texts}
    assert dict(map(tuple, found.collect())) == {t: w for t, w in expected.items() if w}
    nothing = first_listed_words(spark.createDataFrame([("A",)], "normalized string"), block_list.limit(0))
    assert nothing.collect() == []


@pytest.mark.parametrize("few_runs", [0, 6])
def test_words_are_found_however_many_share_a_length(spark, monkeypatch, few_runs):
    monkeypatch.setattr(blocklist, "FEW_RUNS", few_runs)
    test_first_listed_word_of_each_text(spark)


def test_a_long_list_needs_no_cross_join(spark):
    block_list = spark.range(100_000).select(F.upper(F.sha2(F.col("id").cast("string"), 256)).alias("word"))
    word = block_list.first().word
    messages = spark.createDataFrame([(1, "k", f"so {word.lower()}s"), (2, None, "fine"), (3, "k", None)], "pos long, key string, value string")
    judged = classify_by_list(messages, block_list)
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Cross" not in plan
    assert {r.pos: r.reason for r in judged.collect()} == {1: f"forbidden:{word}", 2: None, 3: "empty"}


def test_small_files_are_not_sent_whole_to_every_executor(spark, tmp_path):
    """A small file of texts has many letter runs, and one of words may hold a long list."""
    spark.createDataFrame([("listed",)], "word string").select(F.upper("word").alias("word")).write.parquet(f"{tmp_path}/words")
    messages = spark.createDataFrame([(1, "k", "unlisted"), (2, None, "fine")], "pos long, key string, value string")
    messages.write.parquet(f"{tmp_path}/messages")
    judged = classify_by_list(spark.read.parquet(f"{tmp_path}/messages"), spark.read.parquet(f"{tmp_path}/words"))
    assert {r.pos: r.reason for r in judged.collect()} == {1: "forbidden:LISTED", 2: None}
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_default_words_give_the_usual_reasons_also_after_a_stop(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    block_list = f"{tmp_path}/words"
    spark.createDataFrame([(w,) for w in FORBIDDEN_WORDS], "word string").write.parquet(block_list)
    for _ in range(2):
        jobs.await_all(listed_words.start_listed_cleaner(spark, tables, f"{tmp_path}/out", block_list))
    found = listed_words.listed_cleaner_output(spark, f"{tmp_path}/out")
    messages = read_table(spark, tables, TEXT_TOPIC)
    expected = text_ops.routed_output(text_ops.classify(messages), keep=["reason"]).select(*found.columns)
    assert found.count() == messages.count()
    assert found.exceptAll(expected).count() == 0
