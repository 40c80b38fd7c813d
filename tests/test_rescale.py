"""A counter goes on with more state partitions and loses no count."""

from __future__ import annotations

from datetime import datetime

from keyflow.sources.topics import CLICK_TOPIC, SCHEMAS
from keyflow.streaming import jobs
from keyflow.streaming.rescale import click_counts_by_partition, moved_click_counts, state_partitions
from keyflow.streaming.sinks import published_records


def test_a_moved_counter_publishes_full_counts(spark, tmp_path):
    """Clicks are made up for the test."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    users = {"first": ["ann"] * 40 + ["bob", None, "totalClicks"], "second": ["ann", "eve"]}
    for name, keys in users.items():
        rows = [(i, 0, datetime(2024, 1, 1), key, "click") for i, key in enumerate(keys)]
        spark.createDataFrame(rows, SCHEMAS[CLICK_TOPIC]).write.parquet(f"{tmp_path}/{name}/click_events.parquet")
    with state_partitions(spark, 2):
        jobs.await_all(jobs.start_click_counter(spark, f"{tmp_path}/first", f"{tmp_path}/small"))
    saved = moved_click_counts(spark, f"{tmp_path}/small", f"{tmp_path}/large")
    for _ in range(2):  # the second start finds nothing new
        with state_partitions(spark, 5):
            jobs.await_all(jobs.start_click_counter(spark, f"{tmp_path}/second", f"{tmp_path}/large", saved=saved))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    found = click_counts_by_partition(spark, f"{tmp_path}/large").collect()
    assert {(r.scope, r.key): r["count"] for r in found} == {
        ("user", "ann"): 41, ("user", "bob"): 1, ("user", "eve"): 1, ("user", "totalClicks"): 1, ("global", "totalClicks"): 45
    }
    assert {r.partition for r in found} <= set(range(5))
    published = published_records(spark, f"{tmp_path}/large", "click_counts").where("key = 'ann'").collect()
    assert [r.value for r in published] == ["41"]
