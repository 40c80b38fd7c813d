"""Publishing to topic folders, stops in the middle included, and counts kept day by day."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyflow.operators import state as state_ops
from keyflow.sources.topic_folder import TopicFolderWriter
from keyflow.sources.topics import CLICK_TOPIC, COUNT_CHECKPOINT, SCHEMAS, TEXT_TOPIC, read_table, stream_table
from keyflow.streaming import daily_counts, jobs, publishing
from keyflow.streaming.sinks import published_records, topic_folders


def records(*keys):
    return iter([pa.record_batch({"key": list(keys), "value": [f"v-{k}" for k in keys]})] if keys else [])


def keys(folder):
    return sorted(pq.read_table(folder).column("key").to_pylist()) if os.path.exists(folder) else []


@pytest.mark.parametrize("scheme", ["", "file://", "file:"])
def test_only_committed_batches_can_be_read(spark, tmp_path, scheme):
    folder = f"{tmp_path}/topic"
    writer = TopicFolderWriter(f"{scheme}{folder}")
    lost = [writer.write(records("a")), writer.write(records("b"))]
    assert published_records(spark, str(tmp_path), "topic").count() == 0  # stopped before the commit
    again = [writer.write(records("a")), writer.write(records()), writer.write(records("b")), None]
    writer.commit(again, 0)
    assert keys(f"{folder}/batch_id=0") == ["a", "b"]
    # Stopped after the commit, before the stream noted it: the same batch comes again.
    writer.commit([writer.write(records("a")), writer.write(records("b"))], 0)
    writer.abort([writer.write(records("c"))], 1)
    writer.commit([writer.write(records())], 1)
    found = published_records(spark, str(tmp_path), "topic")
    assert sorted(map(tuple, found.collect())) == [("a", "v-a", 0), ("b", "v-b", 0)]
    pending = {name for name in os.listdir(f"{folder}/_pending")}
    assert pending == {os.path.basename(m.path) for m in lost}


def test_a_stop_between_write_and_commit_loses_nothing(spark, tmp_path, monkeypatch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    messages = stream_table(spark, tables, TEXT_TOPIC)
    sink = topic_folders(f"{tmp_path}/topics", publishing.TOPICS)
    for attempt in range(3):
        with monkeypatch.context() as stopped:
            if attempt == 0:
                stopped.setattr(TopicFolderWriter, "commit", lambda *_: 1 / 0)
            queries = jobs.start_text_cleaner(spark, tables, f"{tmp_path}/out", source=messages, sink=sink)
            if attempt == 0:
                for query in queries:
                    with pytest.raises(Exception, match="division by zero"):
                        query.awaitTermination()
            else:
                jobs.await_all(queries)
    topics = [published_records(spark, f"{tmp_path}/topics", t) for t in ("text-clean", "text-dead-letter")]
    assert all(t.columns == ["key", "value", "batch_id"] for t in topics)
    assert sum(t.count() for t in topics) == read_table(spark, tables, TEXT_TOPIC).count()


def test_all_jobs_publish_again_after_a_stop(spark, tmp_path):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    sink = topic_folders(f"{tmp_path}/topics", publishing.TOPICS)
    for _ in range(2):
        jobs.await_all(publishing.start_all(spark, tables, f"{tmp_path}/out", sink))
    found = publishing.published_results(spark, f"{tmp_path}/out", f"{tmp_path}/topics")
    counts = found.groupBy("topic").count().collect()
    sizes = {r.topic: r["count"] for r in counts}
    assert sizes["text-clean"] + sizes["text-dead-letter"] == read_table(spark, tables, TEXT_TOPIC).count()
    assert sizes["station-averages"] == jobs.weather_analyzer_output(spark, f"{tmp_path}/out").count()
    assert sizes["click-counts"] == jobs.click_counter_output(spark, f"{tmp_path}/out").count()


def test_no_day_counts_twice(spark, tmp_path):
    """Clicks and saved counts are made up for the test."""
    at = lambda day, hour: datetime.datetime(2024, 1, day, hour, tzinfo=datetime.timezone.utc)
    clicks = [(0, 0, at(2, 0), "ann", "click"), (1, 0, at(3, 1), "ann", "x"), (1, 0, at(3, 1), "ann", "x")]
    clicks += [(2, 0, at(2, 23), None, "click"), (3, 0, at(3, 5), "totalClicks", ""), (4, 0, at(4, 0), "ann", None)]
    events = spark.createDataFrame(clicks, SCHEMAS[CLICK_TOPIC])
    saved = [("ann", "user-clicks-store", 40), ("idle", "user-clicks-store", 0), ("totalClicks", "global-clicks-store", 50)]
    first = spark.createDataFrame(saved, SCHEMAS[COUNT_CHECKPOINT])
    days = daily_counts.event_days(events)
    assert days == [datetime.date(2024, 1, d) for d in (2, 3, 4)]
    for day in days:
        assert daily_counts.count_day(events, day, str(tmp_path), first)
        assert not daily_counts.count_day(events, day, str(tmp_path), first)
    runs = daily_counts.ledger(spark, str(tmp_path))
    assert [(r.run, r.day) for r in runs] == list(enumerate(days))
    user, total = "user-clicks-store", "global-clicks-store"
    assert {tuple(r) for r in daily_counts.daily_changes(spark, str(tmp_path)).collect()} == {
        (days[0], user, "ann", 1, 41), (days[0], total, "totalClicks", 2, 52), (days[1], user, "ann", 2, 43),
        (days[1], user, "totalClicks", 1, 1), (days[1], total, "totalClicks", 3, 55),
    }
    state = {(r.store, r.key): r["count"] for r in daily_counts.saved_state(spark, runs, first).collect()}
    assert state == {(user, "ann"): 43, (user, "idle"): 0, (user, "totalClicks"): 1, (total, "totalClicks"): 55}


def test_the_last_day_leaves_the_resumed_counts(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    last = {}
    for r in sorted(daily_counts.click_state_daily_job(spark, tables).collect(), key=lambda r: r.day):
        last[r.store, r.key] = r["count"]
    saved, events = read_table(spark, tables, COUNT_CHECKPOINT), read_table(spark, tables, CLICK_TOPIC)
    resumed = state_ops.saved_counts(state_ops.resume_click_counts(saved, events)).collect()
    full = {(r.store, r.key): r["count"] for r in resumed}
    assert last and all(full[k] == count for k, count in last.items())
