"""Streaming jobs: a stream equals the batch query, also across a restart."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.operators import clicks as click_ops
from keyflow.operators import readings
from keyflow.operators import text as text_ops
from keyflow.sources.topics import (
    CLICK_TOPIC,
    COUNT_CHECKPOINT,
    PAYLOAD_TOPIC,
    SCHEMAS,
    STATION_CHECKPOINT,
    TEXT_TOPIC,
    WEATHER_TOPIC,
    read_table,
    stream_snapshot,
)
from keyflow.streaming import jobs
from keyflow.streaming.sinks import last_records, published_records


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _split_topic(spark, source_dir, topic, target_dir, parts, upto):
    """Append pos-ranges of a topic as new files, up to the first ``upto`` of ``parts``.

    Files already written are left alone, the way a producer appends to a topic.
    Returns the rows written so far.
    """
    table = read_table(spark, source_dir, topic)
    n = table.agg(F.max("pos")).first()[0] + 1
    folder = os.path.join(target_dir, f"{topic}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i in range(upto):
        path = os.path.join(folder, f"chunk-{i}.parquet")
        if not os.path.exists(path):
            lo, hi = n * i // parts, n * (i + 1) // parts
            chunk = table.where((F.col("pos") >= lo) & (F.col("pos") < hi))
            pq.write_table(chunk.toArrow(), path)
    return table.where(F.col("pos") < n * upto // parts)


@pytest.fixture()
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="keyflow-stream-test-")


def test_click_counter_survives_restart(spark, odd_dir, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    _split_topic(spark, odd_dir, CLICK_TOPIC, tables, parts=4, upto=2)
    jobs.await_all(jobs.start_click_counter(spark, tables, out, max_files_per_trigger=1))
    full = _split_topic(spark, odd_dir, CLICK_TOPIC, tables, parts=4, upto=4)
    jobs.await_all(jobs.start_click_counter(spark, tables, out, max_files_per_trigger=1))
    # A third start with nothing new changes nothing.
    jobs.await_all(jobs.start_click_counter(spark, tables, out))
    got = _rows(jobs.click_counter_output(spark, out), ["scope", "key", "count"])
    assert got == _rows(click_ops.click_counts(full), ["scope", "key", "count"])
    store = jobs.click_count_store(spark, out)
    assert store.where(F.col("store") == "global-clicks-store").count() == 1


def test_weather_analyzer_survives_restart(spark, odd_dir, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    _split_topic(spark, odd_dir, WEATHER_TOPIC, tables, parts=3, upto=1)
    jobs.await_all(jobs.start_weather_analyzer(spark, tables, out))
    full = _split_topic(spark, odd_dir, WEATHER_TOPIC, tables, parts=3, upto=3)
    jobs.await_all(jobs.start_weather_analyzer(spark, tables, out, max_files_per_trigger=1))
    got = jobs.weather_analyzer_output(spark, out)
    expected = readings.station_means(readings.hot_fahrenheit(full))
    assert _rows(got, ["station", "hot_count"]) == _rows(expected, ["station", "temp_count"])
    exp = {r.station: r for r in expected.collect()}
    for r in got.collect():
        assert r.temp_average == pytest.approx(exp[r.station].temp_average, rel=1e-9, nan_ok=True)
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert rejected.count() == readings.malformed(full).count()


def test_text_cleaner_writes_each_message_once(spark, odd_dir, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    _split_topic(spark, odd_dir, TEXT_TOPIC, tables, parts=2, upto=1)
    jobs.await_all(jobs.start_text_cleaner(spark, tables, out))
    full = _split_topic(spark, odd_dir, TEXT_TOPIC, tables, parts=2, upto=2)
    jobs.await_all(jobs.start_text_cleaner(spark, tables, out))
    got = _rows(jobs.text_cleaner_output(spark, out), ["pos", "key", "route", "value"])
    expected = text_ops.routed_output(text_ops.classify(full))
    assert got == _rows(expected, ["pos", "key", "route", "value"])


def test_landing_keeps_every_copy(spark, odd_dir, scratch):
    out = os.path.join(scratch, "out")
    jobs.await_all(jobs.start_topic_landing(spark, odd_dir, out))
    jobs.await_all(jobs.start_topic_landing(spark, odd_dir, out))
    landed = jobs.landed_table(spark, out)
    source = read_table(spark, odd_dir, CLICK_TOPIC)
    cols = ["pos", "partition_id", "ts", "key", "value"]
    assert _rows(landed, cols) == _rows(source, cols)


def test_exactly_once_counter_ignores_copies(spark, odd_dir, scratch):
    out = os.path.join(scratch, "out")
    jobs.await_all(jobs.start_click_counter(spark, odd_dir, out, dedupe=True))
    got = _rows(jobs.click_counter_output(spark, out), ["scope", "key", "count"])
    expected = click_ops.exactly_once_counts(read_table(spark, odd_dir, CLICK_TOPIC))
    assert got == _rows(expected, ["scope", "key", "count"])


def test_state_store_snapshot_equals_published_counts(spark, odd_dir, scratch):
    out = os.path.join(scratch, "out")
    jobs.await_all(jobs.start_click_counter(spark, odd_dir, out))
    # The topic can't tell a user named like the global count's key from that count.
    published = last_records(published_records(spark, out, "click_counts")).where("key <> 'totalClicks'")
    state = jobs.click_counter_output(spark, out)
    assert _rows(state.where("key <> 'totalClicks'"), ["key", "count_text"]) == _rows(published, ["key", "value"])
    expected = click_ops.click_counts(read_table(spark, odd_dir, CLICK_TOPIC))
    assert _rows(state, ["scope", "key", "count"]) == _rows(expected, ["scope", "key", "count"])


def test_kafka_records_map_to_the_envelope(spark):
    from keyflow.sources.kafka import kafka_envelope

    # Rows shaped like the Kafka source's output, made up for the test.
    raw = spark.createDataFrame(
        [(b"user-1", b"click", "clicks", 3, 41, None), (None, None, "clicks", 0, 7, None)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    got = kafka_envelope(raw).collect()
    assert [tuple(r)[:2] + tuple(r)[3:] for r in got] == [(41, 3, "user-1", "click"), (7, 0, None, None)]
    assert kafka_envelope(raw).columns == ["pos", "partition_id", "ts", "key", "value"]


def test_weather_job_reports_stage_metrics(spark, odd_dir, scratch):
    out = os.path.join(scratch, "out")
    queries = jobs.start_weather_analyzer(spark, odd_dir, out)
    jobs.await_all(queries)
    means_query = queries[0]
    observed = [
        p["observedMetrics"]["weather_stages"]
        for p in means_query.recentProgress
        if "weather_stages" in p.get("observedMetrics", {})
    ]
    assert observed
    read = sum(m["read"] for m in observed)
    assert read == read_table(spark, odd_dir, WEATHER_TOPIC).count()
    assert sum(m["parsed"] + m["rejected"] for m in observed) == read


def test_station_state_store_matches_published_means(spark, odd_dir, scratch):
    out = os.path.join(scratch, "out")
    jobs.await_all(jobs.start_weather_analyzer(spark, odd_dir, out))
    published = {r.station: r for r in jobs.weather_analyzer_output(spark, out).collect()}
    state = jobs.station_state(spark, out).collect()
    assert len(state) == len(published)
    for r in state:
        p = published[r.station]
        assert r.temp_count == p.hot_count
        assert r.temp_average == pytest.approx(p.temp_average, nan_ok=True)
        assert r.humidity_average == pytest.approx(p.humidity_average, nan_ok=True)


def test_job_outputs_read_as_empty_before_any_update(spark, scratch):
    empty_tables = os.path.join(scratch, "tables")
    folder = os.path.join(empty_tables, "click_events.parquet")
    os.makedirs(folder)
    out = os.path.join(scratch, "out")
    jobs.await_all(jobs.start_click_counter(spark, empty_tables, out))
    assert jobs.click_counter_output(spark, out).count() == 0
    assert jobs.text_cleaner_output(spark, os.path.join(scratch, "never-run")).count() == 0


def test_jobs_accept_any_streaming_source(spark, odd_dir, scratch):
    # A topic delivered by another streaming source with the same columns.
    from keyflow.sources.topics import stream_table

    source = stream_table(spark, odd_dir, CLICK_TOPIC).where(F.col("pos") % 2 == 0)
    out = os.path.join(scratch, "out")
    jobs.await_all(jobs.start_click_counter(spark, "/nonexistent", out, source=source))
    expected = click_ops.click_counts(read_table(spark, odd_dir, CLICK_TOPIC).where(F.col("pos") % 2 == 0))
    got = _rows(jobs.click_counter_output(spark, out), ["scope", "key", "count"])
    assert got == _rows(expected, ["scope", "key", "count"])


def test_state_queries_over_streaming_state(spark, odd_dir, scratch):
    from keyflow.operators import state as state_ops

    out = os.path.join(scratch, "out")
    jobs.await_all(jobs.start_click_counter(spark, odd_dir, out))
    store = jobs.click_count_store(spark, out)
    counts = click_ops.click_counts(read_table(spark, odd_dir, CLICK_TOPIC))
    total = counts.where("scope = 'global'").first()["count"]
    users = {r.key: r["count"] for r in counts.where("scope = 'user'").collect()}
    assert state_ops.global_count_lookup(store).first().total_clicks == total
    visible = {r.key: r["count"] for r in state_ops.visible_users(store).collect()}
    assert visible == {k: c for k, c in users.items() if k != "totalClicks"}
    assert state_ops.active_user_count(store).first().active_users == len(visible)
    ranked = sorted(state_ops.users_sorted(store).collect(), key=lambda r: r.position)
    assert [r.position for r in ranked] == list(range(1, len(visible) + 1))

    empty_tables = os.path.join(scratch, "empty")
    os.makedirs(os.path.join(empty_tables, "click_events.parquet"))
    empty_out = os.path.join(scratch, "empty-out")
    jobs.await_all(jobs.start_click_counter(spark, empty_tables, empty_out))
    empty_store = jobs.click_count_store(spark, empty_out)
    assert state_ops.global_count_lookup(empty_store).first().total_clicks == 0
    assert state_ops.active_user_count(empty_store).first().active_users == 0
    assert state_ops.users_sorted(empty_store).count() == 0


def test_submission_chain_reruns_without_double_counting(spark, odd_dir, scratch):
    ingest_dir, count_dir = os.path.join(scratch, "ingest"), os.path.join(scratch, "count")
    for _ in range(2):
        jobs.await_all(jobs.start_click_ingest(spark, odd_dir, ingest_dir))
        source = jobs.ingested_click_stream(spark, ingest_dir)
        jobs.await_all(jobs.start_click_counter(spark, odd_dir, count_dir, source=source))
    got = {(r.scope, r.key): r["count"] for r in jobs.click_counter_output(spark, count_dir).collect()}
    submissions = read_table(spark, odd_dir, "click_submissions")
    expected = {r.key: r.clicks for r in click_ops.submission_click_counts(submissions).collect()}
    assert {k: c for (s, k), c in got.items() if s == "user"} == expected
    assert got[("global", "totalClicks")] == submissions.count()


def test_changes_of_each_batch_lead_to_the_current_counts(spark, odd_dir, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    full = _split_topic(spark, odd_dir, CLICK_TOPIC, tables, parts=4, upto=4)
    jobs.await_all(jobs.start_click_counter(spark, tables, out, max_files_per_trigger=1))
    changes = jobs.click_count_changes(spark, out).orderBy("batch_id").collect()
    assert {r.batch_id for r in changes} == {0, 1, 2, 3}
    last = {(r.scope, r.key): r["count"] for r in changes}
    assert last == {(r.scope, r.key): r["count"] for r in click_ops.click_counts(full).collect()}
    assert {r.batch_id for r in jobs.click_count_changes(spark, out, since=2).collect()} == {2, 3}
    published = published_records(spark, out, "click_counts")
    assert _rows(published, ["batch_id", "key", "value"]) == sorted(
        ((r.batch_id, r.key, str(r["count"])) for r in changes), key=repr
    )


def _counts(pairs):
    return {k: int(v) for k, v in pairs}


def test_resumed_counter_publishes_full_counts(spark, scratch):
    """Saved counts and clicks are made up for the test."""
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    saved = [("ann", "user-clicks-store", 40), ("bob", "user-clicks-store", 7), ("totalClicks", "global-clicks-store", 90)]
    saved += [("totalClicks", "user-clicks-store", 3), ("lost", "global-clicks-store", 5)]
    snapshot = spark.createDataFrame(saved, "key string, store string, count long")
    snapshot.write.parquet(os.path.join(tables, "count_checkpoint.parquet"))
    published = []

    def record(records, output, mode):
        return records.writeStream.foreachBatch(lambda batch, _: published.append(batch.collect()))

    def click(pos, *users):
        rows = [(pos + i, 0, datetime(2024, 1, 1), user, "click") for i, user in enumerate(users)]
        events = spark.createDataFrame(rows, SCHEMAS[CLICK_TOPIC])
        events.coalesce(1).write.mode("append").parquet(os.path.join(tables, "click_events.parquet"))
        stream = stream_snapshot(spark, tables, COUNT_CHECKPOINT)
        jobs.await_all(jobs.start_click_counter(spark, tables, out, saved=stream, sink=record))
        return _counts(published[-1])

    assert click(0, "ann", None).keys() == {"ann", "bob", "totalClicks"}
    assert sorted(map(tuple, published[-1])) == [("ann", "41"), ("bob", "7"), ("totalClicks", "3"), ("totalClicks", "92")]
    assert click(2, "ann") == {"ann": 42, "totalClicks": 93}
    assert click(3, "new") == {"new": 1, "totalClicks": 94}
    resumed = {(r.store, r.key): r["count"] for r in jobs.click_count_store(spark, out).collect()}
    assert resumed == {
        ("user-clicks-store", "ann"): 42, ("user-clicks-store", "bob"): 7, ("user-clicks-store", "new"): 1,
        ("user-clicks-store", "totalClicks"): 3, ("global-clicks-store", "totalClicks"): 94,
    }


def test_resumed_weather_analyzer_publishes_full_means(spark, scratch):
    """Saved stations and readings are made up for the test."""
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    saved = spark.createDataFrame(
        [("WS1", 200.0, 2, 100.0, 80.0, 2, 40.0), ("WS2", 90.0, 1, 90.0, 50.0, 1, 50.0), ("WS3", 300.0, 3, 99.0, 30.0, 3, 10.0)],
        SCHEMAS[STATION_CHECKPOINT],
    )
    repaired = jobs.repaired_snapshot(spark, saved, os.path.join(scratch, "repaired"))
    for pos, line in enumerate(["WS1,50,70", "WS1,50,70"]):
        rows = [(pos, 0, datetime(2024, 1, 1), None, line)]
        lines = spark.createDataFrame(rows, SCHEMAS[WEATHER_TOPIC])
        lines.coalesce(1).write.mode("append").parquet(os.path.join(tables, "weather_lines.parquet"))
        jobs.await_all(jobs.start_weather_analyzer(spark, tables, out, saved=repaired))
    state = {tuple(r) for r in jobs.station_state(spark, out).collect()}
    assert state == {
        ("WS1", 444.0, 4, 111.0, 220.0, 4, 55.0), ("WS2", 90.0, 1, 90.0, 50.0, 1, 50.0), ("WS3", 300.0, 3, 100.0, 30.0, 3, 10.0)
    }
    reports = last_records(published_records(spark, out, "station_averages"))
    assert dict(map(tuple, reports.collect()))["WS1"].startswith("WS1 : Temperature moyenne = 111.0 F")


def test_malformed_payloads_reach_the_quarantine(spark, scratch):
    """Payloads are broken on purpose."""
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    payloads = [b'{"station":"S\n1","temperature":1}', b"{'station':'S1'}", b'{"station":"S\t1"}', b'{"station":"S1"}']
    rows = [(i, 0, datetime(2024, 1, 1), None, bytearray(p)) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, SCHEMAS[PAYLOAD_TOPIC]).write.parquet(os.path.join(tables, "reading_payloads.parquet"))
    jobs.await_all(jobs.start_payload_means(spark, tables, out))
    assert _rows(spark.read.parquet(os.path.join(out, "quarantine")), ["pos", "reason"]) == [(i, "malformed") for i in range(3)]
    assert [r.station for r in jobs.payload_means_output(spark, out).collect()] == ["S1"]


def test_jobs_publish_records_to_any_sink(spark, odd_dir, scratch):
    published = {}

    def record(records, output, mode):
        assert records.columns == ["key", "value"]
        rows = published.setdefault(output, [])
        return records.writeStream.foreachBatch(lambda batch, _: rows.extend(map(tuple, batch.collect())))

    starters = (jobs.start_text_cleaner, jobs.start_weather_analyzer, jobs.start_click_counter,
                jobs.start_click_ingest, jobs.start_payload_means)
    for i, start in enumerate(starters):
        jobs.await_all(start(spark, odd_dir, os.path.join(scratch, str(i)), sink=record))

    routed = text_ops.routed_output(text_ops.classify(read_table(spark, odd_dir, TEXT_TOPIC)))
    for output, route in (("clean", "clean"), ("dead-letter", "dead_letter")):
        assert sorted(published[output], key=repr) == _rows(routed.where(F.col("route") == route), ["key", "value"])
    counts = click_ops.click_counts(read_table(spark, odd_dir, CLICK_TOPIC))
    assert sorted(published["click_counts"]) == sorted((r.key, str(r["count"])) for r in counts.collect())
    means = readings.station_means(readings.hot_fahrenheit(read_table(spark, odd_dir, WEATHER_TOPIC)))
    assert sorted(k for k, _ in published["station_averages"]) == sorted(r.station for r in means.collect())
    assert all(v.startswith(f"{k} : ") for k, v in published["station_averages"])
    assert len(published["clicks"]) == read_table(spark, odd_dir, "click_submissions").count()
    assert published["station_means"]


def test_records_of_several_partitions_get_one_order(spark):
    from keyflow.sources.kafka import in_topic_order

    records = spark.sql(
        "select * from values (0L, 1, timestamp'2024-01-01 00:00:02', 'c'), (0L, 0, timestamp'2024-01-01 00:00:01', 'a'),"
        " (1L, 0, timestamp'2024-01-01 00:00:02', 'b') as t(pos, partition_id, ts, key)"
    )
    assert {r.key: r.pos for r in in_topic_order(records).collect()} == {"a": 0, "b": 1, "c": 2}
