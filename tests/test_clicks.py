"""Click counting, state queries, ranking and the approximate reports."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from keyflow.operators import clicks as ops
from keyflow.operators import state as state_ops
from keyflow.operators.ordering import global_rank
from keyflow.sources.topics import CLICK_TOPIC, read_table

# Two made-up micro-batches of (key, value): null keys and values, a user literally
# named totalClicks, and keys that differ only by case.
BATCH_1 = [("user-2", "click"), ("user-2", "click"), ("user-10", "click"), (None, "click"), ("user-2", None)]
BATCH_2 = [("user-2", "other"), ("totalClicks", "click"), ("Zoe", "click")]


@pytest.fixture(scope="module")
def events(spark):
    rows = [(i, k, v) for i, (k, v) in enumerate(BATCH_1 + BATCH_2)]
    return spark.createDataFrame(rows, "pos bigint, key string, value string")


def test_counts_after_both_batches(events):
    got = {(r.scope, r.key): r["count"] for r in ops.click_counts(events).collect()}
    assert got == {
        ("user", "user-2"): 3,
        ("user", "user-10"): 1,
        ("user", "totalClicks"): 1,
        ("user", "Zoe"): 1,
        ("global", "totalClicks"): 7,
    }
    text = {(r.scope, r.key): r.value for r in ops.click_counts_text(ops.click_counts(events)).collect()}
    assert text[("global", "totalClicks")] == "7"


def test_global_count_equals_user_counts_plus_null_keys(events):
    r = ops.reconciliation(events).first()
    assert r.global_clicks == r.user_clicks + r.null_key_clicks
    assert r.rows == r.global_clicks + r.null_value_rows
    assert (r.users, r.reserved_key_clicks) == (4, 1)


def test_empty_input_has_no_global_row(spark):
    empty = spark.createDataFrame([], "pos bigint, key string, value string")
    assert ops.click_counts(empty).count() == 0
    assert ops.clicks_total(empty).count() == 0
    assert ops.active_users_approx(empty).first().active_users == 0


def test_changelogs_end_at_the_counts(events):
    user_log = ops.click_changelog(events, bucket_width=2).collect()
    last = {}
    for r in sorted(user_log, key=lambda r: r.pos):
        last[r.key] = r["count"]
    assert last == {r.key: r.clicks for r in ops.clicks_per_user(events).collect()}
    totals = sorted(r.total for r in ops.global_click_changelog(events, bucket_width=3).collect())
    assert totals == list(range(1, 8))


def test_ingest_trims_and_defaults(spark):
    # Made-up raw submissions: padded ids, null, blank and no-break space.
    subs = spark.createDataFrame(
        [(1, " u1 "), (2, None), (3, ""), (4, "\t\n"), (5, " u2"), (6, "anonymous")],
        "request_id bigint, user_param string",
    ).withColumn("received_at", F.current_timestamp())
    got = {r.request_id: (r.key, r.value) for r in ops.ingest_submissions(subs).collect()}
    assert got == {
        1: ("u1", "click"),
        2: ("anonymous", "click"),
        3: ("", "click"),
        4: ("", "click"),
        5: (" u2", "click"),
        6: ("anonymous", "click"),
    }
    counts = {r.key: r.clicks for r in ops.submission_click_counts(subs).collect()}
    assert counts["anonymous"] == 2 and counts[""] == 2


def test_saved_state_queries(spark):
    saved = spark.createDataFrame(
        [
            ("user-2", "user-clicks-store", 3),
            ("user-10", "user-clicks-store", 1),
            ("Zoe", "user-clicks-store", 1),
            ("alice", "user-clicks-store", 4),
            ("Bob", "user-clicks-store", 2),
            ("totalClicks", "user-clicks-store", 1),
            ("totalClicks", "global-clicks-store", 12),
        ],
        "key string, store string, count bigint",
    )
    assert state_ops.global_count_lookup(saved).first().total_clicks == 12
    assert state_ops.active_user_count(saved).first().active_users == 5
    assert state_ops.user_store(saved).count() == 6
    order = [r.key for r in sorted(state_ops.users_sorted(saved).collect(), key=lambda r: r.position)]
    assert order == ["alice", "Bob", "user-10", "user-2", "Zoe"]
    empty = saved.where("false")
    assert state_ops.global_count_lookup(empty).first().total_clicks == 0
    assert state_ops.active_user_count(empty).first().active_users == 0


def test_resume_adds_new_counts(spark, events):
    saved = spark.createDataFrame(
        [("user-2", "user-clicks-store", 10), ("old", "user-clicks-store", 5), ("totalClicks", "global-clicks-store", 100)],
        "key string, store string, count bigint",
    )
    got = {(r.scope, r.key): r["count"] for r in state_ops.resume_click_counts(saved, events).collect()}
    assert got[("user", "user-2")] == 13
    assert got[("user", "old")] == 5
    assert got[("global", "totalClicks")] == 107
    assert got[("user", "totalClicks")] == 1


def test_global_rank_spans_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("v"), F.col("id").cast("string").alias("s")
    )
    ranked = global_rank(df.repartition(5), [F.col("v")], "r").collect()
    assert sorted((r.r, r.v) for r in ranked) == [(i + 1, i) for i in range(5000)]


def test_top_clickers_orders_ties_by_key(spark):
    rows = [(i, k, "click") for i, k in enumerate(["b", "a", "b", "a", "c", "totalClicks", "totalClicks", "totalClicks"])]
    df = spark.createDataFrame(rows, "pos bigint, key string, value string")
    got = [(r.rank, r.key, r.clicks) for r in ops.top_clickers(df, k=2).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


@pytest.fixture(scope="module")
def topic(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), CLICK_TOPIC)


def test_heavy_hitters_against_exact_counts(topic):
    rows = topic.select("key", "value").collect()
    exact = collections.Counter(r.key for r in rows if r.key is not None and r.value is not None)
    n = sum(exact.values())
    got = {r.key: r.est_clicks for r in ops.heavy_hitters(topic).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * n and est <= n


def test_active_users_within_five_percent(topic):
    rows = topic.select("key", "value").collect()
    exact = len({r.key for r in rows if r.key is not None and r.value is not None and r.key != "totalClicks"})
    est = ops.active_users_approx(topic).first().active_users
    assert abs(est - exact) <= 0.05 * exact


def test_resume_guard_refuses_torn_state(spark, tmp_path):
    good = spark.createDataFrame(
        [("S1", 10.0, 2, 5.0, 4.0, 2, 2.0), ("S2", float("nan"), 1, float("nan"), 1.0, 1, 1.0)],
        "station string, temp_sum double, temp_count bigint, temp_average double, "
        "humidity_sum double, humidity_count bigint, humidity_average double",
    )
    assert state_ops.require_consistent_station_state(good) is good
    torn = good.union(
        spark.createDataFrame(
            [("S3", 10.0, 2, 4.0, 4.0, 2, 2.0), ("S4", 10.0, 2, 5.0, 4.0, 3, 2.0)], good.schema
        )
    )
    problems = {r.station: r.problem for r in state_ops.validate_station_state(torn).collect()}
    assert problems == {"S3": "temp_average", "S4": "count_mismatch"}
    with pytest.raises(state_ops.InconsistentStateError):
        state_ops.require_consistent_station_state(torn)
    path = str(tmp_path / "state")
    state_ops.save_state(good, path)
    with pytest.raises(AnalysisException):  # a snapshot is never written over
        state_ops.save_state(good, path)
    assert spark.read.parquet(path).count() == 2


def test_validation_survives_zero_counts(spark):
    torn = spark.createDataFrame(
        [("S0", 0.0, 0, 0.0, 0.0, 0, 0.0), ("S5", 5.0, 1, 5.0, 1.0, 0, 1.0)],
        "station string, temp_sum double, temp_count bigint, temp_average double, "
        "humidity_sum double, humidity_count bigint, humidity_average double",
    )
    problems = {r.station: r.problem for r in state_ops.validate_station_state(torn).collect()}
    assert problems == {"S0": "bad_count", "S5": "count_mismatch"}


def test_rank_queries_on_empty_state(spark):
    empty = spark.createDataFrame([], "key string, store string, count bigint")
    assert state_ops.users_sorted(empty).count() == 0
    counts = spark.createDataFrame([], "scope string, key string, count bigint")
    assert state_ops.dashboard_snapshot(counts).count() == 0


def test_reconciliation_of_empty_topic(spark):
    empty = spark.createDataFrame([], "pos bigint, key string, value string")
    assert tuple(ops.reconciliation(empty).first()) == (0, 0, 0, 0, 0, 0, 0)


def test_global_changelog_from_saved_total(spark, events):
    saved = spark.createDataFrame([(100,)], "total bigint")
    for width in (1, 3, 1 << 20):
        totals = sorted(r.total for r in ops.global_click_changelog_from(saved, events, width).collect())
        assert totals == list(range(101, 108))
    none = saved.where("false")
    assert sorted(r.total for r in ops.global_click_changelog_from(none, events).collect()) == list(range(1, 8))


def test_drop_redelivered_keeps_one_row_per_position(topic):
    from keyflow.operators.delivery import drop_redelivered

    records = topic.select("partition_id", "pos", "key", "value")
    expected = sorted(set(map(tuple, records.collect())), key=repr)
    got = sorted(map(tuple, drop_redelivered(records).collect()), key=repr)
    assert got == expected
    assert len({r[:2] for r in got}) == len(got)


def test_equal_positions_of_two_partitions_are_different_records(spark):
    rows = [(0, 1, "a", "click"), (1, 1, "b", "click"), (1, 1, "b", "click"), (0, 2, "a", "click")]
    events = spark.createDataFrame(rows, "partition_id int, pos bigint, key string, value string")
    counts = {(r.scope, r.key): r["count"] for r in ops.exactly_once_counts(events).collect()}
    assert counts == {("user", "a"): 2, ("user", "b"): 1, ("global", "totalClicks"): 3}


def test_resuming_twice_keeps_users_without_clicks(spark):
    saved = spark.createDataFrame(
        [("a", "user-clicks-store", 0), ("b", "user-clicks-store", 2), ("totalClicks", "global-clicks-store", 2)],
        "key string, store string, count bigint",
    )
    events = spark.createDataFrame([(1, "b", "click")], "pos bigint, key string, value string")
    once = state_ops.resume_click_counts(saved, events)
    twice = state_ops.resume_click_counts(state_ops.saved_counts(once), events)
    for resumed, b, total in ((once, 3, 3), (twice, 4, 4)):
        counts = {(r.scope, r.key): r["count"] for r in resumed.collect()}
        assert counts == {("user", "a"): 0, ("user", "b"): b, ("global", "totalClicks"): total}


def test_means_that_are_not_finite_agree_only_with_themselves(spark):
    nan, inf = float("nan"), float("inf")
    cases = [(4.0, nan), (4.0, inf), (inf, 2.0), (nan, 2.0), (inf, -inf), (inf, inf), (nan, nan), (4.0, 2.0)]
    rows = [(f"S{i}", s, 2, a, 4.0, 2, 2.0) for i, (s, a) in enumerate(cases)]
    saved = spark.createDataFrame(
        rows,
        "station string, temp_sum double, temp_count bigint, temp_average double,"
        " humidity_sum double, humidity_count bigint, humidity_average double",
    )
    bad = {r.station for r in state_ops.validate_station_state(saved).collect()}
    assert bad == {"S0", "S1", "S2", "S3", "S4"}


def test_heavy_keys_beyond_the_broadcast_limit_are_still_split(spark):
    from keyflow.operators.running import running_totals

    rows = [(i, "hot" if i % 3 else f"u{i % 5}") for i in range(60)]
    events = spark.createDataFrame(rows, "pos bigint, key string")
    start = spark.createDataFrame([("hot", 10)], "key string, n bigint")
    running = running_totals(
        events, ["key"], "pos", count_name="n", bucket_width=8, max_broadcast_keys=0, initial=start
    )
    seen = {"hot": 10}
    for r in sorted(running.collect()):
        seen[r.key] = seen.get(r.key, 0) + 1
        assert r.n == seen[r.key]
    plan = running._jdf.queryExecution().toString()
    assert "Window [count" in plan and "_order_bucket" in plan


def test_looking_up_one_user_reads_one_file(spark, tmp_path):
    users = spark.range(40_000).selectExpr("concat('user-', id) AS key", "'user-clicks-store' AS store", "id AS count")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        state_ops.save_state(users.repartition(8), f"{tmp_path}/state", lookup="key")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    saved = spark.read.parquet(f"{tmp_path}/state")
    files = len(saved.inputFiles())
    assert files == 8
    for user, count in (("user-31234", 31234), ("user-0", 0), ("nobody", 0), ("user-31234x", 0)):
        assert state_ops.user_count_lookup(saved, user).first()["count"] == count

    def rows_read(user):
        found = saved.where(F.col("key") == user)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan()
        scan = plan.collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < rows_read("user-31234") < 2 * 40_000 / files
    assert rows_read("user-31234x") == 0  # within the range of a file, but not in its filter
