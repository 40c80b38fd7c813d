"""Sessions, moving means, delivery reports and repaired snapshots on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from keyflow.operators import activity, delivery, readings, state
from keyflow.sources.topics import CLICK_TOPIC, SCHEMAS, STATION_CHECKPOINT
from keyflow.streaming import jobs

START = dt.datetime(2024, 3, 1, 10, 0)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def clicks(spark, rows):
    """Click records of (key, minutes after the start)."""
    records = [(i, 0, at(minutes), key, "click") for i, (key, minutes) in enumerate(rows)]
    return spark.createDataFrame(records, SCHEMAS[CLICK_TOPIC])


def found_sessions(df):
    return sorted(
        (r.key, (r.session_start - START).total_seconds() / 60, (r.session_end - START).total_seconds() / 60, r.clicks)
        for r in df.collect()
    )


def test_a_pause_of_exactly_the_limit_goes_on_and_a_longer_one_does_not(spark):
    rows = [("a", 5), ("a", 35), ("a", 65), ("a", 95.001), ("", 0), ("a", 5), (None, 3)]
    result = found_sessions(activity.sessions(activity.session_slices(clicks(spark, rows))))
    assert result == [("", 0, 0, 1), ("a", 5, 65, 4), ("a", pytest.approx(95.001), pytest.approx(95.001), 1)]


def test_a_late_click_joins_two_sessions_after_a_restart(spark, tmp_path):
    topic, out = str(tmp_path / f"{CLICK_TOPIC}.parquet"), str(tmp_path / "out")
    clicks(spark, [("a", 0), ("a", 50)]).write.parquet(topic)
    jobs.await_all(jobs.start_click_sessions(spark, str(tmp_path), out))
    assert found_sessions(jobs.click_sessions_output(spark, out)) == [("a", 0, 0, 1), ("a", 50, 50, 1)]
    clicks(spark, [("a", 25)]).write.mode("append").parquet(topic)
    jobs.await_all(jobs.start_click_sessions(spark, str(tmp_path), out))
    assert found_sessions(jobs.click_sessions_output(spark, out)) == [("a", 0, 50, 3)]


def test_a_nan_reading_leaves_the_moving_mean_with_its_hour(spark):
    rows = [("WS1,40,NaN", at(0)), ("WS1,50,60", at(60)), ("WS1,20,60", at(60)), ("broken", at(0))]
    hourly = readings.hourly_readings(spark.createDataFrame(rows, "value string, ts timestamp"))
    means = {
        (r.window_end - START).total_seconds() / 3600: (r.hot_count, r.temp_average, r.humidity_average)
        for r in readings.moving_means(hourly, hours=2).collect()
    }
    assert sorted(means) == [1, 2, 3]
    assert means[1][:2] == (1, 104.0) and math.isnan(means[1][2])
    assert means[2][:2] == (2, 113.0) and math.isnan(means[2][2])
    assert means[3] == (1, 122.0, 60.0)


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_lateness_does_not_depend_on_the_bucket_width(spark, width):
    minutes = [0, 9, 4, 4, 10, 3, 12]
    positions = [0, 1, 2, 2, 5, 7, 8]
    rows = [("t", 0, p, at(m), p == 2, False) for p, m in zip(positions, minutes)]
    schema = "topic string, partition_id int, pos long, ts timestamp, null_key boolean, null_value boolean"
    report = delivery.delivery_report(spark.createDataFrame(rows, schema), width).collect()
    assert [tuple(r) for r in report] == [("t", 0, 7, 6, 1, 0, 2, 7 * 60 * 1_000_000)]


def test_torn_snapshots_are_repaired_or_refused(spark):
    nan = math.nan
    saved = spark.createDataFrame(
        [
            ("fine", 200.0, 2, 100.0, 80.0, 2, 40.0),
            ("count", 200.0, 2, 100.0, 80.0, 3, 40.0),
            ("mean", 200.0, 2, 90.0, nan, 2, 40.0),
            ("tie", 200.0, 2, 100.0, 90.0, 3, 30.0),
            ("zero", 0.0, 0, 0.0, 0.0, 0, 0.0),
        ],
        SCHEMAS[STATION_CHECKPOINT],
    )
    repaired = state.repair_station_state(saved)
    result = {r.station: (r.status, r.changed) for r in repaired.collect()}
    assert result == {
        "fine": ("ok", ""),
        "count": ("repaired", "humidity_count"),
        "mean": ("repaired", "temp_average,humidity_average"),
        "tie": ("unresolved", ""),
        "zero": ("unresolved", ""),
    }
    changes = {(r.station, r.column): (r.old, r.new) for r in state.station_state_changes(saved, repaired).collect()}
    assert changes[("count", "humidity_count")] == (3.0, 2.0)
    assert changes[("mean", "temp_average")] == (90.0, 100.0)
    assert len(changes) == 3
    with pytest.raises(state.InconsistentStateError):
        state.resumable_station_state(repaired)
    resumable = state.resumable_station_state(repaired.where(F.col("status") != "unresolved"))
    assert state.validate_station_state(resumable).count() == 0
    assert state.repair_station_state(resumable).where("changed <> ''").count() == 0


def test_saved_users_and_the_reserved_key_are_not_new(spark):
    rows = [("a", 0), ("a", 70), ("old", 5), ("totalClicks", 6), (None, 7), ("b", 80), ("", 81)]
    saved = spark.createDataFrame(
        [("old", "user-clicks-store", 0), ("b", "global-clicks-store", 4)], "key string, store string, count long"
    )
    hours = activity.hourly_activity(clicks(spark, rows), saved).orderBy("hour").collect()
    assert [tuple(r)[1:] for r in hours] == [(4, 2, 1), (3, 3, 2)]
