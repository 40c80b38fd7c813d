"""Bulletins against exact fractions, whatever the order, the copies and the batches."""

from __future__ import annotations

import math
import os
import random
import struct
import subprocess
import sys
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from keyflow.operators import readings
from keyflow.operators.exact_means import digits, mean_of_digits
from keyflow.sources.topics import SCHEMAS, WEATHER_TOPIC, read_table
from keyflow.streaming import bulletins, jobs
from keyflow.streaming.once import CHANGELOGS


def mean(values):
    special = [v for v in values if not math.isfinite(v)]
    return sum(special) if special else float(sum(map(Fraction, values)) / len(values))


def expected(rows):
    """Bulletins of ``pos, ts, station, celsius, humidity`` rows."""
    days = defaultdict(list)
    for _, ts, station, celsius, humidity in {r[0]: r for r in rows}.values():
        if celsius > 30:
            days[ts.date(), station].append((celsius * 1.8 + 32.0, humidity))
    return {
        key: (len(found), max(t for t, _ in found), mean([t for t, _ in found]), mean([h for _, h in found]))
        for key, found in days.items()
    }


def bits(rows):
    return {(r.day, r.station): (r.readings, *map(_bits, r[3:])) for r in rows}


def _bits(value):
    return "nan" if math.isnan(value) else struct.pack("d", value + 0.0)


def _same(found, wanted):
    assert bits(found) == {k: (n, *map(_bits, v)) for k, (n, *v) in wanted.items()}


def test_digits_hold_any_double(spark):
    pick = random.Random(1)
    values = [struct.unpack("d", pick.randbytes(8))[0] for _ in range(2000)]
    values = [v for v in values if math.isfinite(v)] + [0.0, -0.0, 5e-324, -1.7976931348623157e308, 2.0**32, 2.0**-500, 1.0]
    table = spark.createDataFrame([(v,) for v in values], "v double").select("v", digits(F.col("v")).alias("d"))
    for r in table.collect():
        assert sum(Fraction(d.digit) * Fraction(2) ** (32 * d.place) for d in r.d) == Fraction(r.v)


def test_bulletins_do_not_depend_on_order_copies_or_batches(spark, tmp_path):
    """Readings are made up for the test, with very large and very small ones mixed."""
    pick = random.Random(2)
    start = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
    celsius = [30.1, 31.7, 1e300, 3e15, 45.3, 99.99, math.inf, 30.0]
    humidity = [0.1, 1e-300, 1e16, -1e16, 55.5, 1e308, 5e-324, math.nan, math.inf, -math.inf, -0.0]
    rows = []
    for pos in range(600):
        station = pick.choice(["", "WS1", "WS2", "WS3", "WS4"])
        hum = pick.choice(humidity if station == "WS4" else humidity[:6])
        hot = pick.choice(celsius if station == "WS3" else celsius[:6])
        rows.append((pos, start + timedelta(hours=pick.randint(0, 60)), station, hot, hum))
    results = []
    for parts in (1, 3, 7):
        delivered = rows + pick.choices(rows, k=200)
        pick.shuffle(delivered)
        tables, out = f"{tmp_path}/{parts}", f"{tmp_path}/out-{parts}"
        since = 0
        for i in range(parts):
            some = [(p, p % 3, ts, None, f"{s},{c!r},{h!r}".replace("inf", "Infinity").replace("nan", "NaN"))
                    for p, ts, s, c, h in delivered[i::parts]]
            chunk = spark.createDataFrame(some, SCHEMAS[WEATHER_TOPIC]).coalesce(1)
            chunk.write.mode("append").parquet(f"{tables}/weather_lines.parquet")
            jobs.await_all(bulletins.start_daily_readings(spark, tables, out))
            since = bulletins.publish_changed(spark, out, since)
        assert bulletins.publish_changed(spark, out, since) == since
        found = bulletins.current_bulletins(spark, out).collect()
        _same(found, expected(rows))
        last = {}
        for r in sorted(spark.read.parquet(f"{out}/bulletins").collect(), key=lambda r: r.batch_id):
            last[r.day, r.station] = r[:6]
        assert {k: v[2] for k, v in last.items()} == {(r.day, r.station): r.readings for r in found}


def test_means_are_rounded_where_the_library_is_not_installed(tmp_path):
    """As on executors that have Spark and pandas only."""
    task = tmp_path / "task"
    task.write_bytes(cloudpickle.dumps(mean_of_digits.func))
    code = (
        "import pickle, sys, pandas as pd; mean = pickle.load(open('task', 'rb'));"
        "print(mean(pd.Series([[0]]), pd.Series([[3]]), pd.Series([2]))[0], 'keyflow' in sys.modules)"
    )
    # -I leaves out PYTHONPATH and the working folder.
    run = subprocess.run([sys.executable, "-I", "-c", code], cwd=tmp_path, capture_output=True, text=True)
    assert run.stdout.split() == ["1.5", "False"], run.stderr


def test_bulletins_in_a_session_that_saves_no_changes_of_state(spark, tmp_path):
    """Spark's default for RocksDB. The readings are made up for the test."""
    noon = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
    rows = [(pos, noon, "WS1", 31.0 + pos, 0.5) for pos in range(3)]
    lines = [(p, 0, ts, None, f"{s},{c!r},{h!r}") for p, ts, s, c, h in rows]
    spark.createDataFrame(lines, SCHEMAS[WEATHER_TOPIC]).write.parquet(f"{tmp_path}/weather_lines.parquet")
    before = spark.conf.get(CHANGELOGS)
    spark.conf.set(CHANGELOGS, "false")
    try:
        found = bulletins.weather_daily_bulletin_job(spark, str(tmp_path)).collect()
        assert spark.conf.get(CHANGELOGS) == "false"
    finally:
        spark.conf.set(CHANGELOGS, before)
    _same(found, expected(rows))


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_bulletins_of_the_topic(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    parsed = readings.parse_lines(read_table(spark, folder, WEATHER_TOPIC), keep=["pos", "ts"]).where("reject IS NULL")
    rows = parsed.select("pos", F.unix_micros("ts").alias("ts"), "station", "celsius", "humidity").collect()
    epoch = datetime(1970, 1, 1)
    wanted = expected([(r.pos, epoch + timedelta(microseconds=r.ts), *r[2:]) for r in rows])
    _same(bulletins.weather_daily_bulletin_job(spark, folder).collect(), wanted)
