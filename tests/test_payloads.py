"""JSON encoding and strict decoding of readings, checked against Python's json."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from keyflow.functions.formatting import json_record
from keyflow.functions.payloads import decode_reading
from keyflow.operators import payloads as ops
from keyflow.operators import readings
from keyflow.sources.topics import PAYLOAD_TOPIC, WEATHER_TOPIC, read_table

_FIELDS = {"station", "temperature", "humidity"}
_MEASURE_TEXT = ("NaN", "Infinity", "-Infinity")


def _reject_constant(name):
    raise ValueError(name)


def python_decode(raw: bytes | None):
    """Straightforward per-record decoder used as the expected answer."""
    if raw is None or len(raw) == 0:
        return ("null", None, None, None)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return ("error", None, None, None)
    if text.strip(" \t\n\r") == "null":
        return ("null", None, None, None)
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return ("error", None, None, None)
    if not isinstance(obj, dict) or not set(obj) <= _FIELDS:
        return ("error", None, None, None)

    def measure(v):
        if v is None:
            return 0.0
        if isinstance(v, bool):
            raise ValueError
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str) and (v in _MEASURE_TEXT or _is_decimal(v)):
            return float(v)
        raise ValueError

    try:
        t, h = measure(obj.get("temperature")), measure(obj.get("humidity"))
    except ValueError:
        return ("error", None, None, None)
    station = obj.get("station")
    if station is not None and not isinstance(station, str):
        return ("error", None, None, None)
    return ("ok", station, t, h)


def _is_decimal(v: str) -> bool:
    import re

    return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) is not None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


# Payloads made up for the test, several deliberately broken.
EDGE_PAYLOADS = [
    b'{"station":"S\xff","temperature":1}',
    b'\xfe\xff',
    b'{"station":"S1","temperature":1}{"station":"S2"}',
    b'{"station":"S1"} x',
    b'{"station":"S1"},{"station":"S2"}',
    b'{"station":12}',
    b'{"station":true}',
    b'{"station":["x"]}',
    b'{"station":{"a":1}}',
    b'{"station":"S1","temperature":".5","humidity":"+31.5"}',
    b'{"station":"S1","temperature":"031"}',
    b'{"station":"S1","temperature":" 31.5"}',
    b'{"station":"S1","temperature":"31.5\\n"}',
    None,
    b"",
    b"null",
    b" null\n",
    b'{"station":"S1"}',
    b'{"humidity":1,"station":"S1","temperature":2}',
    b'{ "station" : "S1", "temperature" : 88.5, "humidity" : 40 }\n',
    b'{"station":"S1","temperature":"87.5","humidity":"NaN"}',
    b'{"station":"S1","temperature":null,"humidity":null}',
    b'{"station":null,"temperature":1,"humidity":2}',
    b'{"station":"S1","temperature":1,"humidity":2,"pressure":1012}',
    b'{"station":"S1","temperature":"warm","humidity":2}',
    b'{"station":"S1",}',
    b"{bad",
    b"[]",
    b"{}",
    b'{"station":"S1","temperature":1,"temperature":5}',
    b'{"station":"S1","temperature":',
    b'{"station":"S\n1","temperature":1,"humidity":2}',
    b'{"station":"S\t1","temperature":1,"humidity":2}',
    b'{"humidity":2,"station":"S1","temperature":"1\r"}',
    b"{'station':'S1','temperature':1,'humidity':2}",
    b'{"station":\'S1\',"temperature":1,"humidity":2}',
    b'{"station":"it\'s","temperature":1,"humidity":2}',
    b'{"station":"S\\n1","temperature":1,"humidity":2}',
]


def test_decode_edge_payloads(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(EDGE_PAYLOADS)], "pos bigint, value binary")
    got = {r.pos: (r.status, r.station, r.temperature, r.humidity) for r in ops.decode(df).collect()}
    for i, payload in enumerate(EDGE_PAYLOADS):
        expected = python_decode(payload)
        assert all(_same(a, b) for a, b in zip(got[i], expected)), (payload, got[i], expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_on_tables(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    payloads = read_table(spark, tables, PAYLOAD_TOPIC)
    raw = {r.pos: r.value for r in payloads.select("pos", "value").collect()}
    got = ops.decode(payloads).collect()
    assert len(got) == payloads.count()
    for r in got:
        expected = python_decode(None if raw[r.pos] is None else bytes(raw[r.pos]))
        assert all(_same(a, b) for a, b in zip((r.status, r.station, r.temperature, r.humidity), expected)), (
            raw[r.pos],
            r,
        )


def test_encode_round_trips(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    converted = readings.hot_fahrenheit(read_table(spark, tables, WEATHER_TOPIC))
    encoded = readings.encode_readings(converted)
    back = encoded.select(
        "pos", decode_reading(F.col("payload")).alias("r"), "payload"
    ).select("pos", "r.*", "payload")
    original = {r.pos: r for r in converted.collect()}
    for r in back.collect():
        o = original[r.pos]
        assert r.status == "ok"
        assert list(json.loads(r.payload)) == ["station", "temperature", "humidity"]
        assert (r.station, r.temperature) == (o.station, o.temperature_f)
        assert _same(r.humidity, o.humidity)


def test_state_json_field_order_and_values(spark):
    state = spark.createDataFrame(
        [("S\"1", 10.5, 2, 5.25, math.nan, 2, math.nan)],
        "station string, temp_sum double, temp_count bigint, temp_average double, "
        "humidity_sum double, humidity_count bigint, humidity_average double",
    )
    payload = readings.state_json(state).first().payload
    parsed = json.loads(payload)
    assert list(parsed) == [
        "station",
        "tempSum",
        "tempCount",
        "tempAverage",
        "humiditySum",
        "humidityCount",
        "humidityAverage",
    ]
    assert parsed["station"] == 'S"1' and parsed["tempCount"] == 2
    assert parsed["humidityAverage"] == "NaN"


def test_json_record_keeps_nulls(spark):
    df = spark.createDataFrame([(None, 1.0)], "a string, b double")
    assert df.select(json_record(F.col("a"), F.col("b")).alias("j")).first().j == '{"a":null,"b":1.0}'


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(EDGE_PAYLOADS)], "pos bigint, value binary")
    reasons = {r.pos: r.reason for r in ops.quarantine(ops.decode_with_errors(df)).collect()}
    by_payload = {EDGE_PAYLOADS[pos]: reason for pos, reason in reasons.items()}
    assert by_payload[b"{bad"] == "malformed"
    assert by_payload[b"[]"] == "malformed"
    assert by_payload[b'{"station":"S1",}'] == "malformed"
    assert by_payload[b'{"station":"S1","temperature":1,"humidity":2,"pressure":1012}'] == "unknown_field"
    assert by_payload[b'{"station":"S1","temperature":"warm","humidity":2}'] == "not_numeric"
    expected_errors = {i for i, p in enumerate(EDGE_PAYLOADS) if python_decode(p)[0] == "error"}
    assert set(reasons) == expected_errors


def test_state_json_round_trips_on_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    means = readings.station_means(readings.hot_fahrenheit(read_table(spark, tables, WEATHER_TOPIC)))
    expected = {r.station: r for r in means.collect()}
    got = readings.state_json(means).collect()
    assert len(got) == len(expected)
    for r in got:
        doc = json.loads(r.payload)
        e = expected[r.station]
        assert doc["station"] == r.station
        assert doc["tempCount"] == e.temp_count and doc["humidityCount"] == e.humidity_count
        for field, value in (
            ("tempSum", e.temp_sum),
            ("tempAverage", e.temp_average),
            ("humiditySum", e.humidity_sum),
            ("humidityAverage", e.humidity_average),
        ):
            assert _same(float(doc[field]), value)


def test_encode_fixture_reading(spark):
    converted = spark.createDataFrame([(1, "S1", 89.6, 70.0)], "pos bigint, station string, temperature_f double, humidity double")
    payload = readings.encode_readings(converted).first().payload
    assert payload == '{"station":"S1","temperature":89.6,"humidity":70.0}'


def test_serde_hop_preserves_station_means(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    converted = readings.hot_fahrenheit(read_table(spark, tables, WEATHER_TOPIC))
    direct = {r.station: r for r in readings.station_means(converted).collect()}
    payloads = readings.encode_readings(converted).select(
        "pos", F.encode("payload", "UTF-8").alias("value")
    )
    via_json = {r.station: r for r in ops.payload_station_means(ops.decode(payloads)).collect()}
    assert set(via_json) == set(direct)
    for station, r in via_json.items():
        d = direct[station]
        assert r.reading_count == d.temp_count
        assert _same(r.temp_average, d.temp_average) or r.temp_average == pytest.approx(d.temp_average)
        assert _same(r.humidity_average, d.humidity_average) or r.humidity_average == pytest.approx(
            d.humidity_average
        )
