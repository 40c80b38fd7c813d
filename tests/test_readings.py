"""Weather operators: parsing, threshold, conversion, means and report lines."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keyflow.operators import readings as ops
from keyflow.operators.running import running_totals

# Made-up lines, many deliberately malformed: raw line -> parsed
# (station, celsius, humidity) or the reject class.
PARSE_CASES = [
    (" S1 , 31.5 , 40 ", ("S1", 31.5, 40.0)),
    ("S1,30.0,40", ("S1", 30.0, 40.0)),
    ("S1,31,40,,", ("S1", 31.0, 40.0)),
    (",31,40", ("", 31.0, 40.0)),
    ("S1,3.2e1,-5", ("S1", 32.0, -5.0)),
    ("S1,32d,40F", ("S1", 32.0, 40.0)),
    ("S1,0x1p5,.5", ("S1", 32.0, 0.5)),
    ("S1,NaN,40", ("S1", math.nan, 40.0)),
    ("S1,31,NaN", ("S1", 31.0, math.nan)),
    ("S1,Infinity,40", ("S1", math.inf, 40.0)),
    ("S1,-Infinity,40", ("S1", -math.inf, 40.0)),
    ("S1,+31,5.", ("S1", 31.0, 5.0)),
    (None, "empty"),
    ("  ", "empty"),
    ("\t\x01", "empty"),
    ("S1,31", "field_count"),
    ("S1,31,", "field_count"),
    (",,,", "field_count"),
    ("S1,31,40, ", "field_count"),
    ("S1,31,40,x", "field_count"),
    ('"a,b",31,40', "field_count"),
    ("S1;31;40", "field_count"),
    ("S1,,40", "bad_number"),
    ("S1,inf,40", "bad_number"),
    ("S1,31,nan", "bad_number"),
    ("S1,INFINITY,40", "bad_number"),
    ("S1,n/a,40", "bad_number"),
    ("S1,31.5C,40", "bad_number"),
    ("station,temperature,humidity", "bad_number"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, None, v) for i, (v, _) in enumerate(PARSE_CASES)]
    return spark.createDataFrame(rows, "pos bigint, key string, value string")


def _same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_parse_and_reject_classes(lines):
    got = {r.pos: r for r in ops.parse_lines(lines).collect()}
    for i, (_, expected) in enumerate(PARSE_CASES):
        r = got[i]
        if isinstance(expected, str):
            assert r.reject == expected, PARSE_CASES[i]
            assert r.station is None
        else:
            assert r.reject is None, PARSE_CASES[i]
            assert all(_same(x, y) for x, y in zip((r.station, r.celsius, r.humidity), expected))


def test_parsed_plus_rejected_is_input(lines):
    assert ops.parse(lines).count() + ops.malformed(lines).count() == len(PARSE_CASES)


def test_threshold_is_strict_and_skips_nan(lines):
    hot = {r.pos for r in ops.hot_readings(ops.parse(lines)).collect()}
    expected = {
        i
        for i, (_, e) in enumerate(PARSE_CASES)
        if not isinstance(e, str) and e[1] > 30.0 and not math.isnan(e[1])
    }
    assert hot == expected


def test_published_sample(spark):
    sample = ["Station1,32.0,70", "Station2,35.0,50", "Station2,40.0,45", "Station1,28.0,60"]
    lines = spark.createDataFrame(list(enumerate(sample)), "pos bigint, value string").withColumn(
        "key", F.lit(None).cast("string")
    )
    means = ops.station_means(ops.hot_fahrenheit(lines))
    report = {r.key: r.value for r in ops.report_lines(means).collect()}
    assert report == {
        "Station1": "Station1 : Temperature moyenne = 89.6 F , Humidite moyenne = 70.0 %",
        "Station2": "Station2 : Temperature moyenne = 99.5 F , Humidite moyenne = 47.5 %",
    }
    changelog = ops.station_changelog(ops.hot_fahrenheit(lines), bucket_width=1).collect()
    assert sorted((r.pos, r.report) for r in changelog) == [
        (0, "Station1 : Temperature moyenne = 89.6 F , Humidite moyenne = 70.0 %"),
        (1, "Station2 : Temperature moyenne = 95.0 F , Humidite moyenne = 50.0 %"),
        (2, "Station2 : Temperature moyenne = 99.5 F , Humidite moyenne = 47.5 %"),
    ]


def test_report_rounds_half_up_and_prints_specials(spark):
    df = spark.createDataFrame(
        [("S", 47.25, 47.25), ("T", math.nan, math.inf), ("U", -3.0, -math.inf)],
        "station string, temp_average double, humidity_average double",
    )
    got = {r.key: r.value for r in ops.report_lines(df).collect()}
    assert got["S"] == "S : Temperature moyenne = 47.3 F , Humidite moyenne = 47.3 %"
    assert got["T"] == "T : Temperature moyenne = NaN F , Humidite moyenne = Infinity %"
    assert got["U"] == "U : Temperature moyenne = -3.0 F , Humidite moyenne = -Infinity %"


def test_nan_humidity_poisons_the_mean(spark):
    lines = spark.createDataFrame(
        [(1, None, "S1,31,NaN"), (2, None, "S1,32,40"), (3, None, "S2,33,40")],
        "pos bigint, key string, value string",
    )
    means = {r.station: r for r in ops.station_means(ops.hot_fahrenheit(lines)).collect()}
    assert math.isnan(means["S1"].humidity_average)
    assert means["S1"].temp_count == 2
    assert means["S2"].humidity_average == 40.0


def test_running_totals_match_brute_force(spark):
    # Made-up keyed rows with a hot key, ties on pos and sparse positions.
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{i % 7}"
        rows.append((key, (i * 7) % 1000, float(i % 11)))
        if i % 50 == 0:
            rows.append((key, (i * 7) % 1000, float(i % 11)))
    df = spark.createDataFrame(rows, "k string, pos bigint, x double")
    for width in (1, 13, 25, 1 << 20):
        got = running_totals(df, ["k"], "pos", "n", {"s": F.col("x")}, bucket_width=width).collect()
        expected = []
        for key in {r[0] for r in rows}:
            mine = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
            total = 0.0
            for n, r in enumerate(mine, start=1):
                total += r[2]
                expected.append((key, r[1], n, total))
        assert sorted((r.k, r.pos, r.n, r.s) for r in got) == sorted(expected)


def test_running_totals_from_initial_values(spark):
    # Made-up rows: one hot key, a few cold ones, a key with no saved start.
    rows = [("hot" if i % 3 else f"k{i % 5}", (i * 11) % 700, float(i % 7)) for i in range(300)]
    rows += [("fresh", 5, 2.0), ("fresh", 9, 3.0)]
    initial_rows = [("hot", 100, 1000.0), ("k0", 3, 7.5), ("k1", 1, float("nan")), ("unused", 9, 9.0)]
    df = spark.createDataFrame(rows, "k string, pos bigint, x double")
    initial = spark.createDataFrame(initial_rows, "k string, n bigint, s double")
    start = {k: (n, s) for k, n, s in initial_rows}
    for width in (1, 13, 25, 1 << 20):
        got = running_totals(
            df, ["k"], "pos", "n", {"s": F.col("x")}, bucket_width=width, initial=initial
        ).collect()
        expected = []
        for key in {r[0] for r in rows}:
            n0, s0 = start.get(key, (0, 0.0))
            total = s0
            for n, r in enumerate(sorted((r for r in rows if r[0] == key), key=lambda r: r[1]), 1):
                total += r[2]
                expected.append((key, r[1], n0 + n, total))
        got_rows = sorted((r.k, r.pos, r.n, r.s) for r in got)
        assert len(got_rows) == len(expected)
        for a, b in zip(got_rows, sorted(expected)):
            assert a[:3] == b[:3]
            assert (math.isnan(a[3]) and math.isnan(b[3])) or a[3] == pytest.approx(b[3])


def test_stage_counts_of_empty_topic(spark):
    empty = spark.createDataFrame([], "pos bigint, key string, value string")
    got = {r.stage: r.records for r in ops.stage_counts(empty).collect()}
    assert got == dict.fromkeys(
        [
            "read",
            "rejected_empty",
            "rejected_field_count",
            "rejected_bad_number",
            "parsed",
            "hot",
            "not_hot",
            "stations",
        ],
        0,
    )
