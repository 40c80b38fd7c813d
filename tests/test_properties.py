"""Property tests: generated inputs checked against plain statements of the rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators import clicks as click_ops
from keyflow.operators import readings
from keyflow.operators import text as text_ops

# Characters for generated text: ASCII letters and controls, whitespace of
# every kind, the forbidden words' letters, and non-ASCII letters whose
# upper-casing changes length or is easy to get wrong.
TEXT_ALPHABET = list("abcxhkpsmHACKSPAMX ") + [
    "\t", "\n", "\r", "\x0b", "\x0c", "\x00", "\x01", "\x1f",
    " ", "​", "ß", "ﬁ", "é", "Σ", "😀",
]
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def python_normalize(v):
    s = "" if v is None else v
    s = s.strip("".join(chr(c) for c in range(0x21)))
    s = re.sub(r"[ \t\n\x0b\x0c\r]+", " ", s)
    return s.upper()


def python_reason(n):
    if n == "":
        return "empty"
    if len(n.encode("utf-16-le")) // 2 > 100:
        return "too_long"
    for w in ("HACK", "SPAM", "XXX"):
        if w in n:
            return "forbidden:" + w
    return None


messages = st.lists(
    st.one_of(st.none(), st.text(alphabet=TEXT_ALPHABET, max_size=120)), min_size=1, max_size=40
)


@SETTINGS
@given(messages)
def test_text_rules(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "pos bigint, value string").withColumn(
        "key", F.lit(None).cast("string")
    )
    got = {r.pos: (r.normalized, r.reason, r.route) for r in text_ops.classify(df).collect()}
    assert len(got) == len(values)
    for i, v in enumerate(values):
        n = python_normalize(v)
        reason = python_reason(n)
        assert got[i] == (n, reason, "clean" if reason is None else "dead_letter"), repr(v)
    # Input case and the length of whitespace runs never change the route.
    varied = df.withColumn("value", F.regexp_replace(F.lower("value"), " ", "  \t"))
    again = {r.pos: r.route for r in text_ops.routes(varied).collect()}
    assert again == {i: g[2] for i, g in got.items()}


number_text = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["NaN", "-Infinity", "+31", "3.2e1", "32d", "0x1p5", ".5", "5.", "inf", "nan", "", "n/a", "1,0"]),
)
lines = st.lists(
    st.one_of(
        st.none(),
        st.tuples(st.sampled_from(["S1", " s2 ", "", "WS0000001"]), number_text, number_text).map(
            lambda t: ",".join(t)
        ),
        st.text(alphabet=list("S1,.; \t"), max_size=12),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(lines)
def test_parsed_plus_rejected_is_input_and_hot_is_strict(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "pos bigint, value string").withColumn(
        "key", F.lit(None).cast("string")
    )
    classified = readings.parse_lines(df).collect()
    assert len(classified) == len(values)
    assert all((r.reject is None) == (r.station is not None) for r in classified)
    hot = {r.pos for r in readings.hot_readings(readings.parse(df)).collect()}
    for r in classified:
        is_hot = r.reject is None and not math.isnan(r.celsius) and r.celsius > 30.0
        assert (r.pos in hot) == is_hot


clicks = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["u1", "U1", "u1 ", "", "totalClicks", "anonymous"])),
        st.one_of(st.none(), st.sampled_from(["click", "other", ""])),
    ),
    max_size=40,
)


@SETTINGS
@given(clicks)
def test_global_count_is_users_plus_null_keys(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "pos bigint, key string, value string")
    counts = {(r.scope, r.key): r["count"] for r in click_ops.click_counts(df).collect()}
    users = sum(c for (scope, _), c in counts.items() if scope == "user")
    null_key = sum(1 for k, v in rows if k is None and v is not None)
    assert counts.get(("global", "totalClicks"), 0) == users + null_key
    for (scope, key), c in counts.items():
        if scope == "user":
            assert c == sum(1 for k, v in rows if k == key and v is not None)


_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?", re.ASCII)
_HEX = re.compile(r"[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+[fFdD]?", re.ASCII)
_SPECIAL = re.compile(r"[+-]?(NaN|Infinity)")


def python_jvm_double(text):
    """The JVM floating-literal grammar, stated directly."""
    if _SPECIAL.fullmatch(text):
        return float(text.replace("Infinity", "inf").replace("NaN", "nan"))
    if _DECIMAL.fullmatch(text):
        return float(text.rstrip("fFdD"))
    if _HEX.fullmatch(text):
        body = text.rstrip("fFdD")
        sign = -1.0 if body.startswith("-") else 1.0
        return sign * float.fromhex(body.lstrip("+-"))
    return None


number_like = st.one_of(
    st.text(alphabet=list("0123456789.eE+-xXpPfFdDaA_ ,") + ["٣", "０"], max_size=10),
    st.sampled_from(["NaN", "-NaN", "+Infinity", "Infinity", "inf", "INF", "nan", "Infinityd", "0x1p5", "0x.8p1"]),
    st.floats().map(repr),
)


@SETTINGS
@given(st.lists(number_like, min_size=1, max_size=60))
def test_number_parsing_follows_the_jvm_grammar(spark, texts):
    from keyflow.functions.numbers import parse_jvm_double
    from keyflow.functions.text import strip_controls

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_jvm_double(strip_controls(F.col("t"))).alias("v")).collect()}
    for i, t in enumerate(texts):
        expected = python_jvm_double(t.strip("".join(chr(c) for c in range(0x21))))
        value = got[i]
        if expected is None:
            assert value is None, repr(t)
        elif math.isnan(expected):
            assert value is not None and math.isnan(value), repr(t)
        else:
            assert value == expected, repr(t)
