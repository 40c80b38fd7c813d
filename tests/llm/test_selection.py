"""URL verdicts, vector search and mixing on made-up rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from keyflow.llm import mixture, url_filter, vector_search
from tests.llm.odd_rows import documents, prose, texts

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}


def test_url_rules_and_links(spark):
    pages = [
        (1, "http://a.Example.NET/en/x?q#f", "<a href='https://friend.org/'>"),
        (2, "http://b.net", None),
        (3, "https://www.example.com/de/a/b", ""),
        (4, "https://www.example.com/en/", ""),
        (5, "http://friend.org:80/x", None),
        (6, "http://friend.org/y#z", None),
        (7, "http://shady.org", '<A HREF="//c.net/q">'),
        (8, "http://c.net/", None),
        (9, None, None),
        (10, "no scheme", None),
        (11, "http://myexample.com/de/", None),
    ]
    found = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("b.net", "", None, "allow"),
        3: ("www.example.com", "/de/a/b", "example.com/de/", "block"),
        4: ("www.example.com", "/en/", None, "allow"),
        5: ("friend.org:80", "/x", None, "allow"),
        6: ("friend.org", "/y", None, "allow"),
        7: ("shady.org", "", None, "block"),
        8: ("c.net", "/", "net/", "block"),
        9: ("", "", None, "allow"),
        10: ("", "", None, "allow"),
        11: ("myexample.com", "/de/", None, "allow"),
    }
    assert {r.page_id for r in found.where("trust > 0").collect()} == {1, 6}


def test_links_to_blocked_hosts_without_pages(spark):
    pages = [
        (1, "http://shady.org/", "<a href='http://bad.net/x'>"),
        (2, "http://fine.org/", "<a href='http://good.net/'>"),
        (3, "http://other.org/", "<a href='http://www.example.com/de/'>"),
    ]
    rules = RULES | {"good.net/": "allow"}
    found = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_links_count_by_their_share(spark):
    """``liked`` has one bad link among 51 and ``farm`` mostly bad ones; each is linked to by trusted hosts."""
    def links(*hosts):
        return " ".join(f"<a href='http://{h}/'>" for h in hosts)

    pages = [(i, f"http://t{i}.good.net/", links(*["liked.org"] * (i < 19), *["farm.org"] * (i == 30), f"x{i}.org", f"y{i}.org")) for i in range(40)]
    pages += [
        (40, "http://liked.org/", links("bad.net", *(f"o{i}.org" for i in range(50)))),
        (41, "http://farm.org/", links("bad.net", "c.net", "d.net", "e.net", "liked.org")),
        (42, "http://unknown.org/", links("bad.net", *(f"o{i}.org" for i in range(30)))),
        (43, "http://friend-of-farm.org/", links("farm.org")),
        (44, "http://o1.org/", links("o2.org")),
        (45, "http://o2.org/", links("o1.org")),
    ]
    found = url_filter.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), RULES | {"good.net/": "allow"}
    ).where("page_id >= 40").collect()
    assert {r.page_id: r.verdict for r in found} == {40: "allow", 41: "block", 42: "allow", 43: "block", 44: "allow", 45: "allow"}
    by_id = {r.page_id: r for r in found}
    farm = 0.85 * (4 + by_id[40].distrust) / 5
    assert (by_id[40].distrust, by_id[41].distrust) == pytest.approx((0.85 / 51, farm), abs=1e-3)
    assert by_id[43].distrust == pytest.approx(0.85 * farm, abs=1e-3)


def test_rank_equals_power_iteration(spark):
    edges = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "a", 1.0), ("c", "a", 1.0)]
    found = url_filter.personalised_rank(
        spark.createDataFrame(edges, "source string, target string, weight double"),
        spark.createDataFrame([("a",)], "host string"), rounds=5,
    )
    rank = {"a": 0.15}
    for _ in range(5):
        rank = {h: 0.15 * (h == "a") + sum(0.85 * w * rank.get(s, 0) for s, t, w in edges if t == h) for h in "abc"}
    assert {r.host: r["rank"] for r in found.collect()} == pytest.approx(rank)


def test_rank_reaches_hosts_many_links_away(spark):
    edges = [(f"h{i}", f"h{i + 1}", 1.0) for i in range(12)]
    found = url_filter.personalised_rank(
        spark.createDataFrame(edges, "source string, target string, weight double"),
        spark.createDataFrame([("h0",)], "host string"),
    )
    assert {r.host: r["rank"] for r in found.collect()} == pytest.approx({f"h{i}": 0.15 * 0.85**i for i in range(13)})


@pytest.mark.parametrize("spread, block", [(3, 64), (200, 1 << 14), (0, 50)])
def test_search_equals_brute_force(spark, spread, block):
    pick = random.Random(spread)
    rows = [(i, [pick.randint(-spread, spread) for _ in range(6)]) for i in range(700)]
    rows += [(700 + i, [spread] * 6) for i in range(90)]  # ties
    table = spark.createDataFrame(rows + [(None, [1] * 6), (5000, None), (5001, [None] * 6)], "vec_id long, vector array<long>")
    found = vector_search.top_k(table.repartition(3), table.where("vec_id % 50 = 0"), 5, block, 7).collect()
    expected = []
    for q, x in rows:
        if q % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q)[:5]
            expected += [(q, n, i, -s) for n, (s, i) in enumerate(scored, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_search_over_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.5]), (1, [0.25, math.nan]), (2, [-0.001, 1.0]), (3, None)], "vec_id long, e array<float>")
    vectors = table.select("vec_id", vector_search.quantised("e").alias("vector"))
    assert [r.vector for r in vectors.orderBy("vec_id").collect()] == [[256, 128], None, [-1, 256], None]
    assert list(map(tuple, vector_search.top_k(vectors, vectors.where("vec_id = 0")).collect())) == [(0, 1, 2, 32512)]
    assert vector_search.top_k(vectors.where("false"), vectors).count() == 0
    assert vector_search.top_k(vectors, vectors.where("false")).count() == 0


def test_mixture_meets_its_targets(spark):
    pick = random.Random(5)
    rows = [(i, prose(i % 30, pick.randint(5, 60))) for i in range(3000)]
    docs = documents(spark, rows).withColumn("lang", F.when(F.col("doc_id") % 10 == 0, "de").otherwise("en"))
    docs = docs.withColumn("topic", F.when(F.col("doc_id") % 7 == 0, "news").otherwise("other"))
    targets = {"lang": {"de": 0.3, "en": 0.7}, "topic": {"news": 0.4}}
    mixed = mixture.sample_mixture(docs, targets, keep_share=0.4)
    assert mixed.columns == [*[c for c in docs.columns if c != "topic"], "topic", "tokens", "probability", "weight"]
    total = mixed.agg(F.sum(F.col("tokens") * F.col("weight"))).first()[0]
    everything = docs.agg(F.sum(mixture.token_estimate("text"))).first()[0]
    assert total / everything == pytest.approx(0.4, abs=0.05)
    for column, value, share in (("lang", "de", 0.3), ("topic", "news", 0.4)):
        part = mixed.where(F.col(column) == value).agg(F.sum(F.col("tokens") * F.col("weight"))).first()[0]
        assert part / total == pytest.approx(share, abs=0.04)
    assert mixed.exceptAll(mixture.sample_mixture(docs, targets, keep_share=0.4)).count() == 0


def test_mixture_of_odd_rows(spark):
    docs = documents(spark)
    assert mixture.sample_mixture(docs, {}, keep_share=100.0).count() == len(texts())
    assert mixture.sample_mixture(docs.where("false"), {}).count() == 0


def test_contradicting_targets_are_named(spark):
    """All of source A is English, so both can't have their shares."""
    rows = [(i, prose(i, 40), "A" if i % 2 else "B", "en" if i % 2 else "de") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    with pytest.raises(mixture.MissedTargetsError, match="'A'|'en'"):
        mixture.sample_mixture(docs, {"source": {"A": 0.6, "B": 0.4}, "lang": {"en": 0.2, "de": 0.8}})
    assert mixture.sample_mixture(docs, {"source": {"A": 0.6}, "lang": {"en": 0.6}}, keep_share=100.0).count() == 60


def test_mixture_replaces_columns_in_any_case(spark):
    docs = documents(spark).withColumn("Tokens", F.lit(1)).withColumn("_rate", F.lit(2)).withColumn("_cell_lang", F.lit(3))
    mixed = mixture.sample_mixture(docs, {}, keep_share=100.0)
    assert mixed.columns == [*documents(spark).columns, "_rate", "_cell_lang", "topic", "tokens", "probability", "weight"]
    assert mixed.where("_rate = 2 AND _cell_lang = 3").count() == len(texts())
