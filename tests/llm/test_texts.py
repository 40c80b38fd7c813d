"""Page texts, token counts, toxicity and benchmark leaks on made-up rows."""

import os
import random
import time
from pathlib import Path

import pytest

from keyflow.llm import decontamination, extraction, tokens, toxicity
from tests.llm.odd_rows import documents, prose, texts


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


ARTICLE = f"<h1>A title</h1><p>{prose(1, 40)}</p><p>Fish &amp; chips&nbsp;for   <b>all</b>.</p><p>{prose(2, 40)}</p>"
EXPECTED = "\n".join(["A title", prose(1, 40), "Fish & chips for all.", prose(2, 40)])


@pytest.mark.parametrize(
    "page",
    [
        f"<nav><a href='/'>Home</a></nav><article>{ARTICLE}</article><footer>About us</footer>",
        f"<div class='menu'>Home News</div><div>{ARTICLE}</div><div id='comments'><p>{prose(4, 50)}</p></div>",
        f"<script>x='</p>'</script><!-- <p> --><main>{ARTICLE}<aside>{prose(5, 30)}</aside></main><p>Imprint",
        f"<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>{ARTICLE}<form>{prose(6, 40)}</form>",
    ],
)
def test_main_text_is_the_article(page):
    assert extraction.main_text(page) == EXPECTED


def test_a_teaser_article_does_not_hide_the_text():
    teaser = "<article><h2><a href='/x'>Also new</a></h2><p>A short teaser.</p></article>"
    for page in (f"{teaser}<div>{ARTICLE}</div>", f"<div>{ARTICLE}</div>{teaser}"):
        assert EXPECTED in extraction.main_text(page)
    links = "<li><a href='/y'>Some other page</a>" * 4
    assert extraction.main_text(f"{teaser}<ul>{links}</ul><div>{ARTICLE}</div>") == EXPECTED


@pytest.mark.parametrize("names", ["content with-sidebar", "post share-enabled", "widget", "page sidebar"])
def test_a_wrapper_named_like_an_aside_keeps_its_text(names):
    comments = f"<div class='comments'><p class='comment'>{prose(4, 30)}</p></div>"
    for inner in (ARTICLE, f"<article>{ARTICLE}</article>"):
        page = f"<div class='cookie-banner'>We use cookies.</div><div class='{names}'>{inner}{comments}</div>"
        assert extraction.main_text(page) == EXPECTED
        assert extraction.main_text(f"<article><div class='{names}'>{inner}</div></article>") == EXPECTED


@pytest.mark.parametrize("page", ["{}", "<div>{}</div>", "<ul><li><a href='/'>Home</a></ul><section>{}</section>"])
@pytest.mark.parametrize("tag", ["p", "div"])
def test_short_and_linked_lines_of_a_text_are_kept(page, tag):
    link = "<a href='/x'>a long report on all of this</a>"
    inner = ["Hello.", prose(1, 40), f"See {link}.", link, prose(2, 40), link, link, link, link, "The end.", f"From {link}"]
    text = "".join(f"<{tag}>{line}</{tag}>" for line in inner)
    expected = "\n".join(inner).replace(link, "a long report on all of this")
    assert extraction.main_text(page.format(text)) == expected


def test_pages_without_an_article(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<p>",), ("<nav>Home</nav>",), ("<article>x</article>",)], "html string")
    found = [r[0] for r in pages.select(extraction.extract_main_text("html")).collect()]
    assert found == ["", "", "", "", "x"]


def test_spliced_counts_equal_whole_counts(model):
    whole, spliced = tokens.TokenCounter(model), tokens.TokenCounter(model, chunk=150, overlap=8)
    pick = random.Random(3)
    odd = ["", " " * 900, "a" * 900, "日本語" * 200, "<s></s>" * 90, *(prose(i, 200) for i in range(20))]
    odd += ["".join(pick.choices("ab é😀\n", k=700)) for _ in range(40)]
    assert spliced.counts(odd) == [len(whole.processor.encode(t)) for t in odd]


def test_token_counts_of_odd_rows(spark, model):
    docs = documents(spark)
    encode = tokens.TokenCounter(model).processor.encode
    for r in docs.select("text", tokens.count_tokens("text", model).alias("n")).collect():
        assert r.n == len(encode(r.text or ""))
    assert docs.where("false").select(tokens.count_tokens("text", model)).count() == 0


# Made-up insults and neutral prose for the classifier.
def _labelled(spark, n):
    rows = [(i, prose(i, 60) + (" You blathersnipe!" if i % 5 == 0 else " Goodbye.")) for i in range(n)]
    return documents(spark, rows), spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(n)], "doc_id long, toxic int")


def test_toxicity_on_unseen_rows(spark):
    docs, labels = _labelled(spark, 400)
    fitted = toxicity.fit(docs, labels.where("doc_id % 3 != 1"))
    unseen = docs.where("doc_id % 3 = 1").select("doc_id", toxicity.toxicity_score("text", fitted).alias("s"))
    wrong = [r for r in unseen.collect() if (r.s >= toxicity.TOXIC_SCORE) != (r.doc_id % 5 == 0)]
    assert len(wrong) <= 2
    assert fitted.scores([None, "", " "]).tolist() == [0, 0, 0]
    kept = toxicity.drop_toxic(docs, fitted)
    assert kept.columns == docs.columns and 310 <= kept.count() <= 322


def test_toxicity_without_examples(spark):
    docs = documents(spark)
    fitted = toxicity.fit(docs, spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int"))
    assert toxicity.drop_toxic(docs, fitted).count() == len(texts())


def test_leaks_are_found_wherever_they_lie(spark):
    items = [(i, prose(1000 + i, 12 + i % 50)) for i in range(90)] + [(90, None), (91, "too short"), (None, prose(1, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = texts() + [(200 + i, f"{prose(i, 37 * i)} {items[i][1].replace("ka", "KA")}! {prose(i + 1, 30)}") for i in range(0, 90, 7)]
    half = items[40][1].split()
    rows.append((500, " ".join(half[: len(half) // 2])))  # a question without its answer
    for size in (1000, 20):
        found = decontamination.find_leaks(documents(spark, rows), benchmark, index_items=size).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(200 + i, i) for i in range(0, 90, 7)}
    kept = decontamination.drop_leaked(documents(spark, rows), benchmark)
    assert kept.count() == len(texts()) + 1
    assert decontamination.find_leaks(documents(spark), benchmark.where("false")).count() == 0


def test_short_items_and_scripts_without_spaces():
    items = [(1, "Who is", "Ada"), (2, "水の沸点は何度ですか。", "百度です"), (3, "yes", ""), (4, "法国的首都是哪里?", "巴黎")]
    index = decontamination.BenchmarkIndex(items + [(10 + i, prose(i, 10), prose(i + 50, 9)) for i in range(30)])
    found = {
        f"{prose(1, 90)} who is Ada? {prose(2, 90)}": {1},
        "Ada, who is here, said yes": set(),
        "問題:水の沸点は何度ですか。百度です。次の問題": {2},
        "今天我们学习。法国的首都是哪里?巴黎。": {4},
        "巴黎是法国的首都。": set(),
    }
    assert {text: {leak.item_id for leak in index.leaks(text)} for text in found} == found


def test_retrieval_equals_exhaustive_scoring():
    index = decontamination.BenchmarkIndex([(i, prose(i % 40, 10), prose(i, 9)) for i in range(200)])
    for i in range(60):
        terms = {index.terms.get(w, 0) for w in decontamination.words(prose(i, 10) + " " + prose(i + 3, 30))}
        scores = {}
        for t in terms - {0}:
            for item, weight in zip(*index.postings[t]):
                scores[item] = scores.get(item, 0) + weight
        found = dict(index.retrieve(terms))
        assert found == pytest.approx({i: s for i, s in scores.items() if s >= decontamination.SCORE})


def test_leaks_do_not_depend_on_the_size_of_an_index(spark):
    items = [(i, prose(i % 70, 9), prose(i, 3 + i % 11)) for i in range(200)]
    benchmark = spark.createDataFrame(items, "item_id long, question string, answer string")
    leaked = [(i, f"{prose(900 + i, 40)} {q} {a.rsplit(' ', i % 3)[0]} {prose(800 + i, 30)}") for i, q, a in items[::4]]
    docs = documents(spark, leaked)
    found = [sorted(map(tuple, decontamination.find_leaks(docs, benchmark, n).collect())) for n in (20, 90, 2000)]
    assert len(found[0]) >= 40
    assert found[0] == found[1] == found[2]


@pytest.mark.parametrize(
    "part", ["<a ", "<a href='", '<a href="x', "<!", "<script ", "<div>", "</p>", "<p>word ", "word ", "< ", "class='", "<b class='x"]
)
def test_broken_markup_takes_linear_time(part):
    started = time.perf_counter()
    extraction.main_text(part * ((1 << 20) // len(part)))
    assert time.perf_counter() - started < 20


def test_unclosed_tags_end_with_the_page():
    assert extraction.main_text(f"<article>{ARTICLE}</article><a href='/x") == EXPECTED
    assert extraction.main_text(f"<article id=it's>{ARTICLE}</article><p title=\"never closed>{prose(5, 60)}") == EXPECTED
