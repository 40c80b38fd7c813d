"""Fill-in-the-middle examples against units found by a regular expression."""

import hashlib
import re

import pytest

from keyflow.llm import fill_middle, queries
from tests.llm.odd_rows import documents, prose, texts

MIXED = "Añb été 漢字x 😀 zz\n\x00q" * 30


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


ROWS = texts() + [(100 + i, MIXED[i:]) for i in range(60)] + [(200, "a <P> b"), (201, "<S"), (202, "P><"), (203, "<M>")]


@pytest.mark.parametrize("block", [5, 1 << 22])
def test_cuts_of_single_texts(monkeypatch, block):
    """Blocks of five bytes begin inside words and characters."""
    monkeypatch.setattr(fill_middle, "BLOCK", block)
    for text in ["", "a", "é", MIXED, prose(1, 60), "漢" * 9, "aé" * 11]:
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        for a in range(0, len(units) + 1, 7):
            prefix, middle = "".join(units[:a]), "".join(units[a:])
            assert fill_middle.cut_points(text.encode(), (len(units), a)) == (len(units), len(prefix), len(middle))


def test_examples(spark):
    found = fill_middle.fill_in_middle(documents(spark, ROWS)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted((expected(*r) for r in ROWS), key=repr)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(documents(spark, ROWS).limit(0)).collect() == []


def test_query_restores_every_text(spark, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.fill_in_middle_examples(spark, str(tmp_path)).collect()
    wanted = [(*expected(i, t)[:5], sha(expected(i, t)[5]), sha(t or "")) for i, t in ROWS]
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)
