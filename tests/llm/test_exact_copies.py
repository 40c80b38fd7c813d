"""Groups of equal texts against a plain dictionary of texts."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyflow.llm import exact_copies, queries
from tests.llm.odd_rows import documents, prose, texts


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected(rows, keep_last):
    groups = defaultdict(list)
    for i, t in rows:
        groups[lowered(t)].append(i)
    found = []
    for i, t in rows:
        ids = [x for x in groups[lowered(t)] if x is not None]
        keep = (max if keep_last else min)(ids, default=None)
        found.append((i, keep, len(groups[lowered(t)]), i == keep, hashlib.sha256(lowered(t).encode()).hexdigest()))
    return sorted(found, key=repr)


CASES = [(30, "ÀB c"), (31, "Àb C"), (32, "àb c"), (33, "ab c "), (34, prose(3, 400).upper()), (35, "TWO words")]


@pytest.mark.parametrize("keep_last", [False, True])
@pytest.mark.parametrize("hashed", [F.md5, lambda text: (F.length(text) % 3).cast("string")])
def test_equal_texts(spark, keep_last, hashed):
    """A hash of three values puts different texts under one hash, as a collision would."""
    rows = texts() + CASES
    found = exact_copies.duplicate_groups(documents(spark, rows), keep_last, content_hash=hashed)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows, keep_last)


def test_no_documents(spark):
    assert exact_copies.duplicate_groups(documents(spark, texts()).limit(0)).collect() == []


def test_query_keeps_the_latest_copy(spark, tmp_path):
    rows = [(i, t) for i, t in texts() if i is not None] + CASES
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.exact_duplicate_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows, True)
