"""Finding benchmark items in training documents.

The test items form an inverted index with BM25 weights, each item's scaled so
that a passage holding all of it scores 1. Every passage of every document is a
query, and all items above a threshold are retrieved by WAND with block maxima:
items are numbered in blocks, the largest weight of a term within each block
bounds what the block's items can score, and only items that can still reach
the threshold are scored. Passages that no block can bring to the threshold are
ruled out first, for a whole document at once.

A retrieved item counts as leaked if the passage also holds enough of its
question and enough of its answer, in runs of words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.scratch import written

#: A passage's BM25 score as a share of the item's own, and the share of word
#: runs of question and of answer that it must hold.
SCORE = 0.7
OVERLAP = 0.8
SHINGLE_WORDS = 5
#: Items that travel with a task at once; more items are searched in turns.
INDEX_ITEMS = 2000
_K1, _B = 1.2, 0.75
_BLOCKS = 64
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Punctuation of East Asian scripts, and characters of scripts written without spaces:
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_WIDE_MARKS = re.compile("[\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
_UNSPACED = re.compile(
    "([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fdf\u3005-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])"
)


class Leak(NamedTuple):
    """An item found in a text, with the best score and overlaps of one passage."""

    item_id: int
    score: float
    question_overlap: float
    answer_overlap: float


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters and digits; single characters in scripts without spaces."""
    text = text or ""
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \1 ", _WIDE_MARKS.sub(" ", text))
    return text.lower().encode("utf-8", "replace").translate(_LETTERS).split()


def _shingles(terms: list[int]) -> set[tuple[int, ...]]:
    width = min(SHINGLE_WORDS, len(terms))
    return {tuple(terms[i : i + width]) for i in range(len(terms) - width + 1)}


class _Cursor:
    """A term's items in order, with its weights and their block maxima."""

    __slots__ = ("items", "weights", "most", "block_most", "at")

    def __init__(self, items: list[int], weights: list[float], block_items: int):
        self.items, self.weights, self.most, self.at = items, weights, max(weights), 0
        self.block_most: dict[int, float] = {}
        for item, weight in zip(items, weights):
            block = item // block_items
            self.block_most[block] = max(weight, self.block_most.get(block, 0.0))

    def seek(self, item: int) -> None:
        while self.at < len(self.items) and self.items[self.at] < item:
            self.at += 1


class Statistics(NamedTuple):
    """What word weights and passages depend on, over the whole benchmark."""

    items: int
    mean_words: float
    longest: int
    #: In how many items each word occurs.
    frequencies: Mapping[bytes, int]

    @classmethod
    def of(cls, items: list[tuple[int, str, str]]) -> Statistics:
        """The statistics of a benchmark that is one list."""
        texts = [t for t in (words(q) + words(a) for _, q, a in items) if len(t) > 1]
        sizes = [len(t) for t in texts]
        return cls(len(texts), sum(sizes) / max(len(texts), 1), max(sizes, default=0), Counter(w for t in texts for w in set(t)))


class BenchmarkIndex:
    """The inverted index of a bounded number of test items."""

    def __init__(self, items: list[tuple[int, str, str]], statistics: Statistics | None = None):
        """``items`` holds id, question and answer; ``statistics`` is that of all items.

        Items with too few words for a run are one run of all their words. Single
        words are left out, as they occur in any text.
        """
        statistics = statistics or Statistics.of(items)
        split = [(i, words(q), words(a)) for i, q, a in items]
        split = [x for x in split if len(x[1]) + len(x[2]) > 1]
        self.ids = [x[0] for x in split]
        # Term 0 stands for all words that no item has.
        self.terms: dict[bytes, int] = {}
        texts = [[self.terms.setdefault(w, len(self.terms) + 1) for w in q + a] for _, q, a in split]
        self.parts = [
            (_shingles(t[: len(q)]), _shingles(t[len(q) :])) if len(t) >= SHINGLE_WORDS else (_shingles(t),) * 2
            for t, (_, q, _) in zip(texts, split)
        ]
        self.longest = statistics.longest
        self.block_items = max(1, math.ceil(len(texts) / _BLOCKS))
        self._weigh(texts, statistics)

    def _weigh(self, texts: list[list[int]], statistics: Statistics) -> None:
        found = {term: statistics.frequencies[word] for word, term in self.terms.items()}
        total, mean = statistics.items, statistics.mean_words
        postings: dict[int, tuple[list[int], list[float]]] = {}
        for item, text in enumerate(texts):
            length = _K1 * (1 - _B + _B * len(text) / mean)
            weights = {
                t: math.log(1 + (total - found[t] + 0.5) / (found[t] + 0.5)) * n * (_K1 + 1) / (n + length)
                for t, n in Counter(text).items()
            }
            own = sum(weights.values())
            for term, weight in weights.items():
                items, shares = postings.setdefault(term, ([], []))
                items.append(item)
                shares.append(weight / own)
        self.postings = postings
        self.block_most = np.zeros((len(self.terms) + 1, _BLOCKS), np.float32)
        for term, (items, shares) in postings.items():
            np.maximum.at(self.block_most[term], np.array(items) // self.block_items, shares)

    def _passages(self, terms: np.ndarray) -> list[tuple[int, int]]:
        """Passages in which some block's items may reach the threshold.

        Passages overlap by half, so every item lies whole in one of them.
        """
        half = max(self.longest, 64)
        part = np.arange(len(terms)) // half
        last = max(part[-1] - 1, 0)
        size = len(self.block_most)
        # Each passage's different terms, passage by passage; half i lies in passages i - 1 and i.
        owner = np.concatenate([np.minimum(part, last), np.maximum(part - 1, 0)])
        pairs = np.unique(owner * size + np.concatenate([terms, terms]))
        starts = np.searchsorted(pairs, np.arange(last + 1) * size)
        bounds = np.add.reduceat(self.block_most[pairs % size], starts, axis=0)
        hits = np.nonzero(bounds.max(axis=1) >= SCORE - 1e-4)[0]
        return [(int(i) * half, (int(i) + 2) * half) for i in hits]

    def retrieve(self, terms: set[int]) -> list[tuple[int, float]]:
        """All items that score at least ``SCORE`` for a set of terms."""
        cursors = [_Cursor(*self.postings[t], self.block_items) for t in terms if t]
        found = []
        while True:
            cursors = sorted((c for c in cursors if c.at < len(c.items)), key=lambda c: c.items[c.at])
            bound, pivot = 0.0, None
            for place, cursor in enumerate(cursors):
                bound += cursor.most
                if bound >= SCORE - 1e-9:
                    pivot = cursor.items[cursor.at]
                    break
            if pivot is None:
                return found
            while place + 1 < len(cursors) and cursors[place + 1].items[cursors[place + 1].at] == pivot:
                place += 1
            front = cursors[: place + 1]
            block = pivot // self.block_items
            if sum(c.block_most.get(block, 0.0) for c in front) < SCORE - 1e-9:
                after = (block + 1) * self.block_items
                if place + 1 < len(cursors):
                    after = min(after, cursors[place + 1].items[cursors[place + 1].at])
                for cursor in front:
                    cursor.seek(max(after, pivot + 1))
                continue
            for cursor in front:
                cursor.seek(pivot)
            here = [c for c in front if c.at < len(c.items) and c.items[c.at] == pivot]
            score = sum(c.weights[c.at] for c in here)
            if score >= SCORE - 1e-9:
                found.append((pivot, score))
            for cursor in here:
                cursor.at += 1

    def leaks(self, text: str | None) -> list[Leak]:
        """The items leaked into a text, each once."""
        known = self.terms
        terms = [known.get(w, 0) for w in words(text)]
        if not terms or not known:
            return []
        best: dict[int, Leak] = {}
        for start, end in self._passages(np.array(terms)):
            passage = terms[start:end]
            for item, score in self.retrieve(set(passage)):
                overlaps = []
                for part in self.parts[item]:
                    width = len(next(iter(part), ()))
                    runs = set(zip(*(passage[i:] for i in range(width)))) if width else set()
                    overlaps.append(len(part & runs) / len(part) if width else 1.0)
                leak = Leak(self.ids[item], min(score, 1.0), *overlaps)
                if min(overlaps) >= OVERLAP and (item not in best or best[item].score < leak.score):
                    best[item] = leak
        return list(best.values())


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _item_words(question: pd.Series, answer: pd.Series) -> pd.Series:
    return pd.Series([words(q) + words(a) for q, a in zip(question, answer)])


def benchmark_indexes(benchmark: DataFrame, index_items: int = INDEX_ITEMS) -> Iterator[BenchmarkIndex]:
    """Indexes over all items, each of about ``index_items`` at most.

    ``benchmark`` needs ``item_id`` and either ``question`` and ``answer`` or
    ``text``, whose second half of words counts as the answer; without spaces, all
    of it is the question. Null items are
    left out; repeated ones count once. Words are weighed over all items, so what is
    found doesn't depend on ``index_items``. An index gets the frequencies of its own words.
    """
    if {"question", "answer"} <= set(benchmark.columns):
        question, answer = F.col("question"), F.col("answer")
    else:
        parts = F.split(F.trim("text"), r"\s+")
        middle = F.ceil(F.size(parts) / 2).cast("int")
        question = F.array_join(F.slice(parts, F.lit(1), middle), " ")
        answer = F.array_join(F.slice(parts, middle + 1, F.size(parts)), " ")
    items = (
        benchmark.select("item_id", question.alias("question"), answer.alias("answer"))
        .where("item_id is not null and coalesce(question, answer) is not null")
        .fillna("", ["question", "answer"])
        .distinct()
    )
    items = written(items.withColumn("words", _item_words("question", "answer")), "benchmark-items")
    counted = items.where(F.size("words") > 1)
    size = F.size("words")
    total, mean, longest = counted.agg(F.count(size), F.avg(size), F.max(size)).first()
    distinct = counted.select("item_id", F.explode(F.array_distinct("words")).alias("word"))
    frequencies = written(distinct.groupBy("word").agg(F.count("*").alias("n")), "benchmark-words")
    blocks = max(1, math.ceil(items.count() / index_items))
    for block in range(blocks):
        in_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block
        mine = items.where(in_block).select("item_id", "question", "answer").collect()
        known = frequencies.join(distinct.where(in_block).select("word").distinct(), "word").collect()
        statistics = Statistics(total, mean or 0.0, longest or 0, {bytes(r.word): r.n for r in known})
        yield BenchmarkIndex(sorted(map(tuple, mine)), statistics)


def find_leaks(docs: DataFrame, benchmark: DataFrame, index_items: int = INDEX_ITEMS) -> DataFrame:
    """One row per document and leaked item: ``doc_id, item_id, score`` and both overlaps.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts leak nothing, repeated rows are reported as often as they occur.
    """

    def search(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc, *leak)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for leak in index.leaks(text.as_py())
                ]
                columns = list(zip(*rows)) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if i < 2 else pa.float64()) for i, c in enumerate(columns)],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        return run

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = None
    for index in benchmark_indexes(benchmark, index_items):
        part = texts.mapInArrow(search(index), schema)
        found = part if found is None else found.union(part)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame, index_items: int = INDEX_ITEMS) -> DataFrame:
    """``docs`` without the rows that hold a test item; all columns are kept."""

    def clean(index: BenchmarkIndex):
        @F.pandas_udf("boolean")
        def check(texts: pd.Series) -> pd.Series:
            return pd.Series([not index.leaks(t) for t in texts], dtype=bool)

        return check

    for index in benchmark_indexes(benchmark, index_items):
        docs = docs.where(clean(index)(F.coalesce("text", F.lit(""))))
    return docs
