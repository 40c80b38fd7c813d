"""Removing passages that an earlier document has already, in words.

A window is a run of ``window_words`` words. A word goes if a window over it
also starts in a document with a smaller ``doc_id``.

Hashing every window of a corpus would shuffle one row per word. Instead,
shorter anchors are hashed only where the word's position modulo a period lies
in a difference cover: a small set of residues whose differences include every
residue. Any two equal windows, at whatever positions, then have a position in
common at which both hold an anchor, so windows without an anchor that other
documents share are unique. Only around shared anchors is the match extended
to whole windows, whose 128-bit hashes decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.repeats import (
    FIRST,
    KEY_COLUMNS,
    KEYS,
    covered,
    hash_list,
    in_earlier_documents,
    in_other_documents,
    key_batch,
    text_rows,
    with_first_copies,
    with_keys,
)
from keyflow.llm.rolling import MULTIPLIERS, run_hashes, word_bounds, word_hashes

#: Perfect difference covers: period, then the residues.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}


def cover_period(window: int) -> int:
    """The longest period that leaves anchors of a third of the window or more."""
    return max((p for p in COVERS if window - p + 1 >= window / 3), default=3)


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors at cover positions."""
    period = cover_period(window)
    hashes = run_hashes(words, window - period + 1, MULTIPLIERS[0])
    at = np.nonzero(np.isin(np.arange(period), COVERS[period]))[0]
    at = (np.arange(0, len(hashes), period)[:, None] + at).ravel()
    at = at[at < len(hashes)]
    return at, hashes[at]


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text, first in text_rows(batch, FIRST):
                if doc is not None and first.as_py():
                    words = word_hashes(text, word_bounds(text), MULTIPLIERS[0])
                    if len(words) >= window:
                        ids.append(doc)
                        found.append(np.unique(_anchors(words, window)[1]))
            yield key_batch(ids, [found], ["key"])

    return run


def _window_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, one, two = [], [], []
            for doc, text, keys in text_rows(batch, KEYS):
                if not keys.is_valid:
                    continue
                bounds = word_bounds(text)
                words = word_hashes(text, bounds, MULTIPLIERS[0])
                at, anchors = _anchors(words, window)
                at = at[np.isin(anchors, hash_list(keys))]
                period = cover_period(window)
                near = covered(at - period + 1, period, len(words) - window + 1) if len(at) else []
                if not np.any(near):
                    continue
                hashes, place = np.unique(run_hashes(words, window, MULTIPLIERS[0])[near], return_index=True)
                words = word_hashes(text, bounds, MULTIPLIERS[1])
                ids.append(doc)
                one.append(hashes)
                two.append(run_hashes(words, window, MULTIPLIERS[1])[near][place])
            yield key_batch(ids, [one, two], ["key", "check"])

    return run


def _without(text: bytes, bounds: tuple[np.ndarray, np.ndarray], gone: np.ndarray) -> bytes:
    """The text without the marked words and the white space after them."""
    starts, _ = bounds
    keep = np.ones(len(text), bool)
    keep[starts[0] :] = np.repeat(~gone, np.diff(starts, append=len(text)))
    return np.frombuffer(text, np.uint8)[keep].tobytes()


def _kept_rows(window: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for doc, text, first, keys in text_rows(batch, FIRST, KEYS):
                bounds = word_bounds(text)
                size = len(bounds[0])
                gone = np.zeros(size, bool)
                if doc is not None and size >= window:
                    if not first.as_py():
                        gone[:] = True
                    elif keys.is_valid:
                        hashes = run_hashes(
                            word_hashes(text, bounds, MULTIPLIERS[0]), window, MULTIPLIERS[0]
                        )
                        gone = covered(np.nonzero(np.isin(hashes, hash_list(keys)))[0], window, size)
                counts.append(size)
                removed.append(int(gone.sum()))
                kept.append(_without(text, bounds, gone) if removed[-1] else text)
            columns = {n: batch.column(n) for n in names}
            columns["text"] = pa.array(kept, pa.binary()).cast(pa.string())
            columns["n_words"] = pa.array(counts, pa.int64())
            columns["n_removed"] = pa.array(removed, pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    Words are runs of anything but ASCII white space, compared byte by byte.
    Windows are judged on the input texts, so the result doesn't depend on any
    order of removal, and a passage stays whole in the first document that has
    it. White space between kept words stays as it was.

    Every row comes back with all its columns; input columns named ``n_words``
    or ``n_removed``, in any case, are replaced. A null text counts as empty and comes back
    empty. Rows with a null ``doc_id`` have no place in the order: nothing is
    removed from them or because of them. Rows that share a ``doc_id`` count as
    one document and remove nothing from each other.
    """
    if window_words < 4:
        raise ValueError("window_words must be at least 4")
    docs = docs.select(
        *[c for c in docs.columns if c.lower() not in ("n_words", "n_removed", "doc_id", "text")],
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
    )
    names = docs.columns
    texts = with_first_copies(docs)
    anchors = texts.mapInArrow(_anchor_rows(window_words), f"key long, {KEY_COLUMNS}")
    near = with_keys(texts, in_other_documents(anchors))
    windows = near.mapInArrow(_window_rows(window_words), f"key long, check long, {KEY_COLUMNS}")
    schema = T.StructType(
        [*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    )
    return with_keys(texts, in_earlier_documents(windows)).mapInArrow(_kept_rows(window_words, names), schema)
