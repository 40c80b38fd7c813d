"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained on labelled texts: one of what toxic
texts say clearly more often than others, one of what ordinary texts say most.
A text is cut into windows of one word with its boundaries, and each different
window is compressed with either dictionary. A window that the toxic dictionary
compresses much better than the ordinary one is evidence; a text's distance is
that of its strongest window, as a share of the window's length.

Short windows leave the compressor little to gain, so each pair of neighbouring
bytes is written as a four-byte symbol before compression: only a match of
whole letter sequences shortens the output, by far more than its overhead. The
threshold between the classes is calibrated on labelled texts that the
dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows of each class, at most, that a model is fitted on.
SAMPLE_ROWS = 4000
#: Windows in the dictionary of ordinary text.
ORDINARY_WINDOWS = 2000
#: The score at the calibrated threshold, from which on a text counts as toxic.
TOXIC_SCORE = 0.7
#: Standard deviations by which a window must be more frequent in toxic texts.
MARGINS = (4, 2)
_LEVEL = 9
_SYMBOLS = np.random.default_rng(7).integers(0, 1 << 32, 1 << 16, dtype=np.uint32)
#: Letters and digits stay, A-Z in lower case; other ASCII characters part words.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def windows(text: str | None) -> set[bytes]:
    """The different windows of a text."""
    return set((text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split())


def _symbols(found: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The windows in four-byte symbols, one after the other, and each one's length."""
    text = np.frombuffer(b" " + b" ".join(found) + b" ", np.uint8).astype(np.int32)
    lengths = 4 * (np.fromiter(map(len, found), np.int64, len(found)) + 1)
    return _SYMBOLS[text[:-1] << 8 | text[1:]].tobytes(), lengths


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the calibrated distance from which on text is toxic."""

    ordinary: bytes
    toxic: bytes
    threshold: float = 0.5

    def distances(self, found: list[bytes]) -> np.ndarray:
        """By what share of its length the toxic dictionary compresses each window better."""
        if not found or not self.toxic:
            return np.zeros(len(found))
        data, lengths = _symbols(found)
        segments = np.stack([np.cumsum(lengths) - lengths, lengths], axis=1).astype(np.uint64)
        sizes = []
        for content in (self.ordinary, self.toxic):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            compressor = zstandard.ZstdCompressor(
                level=_LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False
            )
            packed = compressor.multi_compress_to_buffer(
                zstandard.BufferWithSegments(data, segments.tobytes()), threads=1
            )
            sizes.append(np.fromiter(map(len, packed), np.int64, len(found)))
        return (sizes[0] - sizes[1]) / lengths

    def text_distances(self, texts: Iterable[str | None]) -> np.ndarray:
        """Each text's strongest window; 0 for a text without words."""
        places: dict[bytes, int] = {}
        own = []  # as places, since a batch's windows are mostly the same few words
        for text in texts:
            found = windows(text)
            own.append(np.fromiter((places.setdefault(w, len(places)) for w in found), np.int32, len(found)))
        distance = self.distances(list(places))
        return np.array([distance[ws].max(initial=0.0) for ws in own], np.float64)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """From 0 to 1, with ``TOXIC_SCORE`` at the threshold."""
        return np.interp(self.text_distances(texts), [0, self.threshold, 1], [0, TOXIC_SCORE, 1])


def _clearly_toxic(
    toxic: Counter, ordinary: Counter, n_toxic: int, n_ordinary: int, margin: float
) -> list[bytes]:
    """Windows in a larger share of toxic texts, even with ``margin`` deviations less; the clearest last."""
    lead = {
        w: (n - margin * n**0.5) / n_toxic - 2 * (ordinary[w] + 1) / max(n_ordinary, 1) for w, n in toxic.items()
    }
    return sorted((w for w, x in lead.items() if x > 0), key=lambda w: (lead[w], w))


def _calibrated(model: ToxicityModel, toxic: list[str], ordinary: list[str]) -> tuple[int, ToxicityModel]:
    """How many texts are classified wrongly at best, and the model with that threshold.

    Among thresholds that are equally good, the middle of the widest gap is taken.
    """
    high, low = (np.sort(model.text_distances(texts)) for texts in (toxic, ordinary))
    cuts = np.unique(np.concatenate([high, low, [0, 1]]))
    middles = (cuts[1:] + cuts[:-1]) / 2
    wrong = np.searchsorted(high, middles) + len(low) - np.searchsorted(low, middles)
    best = np.nonzero(wrong == wrong.min())[0]
    widest = best[np.argmax(np.diff(cuts)[best])]
    threshold = float(np.clip(middles[widest], 0.05, 0.95))
    return int(wrong.min()), ToxicityModel(model.ordinary, model.toxic, threshold)


def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """A model from texts of both classes; even places train, odd ones calibrate.

    How clearly a window must be toxic depends on the size of the sample, so a
    strict and a lenient dictionary are compared on the calibration texts.
    """
    counts = [Counter(w for t in texts[::2] for w in windows(t)) for texts in (toxic, ordinary)]
    common = sorted(counts[1].items(), key=lambda x: (x[1], x[0]))[-ORDINARY_WINDOWS:]
    found = []
    for margin in MARGINS:
        marks = _clearly_toxic(*counts, len(toxic[::2]) or 1, len(ordinary[::2]), margin)
        if marks:
            usual = [w for w, _ in common if w not in set(marks)]
            model = ToxicityModel(_symbols(usual)[0] if usual else b" ", _symbols(marks)[0])
            found.append(_calibrated(model, toxic[1::2], ordinary[1::2]))
    return min(found, key=lambda x: x[0], default=(0, ToxicityModel(b"", b"")))[1]


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model fitted on ``text`` of ``docs`` by ``toxic`` (0 or 1) of ``labels``.

    At most ``sample_rows`` labelled rows of each class are used, those whose
    hashed ``doc_id`` is smallest. Rows with a null ``doc_id`` or label are left
    out. Without toxic texts, or without anything they have in common, the
    model scores every text 0.
    """
    texts: list[list[str]] = []
    for toxic in (1, 0):
        chosen = (
            labels.where(F.col("toxic") == toxic)
            .select("doc_id")
            .where("doc_id is not null")
            .distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(sample_rows)
        )
        rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
        texts.append([r.text for r in sorted(rows, key=lambda r: (r.doc_id, r.text or ""))])
    return train(*texts)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """A column with each whole text's score from 0 to 1; 0 for null and empty texts."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows that the model scores as toxic; all columns are kept."""
    return docs.where(toxicity_score("text", model) < TOXIC_SCORE)
