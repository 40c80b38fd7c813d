"""Token counts of whole texts, as a SentencePiece model encodes them.

A huge document is encoded in overlapping chunks with offsets. Two neighbouring
chunks are spliced where both begin a token at the same place and no piece of
the vocabulary holds the two characters around it: no token can reach over such
a boundary, so the count equals that of the text in one go. Where an overlap
has no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 17
OVERLAP_CHARS = 1 << 9
_SPACE = "▁"


class TokenCounter:
    """Counts tokens with one model, without begin, end or other added tokens."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.processor.id_to_piece(list(range(self.processor.get_piece_size())))
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        self.chunk, self.overlap = chunk, overlap

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        short = [t if len(t) <= self.chunk else "" for t in texts]
        found = self.processor.encode(short, num_threads=1, return_type="numpy")
        return [len(f) if len(t) <= self.chunk else self.spliced(t) for t, f in zip(texts, found)]

    def _begins(self, text: str, start: int, end: int) -> np.ndarray:
        """Where the tokens of one chunk begin in the whole text."""
        offsets = self.processor.encode(text[start:end], return_type="offset_mapping")["offsets"]
        return np.asarray(offsets, np.int64).reshape(-1, 2)[:, 0] + start

    def _stable(self, text: str, at: int) -> bool:
        return text[at - 1 : at + 1].replace(" ", _SPACE) not in self.joined

    def spliced(self, text: str) -> int:
        """The number of tokens of a text, encoded in overlapping chunks."""
        total, cut, start = 0, 0, 0
        end = min(self.chunk, len(text))
        begins = self._begins(text, start, end)
        while end < len(text):
            overlap, common = self.overlap, None
            while common is None:
                after = max(end - overlap, start)
                if after == start:  # the overlap is the whole chunk: take a longer one instead
                    end = min(end + (end - start), len(text))
                    begins = self._begins(text, start, end)
                    if end == len(text):
                        break
                    overlap = self.overlap
                    continue
                following = min(after + self.chunk, len(text))
                if following <= end:
                    following = min(end + self.chunk, len(text))
                right = self._begins(text, after, following)
                both = np.intersect1d(begins, right)
                common = next((c for c in both.tolist() if after < c < end and self._stable(text, c)), None)
                overlap *= 2
            if common is None:
                break
            total += int(((begins >= cut) & (begins < common)).sum())
            cut, start, end, begins = common, after, following, right
        return total + int((begins >= cut).sum())


def count_tokens(text: Column | str, model: bytes) -> Column:
    """A column with each whole text's number of tokens; 0 for null and empty texts.

    ``model`` is the content of a SentencePiece model file. It travels with the
    tasks, so executors need no access to the file.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(model)
        for texts in batches:
            yield pd.Series(counter.counts(texts.tolist()), dtype="int64")

    return count(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
