"""Fill-in-the-middle examples: documents cut in three and put in another order.

Cuts fall between units, a unit being a word of A-Z letters or any other single
character. They are found on UTF-8 bytes and needed in code points. For that, only
the characters of several bytes are recorded, with the bytes they have in excess;
a binary search in this list converts a cut, and the plain ASCII between two of them
is simple arithmetic. Texts are then put together by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of documents left as they are, and of the others that begin with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Bytes looked at in one go, so that masks of a huge text stay small.
BLOCK = 1 << 22


@dataclass
class WideCharacters:
    """The characters of a UTF-8 text that take several bytes."""

    #: Code-point position of each, and the bytes in excess of one up to and including it.
    positions: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> WideCharacters:
        """The index of a text's bytes."""
        found = [np.flatnonzero(text[i : i + BLOCK] >= 0xC0) + i for i in range(0, len(text), BLOCK)]
        leads = np.concatenate(found) if found else np.empty(0, np.int64)
        heads = text[leads]
        excess = np.cumsum(1 + (heads >= 0xE0) + (heads >= 0xF0), dtype=np.int64)
        before = np.concatenate([[0], excess[:-1]]) if len(leads) else excess
        return cls(leads - before, excess)

    def to_points(self, byte: int) -> int:
        """The number of the code point that begins at ``byte``."""
        wide = int(np.searchsorted(self.positions + self.excess, byte))
        return byte - (int(self.excess[wide - 1]) if wide else 0)


def _unit_starts(text: np.ndarray, start: int) -> np.ndarray:
    """Where units begin in the block of bytes at ``start``."""
    block = text[max(start - 1, 0) : start + BLOCK]
    letter = ((block | 0x20) >= ord("a")) & ((block | 0x20) <= ord("z"))
    begins = (block & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins[1:] if start else begins) + start


def cut_points(text: bytes, draws: tuple[int, int]) -> tuple[int, int, int]:
    """A text's number of units n, and the code points in its prefix and middle.

    The two cuts lie after ``draw % (n + 1)`` units.
    """
    data = np.frombuffer(text, np.uint8)
    blocks = range(0, len(data), BLOCK)
    counts = [len(_unit_starts(data, i)) for i in blocks]
    n = sum(counts)
    cuts = []
    for units in sorted(d % (n + 1) for d in draws):
        at = len(data)
        for i, count in zip(blocks, counts):
            if units < count:
                at = int(_unit_starts(data, i)[units])
                break
            units -= count
        cuts.append(at)
    wide = WideCharacters.of(data)
    first, second = (wide.to_points(c) for c in cuts)
    return n, first, second - first


CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix_chars", "middle_chars")])


@F.pandas_udf(CUTS)
def _cuts(text: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    rows = [cut_points(t, d) for t, *d in zip(text, first, second)]
    return pd.DataFrame(rows, columns=CUTS.fieldNames(), dtype="int64")


def _draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the document's id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``: the text as it is, for a share of all documents and for those that are
    empty or hold one of the marks. Null texts are empty texts; rows that repeat an id
    are cut alike; a null id counts as an empty one. Other columns are not read.
    """
    draws = dict(zip(("first", "second", "whole", "order"), _draws("doc_id", seed)))
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *[d.alias(k) for k, d in draws.items()])
    cut = drawn.select("*", _cuts(F.col("text").cast("binary"), "first", "second").alias("cut"))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (F.col("whole") % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(F.col("order") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    begin, length = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    formed = cut.select("doc_id", "text", "cut", form.alias("form"))
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), begin.cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", (begin + 1).cast("int"), length.cast("int")))
    rest = F.substring("text", (begin + length + 1).cast("int"), F.length("text"))
    suffix = F.concat(F.lit(SUFFIX), rest)
    is_plain = F.col("form") == "plain"
    return formed.select(
        "doc_id",
        "cut.n",
        "form",
        F.when(~is_plain, begin).alias("prefix_chars"),
        F.when(~is_plain, length).alias("middle_chars"),
        F.when(is_plain, F.col("text"))
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle))
        .alias("output"),
    )


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from; exact, whatever it holds."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second = parts[1], parts[2]
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(first, parts[3], second))
        .otherwise(F.concat(second, parts[3], first))
    )
