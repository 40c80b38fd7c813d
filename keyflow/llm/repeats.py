"""Steps that the searches for repeated passages share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Columns that ``key_batch`` adds to the hashes.
KEY_COLUMNS = "doc_id long, later long, shared boolean"
FIRST = "__first_copy"
KEYS = "__keys"


def with_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` plus a column that is true for the first of the documents with one text.

    Later copies of a whole text repeat all of it, so the search can leave them
    out. Ids and digests are compared, never texts; the join deals the texts
    out by ``doc_id``, and the later joins by ``doc_id`` use the same exchange.
    """
    firsts = (
        docs.groupBy(F.md5(F.col("text").cast("binary")))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.lit(True).alias(FIRST))
        .distinct()
    )
    return docs.join(firsts.hint("shuffle_hash"), "doc_id", "left")


def with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` plus the list of each document's rows in ``keys`` (``doc_id``, ``key``).

    A list is no longer than its document.
    """
    lists = keys.groupBy("doc_id").agg(F.collect_list("key").alias(KEYS))
    return docs.join(lists.hint("shuffle_hash"), "doc_id", "left")


def in_other_documents(keys: DataFrame) -> DataFrame:
    """The rows of ``keys``, as ``key_batch`` makes them, whose key occurs in several documents."""
    same = Window.partitionBy("key", "later")
    return (
        keys.withColumn("low", F.min("doc_id").over(same))
        .withColumn("high", F.max("doc_id").over(same))
        .withColumn("known", F.max("shared").over(same))
        .where("known or low < high")
        .select("doc_id", "key")
    )


def in_earlier_documents(keys: DataFrame) -> DataFrame:
    """The rows of ``keys``, with ``key`` and ``check``, that a smaller ``doc_id`` has too."""
    same = Window.partitionBy("key", "check", "later")
    return (
        keys.withColumn("low", F.min("doc_id").over(same))
        .where("later is not null or low < doc_id")
        .select("doc_id", "key")
    )


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """True where one of the runs of ``width`` that begin at ``starts`` lies."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, size), 1)
    np.add.at(change, np.clip(starts + width, 0, size), -1)
    return np.cumsum(change[:-1]) > 0


def text_rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """``doc_id``, the text's bytes and further columns, row by row."""
    texts = batch.column("text").cast(pa.binary())
    rest = [batch.column(n) for n in names]
    for i, doc in enumerate(batch.column("doc_id").to_pylist()):
        yield doc, texts[i].as_py() or b"", *(c[i] for c in rest)


def hash_list(value: pa.Scalar) -> np.ndarray:
    """A list of longs as unsigned hashes."""
    return value.values.to_numpy(zero_copy_only=False).view(np.uint64)


def key_batch(ids: list, columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """Rows of each document's hashes, in columns ``names``, with what the batch knows of them.

    ``shared`` tells whether several documents of the batch have the same hashes.
    Only the first of these documents has to meet those of other batches. The
    others repeat it in any case, so ``later`` holds their ``doc_id``, which deals
    them out over all tasks: a passage of every document makes no task larger.
    """
    sizes = [len(x) for x in columns[0]]
    parts = [np.concatenate([*c, np.zeros(0, np.uint64)]).view(np.int64) for c in columns]
    docs = np.repeat(np.array(ids, np.int64), sizes)
    order = np.lexsort((docs, *parts))
    new = np.ones(len(docs), bool)
    new[1:] = np.any([p[order][1:] != p[order][:-1] for p in parts], axis=0)
    heads = np.nonzero(new)[0]
    counts = np.diff(heads, append=len(docs))
    # The rows stay in the order of their documents, in which they compress best.
    first, last = np.empty_like(docs), np.empty_like(docs)
    first[order] = np.repeat(docs[order[heads]], counts)
    last[order] = np.repeat(docs[order[heads + counts - 1]], counts)
    shared = last > first
    later = pa.array(docs, mask=docs == first)
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, parts), pa.array(docs), later, pa.array(shared)], names=[*names, "doc_id", "later", "shared"]
    )
