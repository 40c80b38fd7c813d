"""Removing byte strings that an earlier document has already.

A byte goes if a string of ``window_bytes`` bytes over it also starts in a
document with a smaller ``doc_id``.

One suffix array over a whole corpus fits no machine, so equal strings are
brought together first. The smallest hash of the short grams inside a string
depends on the string alone: a document's consecutive strings with the same
smallest hash form one fragment, and only fragments whose hash other documents
have too are shuffled, by that hash.

Each task then takes a bounded block of different fragments, sorts its
suffixes and forms the Burrows-Wheeler transform. Common prefixes follow by
increasing length: intervals of suffixes with a common prefix are extended
backwards by one symbol, all of one length before any longer one, each step
splitting intervals where the longer prefixes part. The expansion stops at
``window_bytes``, when every remaining interval is one repeated string, and
the smallest ``doc_id`` of an interval keeps it.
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
    hash_list,
    in_other_documents,
    key_batch,
    text_rows,
    with_first_copies,
    with_keys,
)
from keyflow.llm.rolling import MULTIPLIERS, mixed, run_hashes

#: Bytes of different fragments that a task expands at once.
BLOCK_BYTES = 1 << 20


def smallest_hashes(text: bytes, window: int) -> np.ndarray:
    """For each string of ``window`` bytes, the smallest hash of the grams inside it."""
    gram = max(1, 2 * window // 5)
    table = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIERS[1]))
    low = run_hashes(table[np.frombuffer(text, np.uint8)], gram, MULTIPLIERS[0])
    width, size = window - gram + 1, 1
    if len(low) < width:
        return low[:0]
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[: len(low) - (width - size)], low[width - size :])


def _suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes in the order of their first ``depth`` bytes or more."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)]
    keys = np.ascontiguousarray(keys).view(">u8").ravel().astype(np.uint64)
    size = 8
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        steps = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if size >= depth or steps[-1] == len(text) - 1:
            return order
        rank = np.empty(len(text), np.uint64)
        rank[order] = steps + 1
        after = np.zeros(len(text), np.uint64)
        after[:-size] = rank[size:]
        keys = (rank << np.uint64(32)) | after
        size *= 2


def repeated_strings(text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order, and for each of its places the number of its ``window``-byte string.

    Places have the same number if and only if their suffixes share ``window``
    bytes or more.
    """
    order = _suffix_ranks(text, window + 2)
    transform = text[order - 1]
    # The places of each symbol in the transform, in order: prefixed with the
    # symbol, neighbours there become neighbours in the suffix order.
    places = np.argsort(transform, kind="stable").astype(np.int32)
    symbols = transform[places]
    parted = np.ones(len(text), bool)
    parted[1:] = symbols[1:] != symbols[:-1]
    joined = np.nonzero(~parted)[0]
    left, right = places[joined - 1], places[joined]
    for _ in range(window - 1):
        before = np.cumsum(parted, dtype=np.int32)
        splits = before[right] != before[left]
        if not splits.any():
            break
        parted[joined[splits]] = True
        joined, left, right = joined[~splits], left[~splits], right[~splits]
    return order, np.cumsum(parted)


def first_owned(fragments: list[bytes], owners: list[int], window: int) -> list[np.ndarray]:
    """Per fragment, which of its strings start in a fragment with a smaller owner."""
    sizes = np.fromiter(map(len, fragments), np.int64, len(fragments))
    # A zero byte ends each fragment; strings that reach over it are left out.
    text = np.frombuffer(b"\0".join([*fragments, b""]), np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.array(owners, np.int64), sizes + 1)
    whole = np.arange(len(text)) - np.repeat(starts, sizes + 1) <= np.repeat(sizes, sizes + 1) - window
    order, string = repeated_strings(text, window)
    use = whole[order]
    order, string = order[use], string[use]
    heads = np.nonzero(np.diff(string, prepend=-1))[0]
    lowest = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff(heads, append=len(order)))
    late = np.zeros(len(text), bool)
    late[order] = lowest < owner[order]
    return [late[s : s + n - window + 1] for s, n in zip(starts.tolist(), sizes.tolist())]


def _key_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text, first in text_rows(batch, FIRST):
                if doc is not None and first.as_py() and len(text) >= window:
                    ids.append(doc)
                    found.append(np.unique(smallest_hashes(text, window)))
            yield key_batch(ids, [found], ["key"])

    return run


def _fragment_rows(window: int):
    """Fragments with shared keys, by key.

    Of equal fragments in a batch only the first document's are sent. The others
    are repeated from ``start`` to ``end`` in any case, so they go without their
    bytes and by ``doc_id``: a passage of every document makes no task larger.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, starts, fragments = [], [], [], []
            for doc, text, shared in text_rows(batch, KEYS):
                if not shared.is_valid:
                    continue
                low = smallest_hashes(text, window)
                heads = np.nonzero(np.concatenate(([True], low[1:] != low[:-1])))[0]
                tails = np.append(heads[1:], len(low)) + window - 1
                use = np.isin(low[heads], hash_list(shared))
                heads, tails = heads[use], tails[use]
                keys.append(low[heads])
                ids.append(np.full(len(heads), doc, np.int64))
                starts.append(heads)
                fragments += [text[s:e] for s, e in zip(heads.tolist(), tails.tolist())]
            if fragments:
                docs, begin = np.concatenate(ids), np.concatenate(starts)
                first: dict[bytes, int] = {}
                for doc, fragment in zip(docs.tolist(), fragments):
                    first[fragment] = min(doc, first.get(fragment, doc))
                known = docs > np.fromiter(map(first.get, fragments), np.int64, len(fragments))
                end = begin + np.fromiter(map(len, fragments), np.int64, len(fragments))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.where(known, docs, np.concatenate(keys).view(np.int64))),
                        pa.array(docs),
                        pa.array(begin.astype(np.int32)),
                        pa.array(end.astype(np.int32), mask=~known),
                        pa.array([None if k else f for k, f in zip(known.tolist(), fragments)], pa.binary()),
                    ],
                    names=["key", "doc_id", "start", "end", "fragment"],
                )

    return run


class _Block:
    """Different fragments waiting for expansion, and the places where they occur."""

    def __init__(self, window: int):
        self.window = window
        self.owner: dict[bytes, int] = {}
        self.same: list[tuple[int, int, bytes]] = []
        self.out: tuple[list[int], list[int]] = ([], [])
        self.size = 0

    def add(self, doc: int, start: int, fragment: bytes) -> None:
        """Fragments of one key come in the order of ``doc_id``."""
        owner = self.owner.get(fragment)
        if owner is None:
            self.owner[fragment] = owner = doc
            self.size += len(fragment)
        if owner < doc:
            self.put(doc, start, start + len(fragment))
        else:
            self.same.append((doc, start, fragment))

    def put(self, doc: int, start: int, end: int) -> None:
        """Note that the document repeats an earlier one from ``start`` to ``end``."""
        self.out[0].append(doc)
        self.out[1].append(start << 32 | end)

    def expand(self) -> set[bytes]:
        """Find the repeated strings; returns the fragments that keep a string of their own."""
        fragments = list(self.owner)
        late = dict(zip(fragments, first_owned(fragments, list(self.owner.values()), self.window)))
        spans = {}
        for fragment, flags in late.items():
            if flags.any():
                edges = np.nonzero(np.diff(flags, prepend=False, append=False))[0].tolist()
                spans[fragment] = list(zip(edges[::2], edges[1::2]))
        for doc, start, fragment in self.same:
            for s, e in spans.get(fragment, ()):
                self.put(doc, start + s, start + e + self.window - 1)
        self.same = []
        return {f for f, flags in late.items() if not flags.all()}

    def keep(self, fragments: set[bytes]) -> None:
        """Go on with these fragments only, as earlier owners of what follows."""
        self.owner = {f: o for f, o in self.owner.items() if f in fragments}
        self.size = sum(map(len, self.owner))

    def forget(self, fragment: bytes) -> None:
        """Leave out a fragment that is the only one of its key: it has nothing to share."""
        del self.owner[fragment]
        self.size -= len(fragment)

    def taken(self) -> pa.RecordBatch:
        docs, spans = self.out
        self.out = ([], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(spans, pa.int64()), pa.array(docs, pa.int64())], names=["key", "doc_id"]
        )


def _span_rows(window: int, block_bytes: int):
    """Repeated spans of fragments that come sorted by key and ``doc_id``.

    A block closes between two keys. A key with more different fragments than
    a block holds is expanded in turns, and the fragments with strings of their
    own stay as owners for the next turn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, last, limit = _Block(window), None, block_bytes
        mine: set[bytes] = set()
        for batch in batches:
            for key, doc, start, end, fragment in zip(*(c.to_pylist() for c in batch.columns)):
                if fragment is None:
                    block.put(doc, start, end)
                    continue
                if key != last:
                    if len(mine) == 1:
                        block.forget(mine.pop())
                    if block.size >= block_bytes:
                        block.expand()
                        yield block.taken()
                        block.keep(set())
                    last, limit, mine = key, 2 * block_bytes, set()
                elif block.size >= limit:
                    block.keep(block.expand() & mine)
                    yield block.taken()
                    limit = max(limit, 2 * block.size)
                block.add(doc, start, fragment)
                mine.add(fragment)
            yield block.taken()
        if block.owner:
            block.expand()
        yield block.taken()

    return run


def _kept_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, runs = [], [], [], []
            for doc, text, first, keys in text_rows(batch, FIRST, KEYS):
                gone = np.zeros(len(text), bool)
                if doc is not None and len(text) >= window:
                    if not first.as_py():
                        gone[:] = True
                    elif keys.is_valid:
                        spans = hash_list(keys).view(np.int64)
                        change = np.zeros(len(text) + 1, np.int64)
                        np.add.at(change, spans >> 32, 1)
                        np.add.at(change, spans & 0xFFFFFFFF, -1)
                        gone = np.cumsum(change[:-1]) > 0
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                runs.append(int((np.diff(gone, prepend=False) & gone).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "kept": pa.array(kept, pa.binary()),
                    **{
                        n: pa.array(v, pa.int64())
                        for n, v in (("n_bytes", sizes), ("n_removed", removed), ("n_spans", runs))
                    },
                }
            )

    return run


def remove_repeated_bytes(
    docs: DataFrame, window_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Per row ``doc_id``, the bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    UTF-8 bytes, and ``kept`` is binary, as a cut may fall inside a character.
    ``n_spans`` counts the maximal removed runs. Strings never reach across
    documents and are judged on the input texts. A null text counts as empty.
    Rows with a null ``doc_id`` keep everything and cause no removal; rows that
    share a ``doc_id`` count as one document.
    """
    if window_bytes < 8:
        raise ValueError("window_bytes must be at least 8")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = with_first_copies(docs)
    keys = texts.mapInArrow(_key_rows(window_bytes), f"key long, {KEY_COLUMNS}")
    fragments = with_keys(texts, in_other_documents(keys)).mapInArrow(
        _fragment_rows(window_bytes), "key long, doc_id long, start int, end int, fragment binary"
    )
    spans = (
        fragments.repartition("key")
        .sortWithinPartitions("key", "doc_id")
        .mapInArrow(_span_rows(window_bytes, block_bytes), "key long, doc_id long")
    )
    schema = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("kept", T.BinaryType()),
            *[T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")],
        ]
    )
    return with_keys(texts, spans).mapInArrow(_kept_rows(window_bytes), schema)
