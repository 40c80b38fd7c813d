"""Near copies and repeated passages against brute force, odd rows included."""

import numpy as np
import pytest
import xxhash

from keyflow.llm import byte_repeats, repeats, simhash, word_repeats
from keyflow.llm.components import connected_components
from tests.llm.odd_rows import documents, prose, texts


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}
    for a, b in pairs:
        a, b = root[a], root[b]
        root = {n: min(a, b) if r in (a, b) else r for n, r in root.items()}
    return root


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_near_duplicate_groups(spark, max_bits):
    rows = texts() + [(100 + i, prose(7, 60) + " " + prose(i, 3)) for i in range(60)]
    found = simhash.near_duplicate_groups(documents(spark, rows), max_bits=max_bits).collect()
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    assert sorted((repr(r.doc_id), r.fingerprint) for r in found) == sorted((repr(i), f"{p:016x}") for i, p in prints)
    known = {p for _, p in prints}
    near = [(a, b) for a in known for b in known if a < b and (a ^ b).bit_count() <= max_bits]
    root = groups(near, known)
    first = {}
    for i, p in prints:
        if i is not None:
            first[root[p]] = min(i, first.get(root[p], i))
    for r in found:
        assert r.component_id == first.get(root[int(r.fingerprint, 16)])


def test_fingerprints_at_known_distances(spark):
    bits = [0, 0b111, 0b111 << 40, 1 << 63 | 1 << 31 | 1, (1 << 50) - 1, (1 << 50) - 1 ^ 0b1111, 1 << 20 | 1 << 33]
    signed = [(b - (1 << 64) if b >> 63 else b, n) for n, b in enumerate(bits)]
    distinct = spark.createDataFrame(signed, "bits long, first_id long")
    close = simhash._within_two_bits(distinct, 3)
    pairs = {frozenset(r) for r in close.collect()}
    assert pairs == {frozenset((0, 1 << 20 | 1 << 33))}
    three = simhash._three_bits(simhash._rooted(distinct, connected_components(close, "bits", "low")))
    found = {frozenset(r) for r in three.collect()}
    assert found == {frozenset((0, signed[i][0])) for i in (1, 2, 3)}


def test_drop_near_duplicates_keeps_the_first_with_all_columns(spark):
    docs = documents(spark, [(5, prose(1, 80)), (3, prose(1, 80)), (4, prose(2, 80)), (None, prose(1, 80))])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(repr(r.doc_id) for r in kept.collect()) == ["3", "4", "None"]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 129)]
    roots = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert dict(map(tuple, roots)) == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in (*range(101, 130), 200)}}


def covers(rows, split, width):
    """Per row, its symbols and which of them an earlier document repeats."""
    first = {}
    for i, t in rows:
        symbols = split(t)
        for k in range(len(symbols) - width + 1 if i is not None else 0):
            run = tuple(symbols[k : k + width])
            first[run] = min(i, first.get(run, i))
    for i, t in rows:
        symbols = split(t)
        gone = [False] * len(symbols)
        for k in range(len(symbols) - width + 1 if i is not None else 0):
            if first[tuple(symbols[k : k + width])] < i:
                gone[k : k + width] = [True] * width
        yield i, symbols, gone


@pytest.mark.parametrize("width", [4, 20, 50])
def test_repeated_passages(spark, width):
    docs = documents(spark)
    found = word_repeats.remove_repeated_passages(docs, window_words=width)
    assert set(found.columns) == {*docs.columns, "n_words", "n_removed"}
    expected = [
        (repr(i), len(ws), sum(gone), b" ".join(w for w, g in zip(ws, gone) if not g))
        for i, ws, gone in covers(texts(), lambda t: (t or "").encode().split(), width)
    ]
    got = [(repr(r.doc_id), r.n_words, r.n_removed, b" ".join(r.text.encode().split())) for r in found.collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("width, block", [(8, 1 << 20), (50, 1 << 20), (50, 200)])
def test_repeated_bytes(spark, width, block):
    found = byte_repeats.remove_repeated_bytes(documents(spark), window_bytes=width, block_bytes=block)
    expected = [
        (repr(i), len(b), sum(gone), sum(g and not before for g, before in zip(gone, [False, *gone])),
         bytes(x for x, g in zip(b, gone) if not g))
        for i, b, gone in covers(texts(), lambda t: (t or "").encode(), width)
    ]
    got = [(repr(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
    assert sorted(got) == sorted(expected)


def test_a_passage_of_every_document_is_dealt_out(spark):
    """Only the first document of a batch meets those of other batches."""
    ids = [9, 4, 7, 4, 30]
    hashes = [np.array(h, np.uint64) for h in ([5, 8], [5], [5, 6], [6], [1 << 63])]
    rows = [tuple(r.values()) for r in repeats.key_batch(ids, [hashes], ["key"]).to_pylist()]
    assert sorted(rows, key=repr) == sorted(
        [(5, 4, None, True), (5, 7, 7, True), (5, 9, 9, True), (6, 4, None, True), (6, 7, 7, True),
         (8, 9, None, False), (-(1 << 63), 30, None, False)], key=repr)
    shared = prose(1, 60)
    docs = documents(spark, [(i, f"{prose(i + 50, 9)} {shared} {prose(i + 900, 9)}") for i in range(400)])
    windows = word_repeats.remove_repeated_passages(docs).where("n_removed >= 60")
    assert {r.doc_id for r in windows.collect()} == set(range(1, 400))
    size = len(shared.encode())
    for r in byte_repeats.remove_repeated_bytes(docs).collect():
        assert (r.n_removed >= size) == (r.doc_id > 0)


def test_difference_covers_hold_every_difference():
    for period, residues in word_repeats.COVERS.items():
        assert {(a - b) % period for a in residues for b in residues} == set(range(period))


def test_empty_tables(spark):
    docs = documents(spark).where("false")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
    assert word_repeats.remove_repeated_passages(docs).count() == 0
    assert byte_repeats.remove_repeated_bytes(docs).count() == 0
