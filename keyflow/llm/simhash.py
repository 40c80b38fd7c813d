"""Near-duplicate documents by SimHash fingerprints.

A fingerprint keeps, for each of 64 bits, the majority over the hashes of a
text's word shingles, so similar texts get fingerprints that differ in few
bits. Texts within ``max_bits`` (1 to 3) differing bits are linked, and linked
texts form groups.

The search meets in the middle: two fingerprints ``d`` bits apart share a
variant that is about half of ``d`` away from each. Every distinct fingerprint
emits the variants within one bit of itself; equal variants prove a distance of
at most two, and linking the few fingerprints of a variant to its smallest one
needs no pairs. Fingerprints three bits apart agree to within one bit on one
half: there the variants of that half meet, and the colliding pairs are
verified. As three is odd, one of such a pair has an even number of set bits;
only those wait, and only the others emit. Pairs that the first step has put in
one group already are not compared again, so a large group of near copies stays
cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyflow.llm.components import connected_components
from keyflow.llm.scratch import written

HASH_SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_HALVES = (0xFFFFFFFF, 0xFFFFFFFF00000000)
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer than ``shingle_words`` words is one shingle.
    """
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, total = xxhash.xxh64_digest, len(starts)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        hashes = b"".join(
            [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, bits long"
    )


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(masks: list[int]) -> F.Column:
    """One row per mask, the constant array generated inside the scan's code."""
    return F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks]))


def _within_two_bits(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a variant, each to the variant's smallest."""
    reach = [0] + [1 << i for i in range(64)]
    variants = distinct.select("bits", _flips(reach).alias("flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("variant")
    )
    same = Window.partitionBy("variant")  # at most 65 rows: the variant's own neighbourhood
    links = variants.withColumn("low", F.min("bits").over(same)).where("bits != low")
    if max_bits == 1:
        # A shared variant allows two bits; the pairs of one bit include the variant itself.
        links = variants.where("bits != variant").select(F.col("variant").alias("low"), "bits").join(
            distinct.select(F.col("bits").alias("low")), "low"
        )
    return links.select("bits", "low").distinct()


def _three_bits(grouped: DataFrame) -> DataFrame:
    """Links between fingerprints of different groups that differ in exactly three bits."""
    odd = F.bit_count("bits") % 2 == 1
    waiting = grouped.where(~odd).select(
        F.col("bits").alias("other"),
        F.col("root").alias("other_root"),
        F.explode(F.array(*[F.col("bits").bitwiseAND(F.lit(_signed(h))) for h in _HALVES])).alias("part"),
    )
    low, high = ([0] + [1 << i for i in range(s, s + 32)] for s in (0, 32))
    emitted = None
    for half, masks in zip(_HALVES, (low, high)):
        rows = grouped.where(odd).select("bits", "root", _flips(masks).alias("flip"))
        part = F.col("bits").bitwiseXOR(F.col("flip")).bitwiseAND(F.lit(_signed(half)))
        rows = rows.select("bits", "root", part.alias("part"))
        emitted = rows if emitted is None else emitted.union(rows)
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= 3
    return (
        emitted.join(waiting, "part")
        .where((F.col("root") != F.col("other_root")) & near)
        .select("bits", F.col("other").alias("low"))
    )


def _rooted(distinct: DataFrame, roots: DataFrame) -> DataFrame:
    return distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each row's fingerprint and group: ``doc_id, fingerprint, component_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``fingerprint`` has 16 lowercase hex digits. ``component_id`` is the
    smallest ``doc_id`` that can be reached over links of at most ``max_bits``
    differing bits, the row's own included. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Repeated rows are all
    returned. Rows with a null ``doc_id`` take part and get the smallest id of
    their group, or null if the group has none.
    """
    if max_bits not in (1, 2, 3):
        raise ValueError("max_bits must be 1, 2 or 3")
    hashed = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = hashed.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    links = _within_two_bits(distinct, max_bits)
    roots = connected_components(links, "bits", "low")
    if max_bits == 3:
        grouped = written(_rooted(distinct, roots), "fingerprint-groups")
        links = _three_bits(grouped).union(roots.select("node", "root"))
        roots = connected_components(links, "bits", "low")
    grouped = _rooted(distinct, roots)
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(firsts, "root").select("bits", "component_id")
    return hashed.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    All columns are kept. Rows with a null ``doc_id`` stay, as they cannot be told apart.
    """
    copies = (
        near_duplicate_groups(docs, shingle_words, max_bits)
        .where("doc_id != component_id")
        .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType))
        .distinct()
    )
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
