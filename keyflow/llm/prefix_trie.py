"""A trie of conversations: which openings they share, and the tokens that saves.

A turn is known by a 128-bit hash of its role and text, a conversation by its turns'
hashes in a row (its path). Equal conversations are counted once, with weight. The trie
is then built as a burst trie. Conversations lie in containers below the trie's heads, at
first one for each first turn. A container with too many turns bursts: its common
opening becomes part of the heads, and its conversations go to new containers by
their next turn. The containers that remain are sorted and swept into nodes, many at
a time in every task; what they hold in sum is added to the heads above them.

No task holds more than one container: ``container_turns`` turns, or one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.scratch import written

#: Turns that a container holds before it bursts.
CONTAINER_TURNS = 4096
#: Bytes of a turn's hash in a path.
STEP = 16
WORD = r"[^\x20\x09-\x0D]+"

RUNS = "path_hash binary, first_id long, n long, ids string"
GROUPS = "conv_id long, n_convs long, ends_sha256 string"
NODES = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("depth", T.LongType()),
        T.StructField("parent_conv_id", T.LongType()),
        T.StructField("n_convs", T.LongType()),
        T.StructField("n_children", T.LongType()),
        T.StructField("n_leaves", T.LongType()),
        T.StructField("saved_tokens", T.LongType()),
        T.StructField("ends_sha256", T.StringType()),
        # Of a container's topmost node: the path of the head above it and its turns' words.
        T.StructField("head", T.BinaryType()),
        T.StructField("head_words", T.ArrayType(T.LongType())),
    ]
)
COLUMNS = [f.name for f in NODES.fields[:8]]
NO_CONVERSATION = hashlib.sha256(b"").hexdigest()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path, words``: each conversation's turns as hashes and numbers of words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    named = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    read = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.md5(named).alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n")).alias("step"),
    )
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        read = read.unionByName(known, allowMissingColumns=True)
    rows = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return rows.select(
        "conv_id", F.unhex(F.array_join("steps.id", "")).alias("path"), F.col("steps.n").alias("words")
    )


def _id_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted ids of equal conversations as comma-joined texts, each from one batch."""
    for rows in batches:
        keys, ids = rows["path_hash"].to_numpy(), rows["conv_id"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(rows) else []
        ends = [*starts[1:], len(rows)]
        runs = [(keys[a], ids[a], b - a, ",".join(map(str, ids[a:b].tolist()))) for a, b in zip(starts, ends)]
        yield pd.DataFrame(runs, columns=["path_hash", "first_id", "n", "ids"])


def _id_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The smallest id, number and digest of each group's ids, from its runs in order."""
    current = digest = None
    first = n = 0
    for runs in batches:
        done = []
        for key, start, count, ids in runs.itertuples(index=False):
            if key != current:
                if digest:
                    done.append((first, n, digest.hexdigest()))
                current, first, n, digest = key, start, 0, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
            n += count
        yield pd.DataFrame(done, columns=["conv_id", "n_convs", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(first, n, digest.hexdigest())], columns=["conv_id", "n_convs", "ends_sha256"])


def _distinct(paths: DataFrame) -> DataFrame:
    """Each different path once, with the smallest, the number and a digest of its conversations.

    A digest needs all ids in order. Ids are joined to long texts over the whole
    cluster first, so the task that reads a very common conversation reads few rows.
    """
    keyed = paths.select(F.unhex(F.md5("path")).alias("path_hash"), "conv_id")
    ordered = keyed.repartitionByRange("path_hash", "conv_id").sortWithinPartitions("path_hash", "conv_id")
    runs = ordered.mapInPandas(_id_runs, RUNS).repartition("path_hash").sortWithinPartitions("path_hash", "first_id")
    return runs.mapInPandas(_id_digests, GROUPS).join(paths, "conv_id")


def common_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two paths begin."""
    at, end = 0, min(len(a), len(b))
    while at < end and a[at : at + STEP] == b[at : at + STEP]:
        at += STEP
    return at // STEP


@F.pandas_udf(T.LongType())
def _common_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([common_turns(*pair) for pair in zip(a, b)], dtype="int64")


def _opening(turns: Column | str) -> Column:
    """The part of ``path`` that holds its first ``turns`` turns."""
    return F.substring("path", F.lit(1), (F.col(turns) if isinstance(turns, str) else turns).cast("int") * STEP)


def _in_containers(distinct: DataFrame, container_turns: int) -> DataFrame:
    """``distinct`` with ``top``, the depth at which each path's container begins.

    Paths shorter than that end at a head. Every round splits the containers that are
    too large at their first difference; only their conversations go to the next round.
    """
    active, settled = distinct.withColumn("top", F.lit(1).cast("long")), []
    while True:
        length = F.length("path") / STEP
        held = active.where(length >= F.col("top")).withColumn("container", _opening("top"))
        sizes = held.groupBy("container").agg(
            F.sum(length - F.col("top") + 1).alias("turns"), F.min("path").alias("low"), F.max("path").alias("high")
        )
        large = sizes.where((F.col("turns") > container_turns) & (F.col("low") != F.col("high")))
        burst = written(large.select("container", (_common_turns("low", "high") + 1).alias("next_top")), "burst-containers")
        if burst.isEmpty():
            settled.append(active)
            break
        marked = active.withColumn("container", _opening("top")).join(burst, "container", "left").drop("container")
        settled.append(marked.where("next_top IS NULL").drop("next_top"))
        moved = marked.where("next_top IS NOT NULL").withColumn("top", F.col("next_top")).drop("next_top")
        active = written(moved, "burst-conversations")
    result = settled[0]
    for rows in settled[1:]:
        result = result.unionByName(rows)
    return result


@dataclass
class _Node:
    """A node whose conversations are still being read."""

    depth: int
    words: int
    conv_id: int
    n_convs: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = NO_CONVERSATION
    children: list[int] = field(default_factory=list)


def _swept(container: list[tuple]) -> list[list]:
    """The nodes of one container, from its paths in order, as rows of ``NODES``."""
    nodes: list[list] = []
    open_nodes: list[_Node] = []
    top = container[0][5]

    def close() -> None:
        node = open_nodes.pop()
        saved = node.saved + (node.n_convs - 1) * node.words
        leaves = node.leaves or 1
        for child in node.children:
            nodes[child][2] = node.conv_id
        row = [node.conv_id, node.depth, None, node.n_convs, len(node.children), leaves, saved, node.ends, None, None]
        nodes.append(row)
        if open_nodes:
            above = open_nodes[-1]
            above.conv_id = min(above.conv_id, node.conv_id)
            above.n_convs += node.n_convs
            above.leaves += leaves
            above.saved += saved
            above.children.append(len(nodes) - 1)

    before = b""
    for path, words, conv_id, n_convs, ends, _ in container:
        shared = common_turns(before, path)
        while open_nodes and open_nodes[-1].depth > shared:
            close()
        for depth in range(max(shared + 1, top), len(path) // STEP + 1):
            open_nodes.append(_Node(depth, int(words[depth - 1]), conv_id))
        last = open_nodes[-1]
        last.conv_id, last.n_convs, last.ends = conv_id, n_convs, ends
        before = path
    while open_nodes:
        close()
    nodes[-1][8:] = before[: (top - 1) * STEP], words[: top - 1]
    return nodes


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of all containers of a task; each container's paths arrive in a row."""
    container, name = [], None
    for rows in batches:
        nodes = []
        for row in rows.itertuples(index=False, name=None):
            opening = row[0][: row[5] * STEP]
            if container and opening != name:
                nodes += _swept(container)
                container = []
            name = opening
            container.append(row)
        yield pd.DataFrame(nodes, columns=NODES.fieldNames())
    if container:
        yield pd.DataFrame(_swept(container), columns=NODES.fieldNames())


def _heads(tops: DataFrame, ended: DataFrame) -> DataFrame:
    """The nodes above all containers, from the containers' sums and the paths that end there."""
    parts = tops.select(
        F.col("head").alias("path"), F.col("head_words").alias("words"), "conv_id", "n_convs",
        "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"),
    ).unionByName(
        ended.select(
            "path", "words", "conv_id", "n_convs", F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "ends_sha256"
        )
    )
    last = (F.length("path") / STEP).cast("int")
    above = parts.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("depth"))
    is_last = F.col("last") == F.col("depth")
    own_words = F.when(F.col("depth") > 0, F.get("words", F.col("depth") - 1)).otherwise(0)
    summed = above.select("*", _opening("depth").alias("node"), own_words.alias("own_words")).groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.count_if(is_last & F.col("ends_sha256").isNull()).alias("containers"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_below"),
        F.max("own_words").alias("own_words"),
        F.max(F.when(is_last, F.col("ends_sha256"))).alias("ends_sha256"),
    )
    heads = written(summed.withColumn("saved", (F.col("n_convs") - 1) * F.col("own_words")), "trie-heads")
    spread = heads.select(
        F.col("node").alias("path"), "saved", F.col("depth").alias("from"),
        F.explode(F.sequence(F.lit(0), "depth")).alias("depth"),
    )
    below = spread.groupBy(_opening("depth").alias("node")).agg(
        F.sum("saved").alias("saved_heads"), F.count_if(F.col("from") == F.col("depth") + 1).alias("heads")
    )
    children = F.col("containers") + F.col("heads")
    return heads.join(below, "node").select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs", children.alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_below") + F.col("saved_heads")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_CONVERSATION)).alias("ends_sha256"),
    )


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS
) -> DataFrame:
    """One row for each different opening of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read. Turns are
    ordered by ``turn``, nulls first, and by their hash where the number repeats.
    ``conversations`` may name further ``conv_id`` that have no turns. Null roles and
    texts are empty; rows without ``conv_id`` belong to no conversation and don't count.
    Without conversations there are no rows.

    A node is named by its smallest conversation (``conv_id``) and ``depth``; the root has
    depth 0. ``n_convs`` conversations begin with it and ``n_children`` turns follow it.
    ``n_leaves`` and ``saved_tokens`` count its whole subtree: ends of the trie, and words
    that need no second reading. ``ends_sha256`` is a digest of the ids, ascending and
    comma-joined, of the conversations that end with it.
    """
    paths = written(_paths(turns, conversations), "conversation-paths")
    distinct = written(_distinct(paths), "distinct-conversations")
    placed = _in_containers(distinct, container_turns)
    in_container = F.length("path") >= F.col("top") * STEP
    shards = placed.where(in_container).repartition(_opening("top")).sortWithinPartitions("path")
    rows = shards.select("path", "words", "conv_id", "n_convs", "ends_sha256", "top")
    nodes = written(rows.mapInPandas(_sweep, NODES), "trie-nodes")
    heads = written(_heads(nodes.where("head IS NOT NULL"), placed.where(~in_container)), "summed-heads")
    named = heads.select(F.col("node").alias("head"), F.col("conv_id").alias("head_conv_id"))
    above = F.when(F.col("depth") > 0, F.substring("node", F.lit(1), (F.col("depth").cast("int") - 1) * STEP))
    upper = heads.select("*", F.lit(None).cast("long").alias("parent_conv_id"), above.alias("head"))
    every = nodes.select(*COLUMNS, "head").unionByName(upper.select(*COLUMNS, "head"))
    parent = F.coalesce("parent_conv_id", "head_conv_id").alias("parent_conv_id")
    return every.join(named, "head", "left").select(*[parent if c == "parent_conv_id" else c for c in COLUMNS])
