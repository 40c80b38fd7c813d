"""The trie of conversations against one built from dictionaries."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from keyflow.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, top string"


def expected(conversations):
    """``conversations`` maps each id to its turns in order."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        parents = {m[:-1] for m in members if m}
        saved = [(len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(m[:-1] == node and m != () for m in members), sum(m not in parents for m in below), sum(saved),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows)


def made_up(seed, count):
    """Short chats, made up for the test, that often begin alike."""
    pick = random.Random(seed)
    words = ["", "a b", "é\tc d", " "]
    turn = lambda: (pick.choice(["user", "bot", ""]), pick.choice(words))
    chats = {i: tuple(turn() for _ in range(pick.randint(0, 4))) for i in pick.sample(range(1000), count)}
    common = tuple(("user", f"the same {i}") for i in range(9))
    chats |= {2000 + i: common[: pick.randint(5, 9)] + chats[pick.choice(list(chats))] for i in range(count // 2)}
    return chats | {3000: common * 12, 3001: common * 12}


def rows(chats):
    """Turns numbered with gaps; the first has no number, empty values are null."""
    return [
        (i, None if n == 0 else n * 3, role or None, text or None, "x", "y")
        for i, turns in chats.items() for n, (role, text) in enumerate(turns)
    ]


@pytest.mark.parametrize("container_turns", [1, 30, 4096])
@pytest.mark.parametrize("seed", [1, 2])
def test_nodes(spark, seed, container_turns):
    chats = made_up(seed, 150)
    turns = rows(chats) + [(None, 1, "user", "no conversation", "x", "y")]
    random.Random(seed).shuffle(turns)
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    found = conversation_trie(spark.createDataFrame(turns, SCHEMA).repartition(5), ids, container_turns).collect()
    assert sorted(map(tuple, found)) == expected(chats)


def test_without_turns_or_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    ids = spark.createDataFrame([(4,), (3,), (None,)], "conv_id long")
    assert [tuple(r) for r in conversation_trie(none, ids).collect()] == expected({3: (), 4: ()})
