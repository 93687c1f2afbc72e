"""The conversation trie against a plain dictionary of prefixes. All turns are made up for the tests."""

import hashlib
import random

import pytest

from larder.llm import prefixtrie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, id string, path long, shard int"


def plain_trie(conversations):
    members, ends, size = {}, {}, {}
    for id_, turns in conversations:
        if id_ is None:
            continue
        path = tuple(((t or (None, None))[0] or "", (t or (None, None))[1] or "") for t in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(id_)
            size[path[:d]] = len(path[d - 1][1].encode()) if d else 0
        ends.setdefault(path, []).append(id_)
    rows = set()
    for node, who in members.items():
        below = [p for p in members if p[:len(node)] == node]
        children = sum(len(p) == len(node) + 1 for p in below)
        leaves = sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        rows.add((min(who), len(node), min(members[node[:-1]]) if node else None, len(who), children, leaves,
                  sum((len(members[p]) - 1) * size[p] for p in below), digest))
    return rows


def made_up_conversations():
    rng = random.Random(7)
    talk = [(i, [(rng.choice(["user", "bot"]), rng.choice(["a", "bé", "ccc"])) for _ in range(rng.randint(0, 5))])
            for i in range(120)]
    hot = [(1000 - i, [("user", "hello"), ("bot", "hi"), ("user", "bye")]) for i in range(90)]
    odd = [(500, None), (501, []), (502, [None]), (503, [("", "")]), (504, [(None, "x")]), (None, [("user", "lost")]),
           (505, [("user", "hello")]), (505, [("user", "hello")]), (506, [("us", "erx")]), (507, [("user", "x")])]
    return talk + hot + odd


@pytest.mark.parametrize("turns_per_shard", [10, 60, 10**6])
def test_trie_equals_plain_prefixes(spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(prefixtrie, "_TURNS_PER_SHARD", turns_per_shard)
    rows = made_up_conversations()
    found = prefixtrie.prefix_trie(spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(rows)


def test_no_conversations_no_nodes(spark):
    assert prefixtrie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
