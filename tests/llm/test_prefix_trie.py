"""The prefix trie against plain dictionaries of all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from starmart.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key string"


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node of the trie, from all beginnings of all conversations."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                below[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(conv_id)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[c] for c in below[node]) + (len(ids) - 1) * size
        up = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        found.add((ids[0], len(node), up, len(ids), len(below[node]), leaves[node], saved[node], digest))
    return found


def frame(spark, talks):
    # Made-up turns of chats; every third text is NULL where it is empty.
    rows = [(c, n or None, r or None, t or None, "own", "own") for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("kind", ["branching", "copies", "long"])
def test_nodes_match_all_beginnings(spark, kind):
    rng = random.Random(kind)
    if kind == "branching":
        talks = {n: [(rng.choice(["user", "", "bot"]), rng.choice(["", "é", "hello", "a\nb"])) for _ in range(rng.randint(1, 7))] for n in range(400)}
    elif kind == "copies":
        common = [("user", "the same words"), ("bot", "and answer"), ("user", "again")]
        talks = {n * 7: common[: rng.randint(1, 3)] + [("bot", str(k)) for k in range(rng.randint(0, 1))] for n in range(3000)}
    else:
        path = [("user", f"step {n}") for n in range(300)]
        talks = {n: path[: rng.randint(200, 300)] + [("bot", str(rng.randint(0, 3)))] * rng.randint(0, 2) for n in range(60)}
    rows = build_trie(frame(spark, talks)).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == plain_trie(talks)


def test_conversations_without_turns_and_empty_tables(spark):
    talks = {5: [("user", "hi")], 6: [], 2: []}
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    assert {tuple(r) for r in build_trie(frame(spark, talks), ids).collect()} == plain_trie(talks)
    assert {tuple(r) for r in build_trie(frame(spark, talks).where("turn = 1"), ids).collect()} == plain_trie({2: [], 5: [], 6: []})
    assert build_trie(frame(spark, talks).where("turn = 1")).collect() == []
