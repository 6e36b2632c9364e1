"""The trie against plain dictionaries of prefixes."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from exposurekit.llm.conversation_trie import BatchTrie, conversation_trie, fattest


def plain_trie(conversations: dict[int, list]) -> dict:
    """(smallest conversation, depth) to (parent, conversations, children, leaves, saved bytes, ending here)."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    rows = {}
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = [c for c in own if len(conversations[c]) == len(node)]
        parent = members[node[:-1]][0] if node else None
        rows[own[0], len(node)] = (parent, len(own), len(children), len(leaves), saved, ends)
    return rows


def test_fattest_has_the_most_trailing_zeros():
    for low in range(40):
        for high in range(low + 1, 41):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def test_batch_trie_sums_over_all_later_items():
    rng = random.Random(3)
    for _ in range(200):
        rows = ["r" + "".join(rng.choices("ab", k=rng.randrange(0, 12))) for _ in range(rng.randrange(1, 12))]
        weights = [rng.randrange(9) for row in rows for _ in row]
        trie = BatchTrie([row[: i + 1] for row in rows for i in range(len(row))], np.array([len(r) for r in rows]))
        want, k = defaultdict(int), 0
        for row in rows:
            for i in range(len(row)):
                for d in range(i + 1):
                    want[row[: d + 1]] += weights[k]
                k += 1
        places, sums = trie.expanded(np.array(weights).reshape(-1, 1))
        assert {trie.prefixes[p]: s for p, s in zip(places, sums[:, 0].tolist())} == want and len(places) == len(want)


# Made-up chat turns for these tests.
def made_up(rng: random.Random) -> dict[int, list]:
    talk = {}
    for c in range(60):
        start = talk[rng.choice(list(talk))] if talk and rng.random() < 0.7 else []
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "hi", "why not"])) for _ in range(rng.randrange(0, 5))]
        talk[c * 3] = start[: rng.randrange(0, 9)] + turns
    return talk


def test_trie_equals_plain_dictionaries(spark):
    talk = made_up(random.Random(4)) | {1000: [("user", "long")] * 400, 1001: [("user", "long")] * 390, 1002: []}
    rows = [(c, t, role, text, 5, "x") for c, turns in talk.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation", 1, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, high string")
    ids = spark.createDataFrame([(c,) for c in [*talk, 1002]], "conv_id long")
    nodes, ends = conversation_trie(turns.repartition(7), ids)
    ending = defaultdict(list)
    for r in ends.collect():
        ending[r["high"], r["low"]].append(r["conv_id"])
    got = {tuple(r)[2:4]: (*tuple(r)[4:], sorted(ending[r["high"], r["low"]])) for r in nodes.collect()}
    assert got == plain_trie(talk)


def test_null_turns_roles_and_texts_and_no_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (2, None, "", ""), (2, 4, "user", "b"), (3, 1, None, "")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {tuple(r)[2:4]: tuple(r)[4:] for r in conversation_trie(turns).nodes.collect()}
    assert got == {(1, 0): (None, 3, 1, 1, 1), (1, 1): (1, 3, 1, 1, 1), (1, 2): (1, 2, 0, 1, 1)}
    nodes, ends = conversation_trie(turns.limit(0))
    assert nodes.count() == 0 and ends.count() == 0
