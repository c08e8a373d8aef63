"""The conversation trie against plain dictionaries. All turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from orderly.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        words = (len(ids) - 1) * len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += words
            leaves[node[:depth]] += not children[node]
    return Counter(
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest())
        for node, ids in members.items()
    )


@pytest.mark.parametrize("height", [3, 32])
def test_trie_equals_plain_dictionaries(spark, height):
    rng = random.Random(6)
    conversations = {i * 3 - 9: [(rng.choice("ua"), rng.choice(["x y", "", "z"])) for _ in range(rng.randint(1, 9))] for i in range(80)}
    # One conversation holds most rows, so tasks have to hand it over.
    conversations[70_000] = [("u", f"turn {i % 7}") for i in range(200)]
    conversations[70_001] = conversations[70_000][:120] + [("a", "other end")]
    rows = [
        (i, 5 * n if n else None, role or None, text or None, "kept out")
        for i, turns in conversations.items() for n, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    rows += [(None, 1, "u", "no conversation", None)]
    conversations |= {500: [], 501: []}
    ids = spark.createDataFrame([(500,), (501,), (0,), (None,)], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, TURNS), ids, height)
    assert Counter(map(tuple, found.collect())) == expected(conversations)


def test_repeated_rows_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "u", "a b", "")] * 2 + [(2, 0, "u", "a b", "")], TURNS)
    assert Counter(map(tuple, conversation_trie(turns).collect())) == expected({1: [("u", "a b")] * 2, 2: [("u", "a b")]})
    assert conversation_trie(turns.where("false")).count() == 0
