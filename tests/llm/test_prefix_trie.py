"""The trie of conversations against one built in memory.  Chat turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from basketlens.llm.prefix_trie import prefix_trie


def by_hand(conversations: dict[int, tuple]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conversation)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    totals = defaultdict(lambda: [0, 0])
    for node, own in members.items():
        saved = (len(own) - 1) * len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            totals[node[:depth]][0] += not children[node]
            totals[node[:depth]][1] += saved
    ends = {node: sorted(c for c in own if len(conversations[c]) == len(node)) for node, own in members.items()}
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), *totals[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, own in members.items()
    }


@pytest.mark.parametrize("height", [None, 2, 5])
def test_trie_equals_one_built_in_memory(spark, height):
    draw = random.Random(3)
    chats = {n: tuple((("user", "bot")[at % 2], draw.choice(["hi", "yes please", "", "no  thanks\tthen"])) for at in range(draw.choice([0, 1, 2, 4, 11]))) for n in range(-30, 3000, 17)}
    chats |= {n: (("user", "hi"), ("bot", "the same to all")) for n in range(5000, 8000)}
    rows = [(n, turn or None, role, text or None, "clash") for n, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(n,) for n in chats] + [(None,)], "conv_id long")
    assert {tuple(row) for row in prefix_trie(turns, ids, height).collect()} == by_hand(chats)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
