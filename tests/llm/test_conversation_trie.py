"""The trie of conversations against one that lists every prefix."""

import hashlib
import random
from collections import defaultdict

import pytest

from shelfwise.llm import conversation_trie as module
from shelfwise.llm.conversation_trie import prefix_report

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def all_prefixes(conversations):
    """What the report says, from sets of all prefixes; ``conversations`` maps ids to lists of turns."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
        ends[turns].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def reported(spark, conversations, ids=None):
    # Invented turns.
    rows = [(conv, turn, role, text, "x") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    more = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = prefix_report(spark.createDataFrame(rows, SCHEMA), more).collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in got)


def made(count, seed):
    """Conversations that copy, extend or leave earlier ones at any turn."""
    draw = random.Random(seed)
    made = {0: [("system", "be kind")] * 3}
    for conv in range(1, count):
        start = made[draw.choice(list(made))]
        kept = start[:draw.randint(0, len(start))]
        made[conv] = kept + [("user", draw.choice("abc") * draw.randint(0, 5)) for _ in range(draw.choice([0, 0, 1, 2, 5, 20]))]
    return made


@pytest.mark.parametrize("batches", [(1, 16), (4, 8, 16)])
def test_report_equals_the_list_of_all_prefixes(spark, monkeypatch, batches):
    monkeypatch.setattr(module, "BATCHES", batches)
    monkeypatch.setattr(module, "BLOCK", 4)
    monkeypatch.setattr(module, "EDGE_BLOCK", 3)
    monkeypatch.setattr(module, "IDS", 16)
    conversations = made(150, len(batches))
    assert reported(spark, conversations, conversations) == all_prefixes(conversations)


def test_equal_long_and_turnless_conversations(spark):
    long = [("user", str(i)) for i in range(700)]
    conversations = {i: [("user", "hello"), ("assistant", "good day")] for i in range(3, 60)} | {
        1: long, 2: long[:650] + [("user", "other")], 70: []}
    assert reported(spark, conversations, [70]) == all_prefixes(conversations)


def test_nulls_repeated_rows_and_empty_tables(spark):
    # Invented turns.
    rows = [(1, 2, "user", None, "x"), (1, None, None, "first", "x"), (2, 0, "", "first", "x"), (2, 1, "user", "", "x"),
            (2, 1, "user", "", "x"), (None, 0, "user", "lost", "x")]
    got = sorted((r.depth, r.conv_id, r.n_convs) for r in prefix_report(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 2, 1)]
    assert prefix_report(spark.createDataFrame([], SCHEMA)).collect() == []
