"""The trie of conversation beginnings against brute force. All chat turns are made up."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from spendlens.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        here, below = members[path], [rows[c] for c in children[path]]
        saved = (len(here) - 1) * len(path[-1][1].encode()) if path else 0
        ends = ",".join(str(c) for c in sorted(here) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        leaves = sum(r[5] for r in below) or 1
        rows[path] = (min(here), len(path), parent, len(here), len(below), leaves, saved + sum(r[6] for r in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(rows.values(), key=str)


def found(df) -> list[tuple]:
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()), key=str)


def test_prefixes_of_long_shared_and_repeated_conversations(spark):
    pick = random.Random(5)
    said = [("user", "héllo"), ("assistant", "hello"), ("user", ""), ("", "hi")]
    conversations = {}
    for conv in range(60):  # copies, and beginnings of earlier conversations that go on in another way
        start = conversations[pick.randrange(conv)] if conv and pick.random() < 0.8 else []
        conversations[conv * 40_000] = conversations[conv] = start[: pick.randrange(30)] + [pick.choice(said) for _ in range(pick.choice([0, 0, 1, 7, 8, 9, 17]))]
    rows = [(conv, i, *turn) for conv, turns in conversations.items() for i, turn in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == by_hand(conversations)


def test_prefixes_with_missing_values_and_clashing_columns(spark):
    rows = [(1, None, "user", "a"), (1, 2, None, None), (2, 5, "user", "a"), (2, 6, "", ""), (None, 1, "user", "a"), (3, 1, "user", "b" * 100_000)]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("block", "prior", "t1", "node", "said")})
    same = [("user", "a"), ("", "")]
    assert found(prefix_trie(table)) == by_hand({1: same, 2: same, 3: [("user", "b" * 100_000)]})


def test_prefixes_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert found(prefix_trie(empty)) == []
    assert found(prefix_trie(empty, spark.createDataFrame([(4,), (3,), (3,)], "conv_id long"))) == by_hand({3: [], 4: []})
