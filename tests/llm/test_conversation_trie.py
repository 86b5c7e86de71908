"""The trie against one built turn by turn in memory."""

import random
from collections import defaultdict
from hashlib import sha256

from cohortlens.llm import conversation_trie as trie_module
from cohortlens.llm.conversation_trie import conversation_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
SCHEMA = "conv_id long, turn long, role string, text string, depth string, a int"


def expected(paths):
    """``paths``: the turns (role, text) of each conversation."""
    members = defaultdict(list)
    for conv, turns in paths.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n[:len(node) + 1] for n in below if len(n) > len(node)}
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        ends = ",".join(map(str, sorted(c for c in convs if len(paths[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, rows, conversations=None):
    nodes = conversation_trie(spark, spark.createDataFrame(rows, SCHEMA), conversations)
    return sorted((tuple(r[c] for c in COLUMNS) for r in nodes.collect()), key=str)


def made_up_chats(rng, n, longest):
    """Invented chats; many begin like an earlier one and then go on in another way."""
    paths = {}
    for conv in rng.sample(range(-50, 30_000), n):
        start = rng.choice([*paths.values()]) if paths and rng.random() < 0.8 else []
        new = [(rng.choice(["user", "bot"]), rng.choice(["", "hi", "été", "漢字"])) for _ in range(rng.choice([0, 1, 3, longest]))]
        paths[conv] = (start[:rng.randrange(len(start) + 1)] + new) or [("user", "hello")]
    return paths


def as_rows(paths, rng):
    rows = [(conv, 7 * i - 3, role, text, "x", 1) for conv, turns in paths.items() for i, (role, text) in enumerate(turns)]
    return rng.sample(rows, len(rows))


def test_nodes_match_a_trie_built_in_memory(spark):
    rng = random.Random(11)
    for n, longest in ((40, 3), (40, 45)):
        paths = made_up_chats(rng, n, longest)
        assert found(spark, as_rows(paths, rng)) == expected(paths)


def test_turns_that_are_counted_apart(spark, monkeypatch):
    monkeypatch.setattr(trie_module, "TURNS_TOGETHER", 10)
    monkeypatch.setattr(trie_module, "IDS_TOGETHER", 3)
    rng = random.Random(12)
    paths = made_up_chats(rng, 40, 9)
    assert found(spark, as_rows(paths, rng)) == expected(paths)


def test_odd_rows(spark):
    rows = [(1, 5, "user", "b", "", 0), (1, None, None, "a", "", 0), (2, 0, "", "a", "", 0), (2, 1, "user", "b", "", 0),
            (2, 1, "user", "b", "", 0), (3, 0, "", None, "", 0), (None, 0, "user", "b", "", 0)]
    paths = {1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "b"), ("user", "b")], 3: [("", "")], 9: []}
    assert found(spark, rows, spark.createDataFrame([(9,), (9,), (1,), (None,)], "conv_id long")) == expected(paths)


def test_no_turns(spark):
    assert found(spark, []) == []
    assert found(spark, [], spark.createDataFrame([(4,), (3,)], "conv_id long")) == expected({4: [], 3: []})
