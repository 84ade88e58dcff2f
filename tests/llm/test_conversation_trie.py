"""The trie of conversations against a plain count of every beginning. All turns are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from cropscope.llm.conversation_trie import prefix_trie, subtree_totals


def plain_trie(conversations):
    """Rows of the trie by comparing every beginning with every other."""
    members = {}
    for key, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(key)
    rows = set()
    for node, keys in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(k) for k in sorted(keys) if len(conversations[k]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(keys), len(node), parent, len(keys), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("most_in_task", [7, 1000])
def test_trie_matches_a_plain_count(spark, most_in_task):
    rng, conversations = random.Random(6), {}
    common = [[("user", f"t{rng.randrange(3)} a\tb"), ("assistant", "")] * 6 for _ in range(3)]
    for key in range(90):
        turns = rng.choice(common)[: rng.randint(0, 9)] + [("user", rng.choice(["x", "y  z", "é ü", "\x1f"])) for _ in range(rng.randint(0, 2))]
        conversations[rng.randrange(10**6)] = turns if key % 3 else common[0]
    conversations[5] = [("user", "long")] * 70
    rows = [(k, i if i else None, r or None, t or None, "x") for k, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no key", "x")], "conv_id long, turn long, role string, text string, node string")
    keys = spark.createDataFrame([(k,) for k in [*conversations, 5, None]], "conv_id long")
    got = prefix_trie(turns, keys, most_in_task=most_in_task).collect()
    assert len(got) == len(plain_trie(conversations)) and {tuple(r) for r in got} == plain_trie(conversations)


def test_empty_tables_and_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 0, "a", "x y"), (1, 0, "a", "x y"), (2, 0, "a", "x y")], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns.where("false")).count() == 0
    assert {(r["depth"], r["n_convs"], r["saved_tokens"]) for r in prefix_trie(turns).collect()} == {(0, 2, 2), (1, 2, 2), (2, 1, 0)}


def test_subtree_totals_of_chains_stars_and_random_forests():
    rng = np.random.default_rng(2)
    for n, parent in [(500, np.arange(500) - 1), (500, np.where(np.arange(500), 0, -1)), (0, np.zeros(0, np.int64)), (300, np.array([rng.integers(-1, max(i, 1)) if i else -1 for i in range(300)]))]:
        depth, values = np.zeros(n, np.int64), rng.integers(0, 99, (n, 2))
        for i in range(n):
            depth[i] = depth[parent[i]] + 1 if parent[i] >= 0 else 0
        plain = values.copy()
        for i in range(n - 1, -1, -1):
            if parent[i] >= 0:
                plain[parent[i]] += plain[i]
        assert (subtree_totals(parent, depth, values) == plain).all()
