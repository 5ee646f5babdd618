"""The prefix trie and its list ranking compared with brute force. All
conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from starling.llm import linked_lists
from starling.llm.linked_lists import rank_list, running
from starling.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def _expected(conversations):
    """Every node by plain recursion over whole prefixes."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(conv)
            if k:
                children[tuple(turns[:k - 1])].add(tuple(turns[:k]))
        ends[tuple(turns)].append(conv)

    def total(node, value, fold):
        return fold(value(node), [total(child, value, fold) for child in children[node]])

    rows = set()
    for node, convs in members.items():
        saved = total(node, lambda x: (len(members[x]) - 1) * len(x[-1][1]) if x else 0, lambda own, below: own + sum(below))
        leaves = total(node, lambda x: 0, lambda own, below: sum(below) or 1)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                  leaves, saved, digest))
    return rows


def test_trie_matches_brute_force(spark):
    draw = random.Random(5)
    conversations = {c: [(draw.choice("ab"), "x" * draw.choice([0, 1, 1, 3])) for _ in range(draw.randrange(7))]
                     for c in range(-20, 200)}
    conversations |= {c: [("a", "same")] * 4 for c in range(300, 360)}
    rows = [(c, t, role, text, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()}
    assert got == _expected(conversations)


def test_odd_turns_have_a_defined_order(spark):
    rows = [(1, None, None, "b", ""), (1, 0, "u", None, ""), (1, 0, "u", None, ""), (None, 0, "u", "lost", ""),
            (2, 5, "", "b", ""), (2, 7, "u", "", ""), (2, 7, "v" * 99, "ü" * 100_000, "")]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == _expected({1: [("", "b"), ("u", ""), ("u", "")], 2: [("", "b"), ("u", ""), ("v" * 99, "ü" * 100_000)]})
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_a_long_scattered_list_is_ranked_in_several_steps(spark):
    names = [(a, b) for a in range(-40, 60) for b in range(20)]
    random.Random(3).shuffle(names)
    links = [(*name, *following) for name, following in zip(names, [*names[1:], (None, None)])]
    ranked = rank_list(spark.createDataFrame(links, "a long, b long, next_a long, next_b long"), per_task=300).collect()
    assert {(r["a"], r["b"]): r["position"] for r in ranked} == {name: i for i, name in enumerate(names)}


def test_running_totals_cross_blocks(spark, monkeypatch):
    monkeypatch.setattr(linked_lists, "BLOCK", 7)
    rows = spark.range(100).selectExpr("id % 2 as k", "id div 2 as at", "id as v")
    got = {(r["k"], r["at"]): r["v"] for r in running(rows, ["k"], "at", ["v"]).collect()}
    assert got == {(k, at): sum(2 * i + k for i in range(at + 1)) for k in (0, 1) for at in range(50)}
