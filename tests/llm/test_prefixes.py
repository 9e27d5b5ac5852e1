"""The prefix tree of conversations against a plain one built turn by turn. All turns are made up."""

import hashlib
import random
from collections import defaultdict

from geoledger.llm.prefixes import NODE, end_digests, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth int, p1 string"


def plain(conversations):
    members, ends, children, leaves, saved = defaultdict(list), defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].split()) if node else 0
            leaves[node[:depth]] += not children[node]
    return [(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, ids in members.items()]


def built(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    nodes, ends = prefix_tree(turns, ids)
    nodes = nodes.join(end_digests(ends), NODE, "left").fillna(hashlib.sha256(b"").hexdigest(), ["ends_sha256"])
    return list(map(tuple, nodes.drop(*NODE).collect()))


def same(found, right):
    return sorted(map(repr, found)) == sorted(map(repr, right))


def test_equals_plain_tree(spark):
    rng = random.Random(2)
    conversations = {}
    for conv_id in rng.sample(range(-50, 4000), 500):
        turns = [(("user", "bot")[d % 2], rng.choice(["a", "b b", "", "c  d e"])) for d in range(rng.randint(1, 6))]
        conversations[conv_id] = turns if rng.random() < 0.6 else [("user", "hello there"), ("bot", "how are you")]
    conversations[5001] = [("user", "a")] * 700
    rows = [(c, None if d == 0 else d, r or None, t or None) for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    assert same(built(spark, rows), plain(conversations))


def test_odd_conversations(spark):
    ids = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    rows = [(1, 1, "user", "x y"), (1, 1, "user", "x y"), (2, 1, "user", "x y"), (None, 1, "user", "lost")]
    assert same(built(spark, rows, ids), plain({1: [("user", "x y")] * 2, 2: [("user", "x y")], 9: []}))
    assert built(spark, []) == []
