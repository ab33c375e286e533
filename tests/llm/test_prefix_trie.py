"""The conversation trie against one built from Python tuples."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from matchcast.llm.prefix_trie import summarize_trie

SCHEMA = "conv_id long, turn long, role string, text string, block string, level string"


def _plain(rows, more=()):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()} | {c: () for c in more if c not in turns}
    members, children = defaultdict(list), defaultdict(set)
    for c, own in told.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(c)
            if d:
                children[own[: d - 1]].add(own[:d])
    leaves, saved, nodes = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path])
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode())
        ends = ",".join(str(c) for c in sorted(members[path]) if len(told[c]) == len(path))
        nodes.add((
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
            len(children[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return nodes


def _trie(spark, rows, more=None):
    turns = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)
    ids = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id long")
    out = summarize_trie(turns, ids).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    ).collect()
    assert len(out) == len(set(out))
    return {tuple(row) for row in out}


def test_equals_plain_trie_over_many_column_blocks(spark):
    rng = random.Random(5)
    rows = []
    # Made-up chats: long common beginnings that part at any turn, also beyond several blocks of columns.
    stems = [[rng.choice("äb") * rng.randrange(3) for _ in range(70)] for _ in range(3)]
    for conv_id in range(60):
        stem, shared = rng.choice(stems), rng.choice([0, 3, 7, 8, 9, 16, 17, 40, 69])
        texts = stem[:shared] + [rng.choice("xyz") for _ in range(rng.randrange(4))]
        rows += [(conv_id, turn, "user" if turn % 2 else None, text) for turn, text in enumerate(texts)]
    rows += [(200, None, "user", "first"), (200, -1, "user", None), (200, 5, "user", "x"), (200, 5, "user", "x"), (None, 0, "user", "x")]
    assert _trie(spark, rows, range(80)) == _plain(rows, range(80))


def test_without_turns(spark):
    assert _trie(spark, []) == set()
    assert _trie(spark, [], [7, 3, 12]) == _plain([], [7, 3, 12])
