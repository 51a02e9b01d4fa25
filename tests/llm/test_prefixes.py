"""Chat turns in this file are made up for the tests."""

import hashlib
import random
import re

from chartframe.llm import prefixes as P

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn int, role string, text string"


def tree(chats):
    """The rows of ``prefix_tree`` from a walk over all prefixes of {conv_id: [(role, text)]}."""
    members = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.add((min(convs), len(prefix), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_tree_equals_a_walk_over_all_prefixes(spark):
    rng = random.Random(5)
    chats = {}
    for c in rng.sample(range(-20, 400), 150):
        old = rng.choice(list(chats.values())) if chats and rng.random() < 0.8 else []
        new = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "so", "hm\tno  yes", "ok ok ok"])) for _ in range(rng.choice([0, 1, 3, 9, 20]))]
        chats[c] = old[: rng.randrange(len(old) + 1)] + new
    rows = [(c, t, r or None, x or None) for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    got = P.prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == tree(chats)


def test_odd_rows(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, 0, "user", "a"), (None, 0, "user", "a"), (3, 1, "x", "b"), (3, 1, "x", "a"), (4, 2, "x", "a"), (4, 2, "x", "b")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as block", "'x' as node", "2 as at", "3 as words")
    found = {(r.conv_id, r.depth): r for r in P.prefix_tree(turns).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (3, 1), (3, 2)}
    assert found[1, 1].n_convs == 2 and found[3, 2].n_convs == 2 and found[1, 0].n_leaves == 2
    assert P.prefix_tree(turns.limit(0)).count() == 0
