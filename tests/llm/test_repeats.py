import hashlib
import random

import numpy as np
import pytest

from chartframe.llm import repeats as R


def brute(rows):
    """Removes by looking every window up in all documents of smaller ids."""
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - 49):
            first[raw[k : k + 50]] = min(i, first.get(raw[k : k + 50], i))
    found = {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - 49):
            if first[raw[k : k + 50]] < i:
                gone[k : k + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        found[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return found


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "the", "é", "日本", "stone", "x", "  ", "\n", "river", "q9"])
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(rng.randrange(12, 60)) for _ in range(6)] + ["-" * 200, "ab" * 90]
    texts = [None, "", "short", "y" * 49, "y" * 50, "y" * 50, "y" * 120, "a\0b" * 30, "a\0b" * 40]
    for _ in range(60):
        texts.append(" ".join(rng.choice([text(rng.randrange(1, 80)), rng.choice(shared)]) for _ in range(rng.randrange(1, 5))))
    texts += rng.sample(texts, 12)
    rng.shuffle(texts)
    return [(7 * k - 50, t) for k, t in enumerate(texts)]


def digests(found):
    return {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in found.collect()}


@pytest.mark.parametrize("block", [R.BLOCK_SEGMENTS, 3])
def test_removal_equals_brute_force(spark, documents, monkeypatch, block):
    monkeypatch.setattr(R, "BLOCK_SEGMENTS", block)
    rows = made_up_rows(block)
    assert digests(R.remove_repeats(documents(rows).repartition(5))) == brute(rows)


def test_odd_rows(spark, documents):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(4, text), (4, text), (None, text), (2, "x " + text), (9, None)]
    found = sorted((r.doc_id is None, r.doc_id, r.n_bytes, len(r.kept)) for r in R.remove_repeats(documents(rows).selectExpr("*", "1 as id", "'x' as key")).collect())
    n = len(text)
    assert found == [(False, 2, n + 2, n + 2), (False, 4, n, 0), (False, 4, n, 0), (False, 9, 0, 0), (True, None, n, 0)]
    assert R.remove_repeats(documents([])).count() == 0


def test_suffix_order():
    texts = [b"banana", b"ana", b"bandana", b"\0a", b"ana"]
    width = max(map(len, texts))
    table = np.frombuffer(b"".join(t.rjust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)
    owner, size = R.sorted_suffixes(table, np.array([len(t) for t in texts]))
    found = [texts[o][len(texts[o]) - s :] for o, s in zip(owner, size)]
    assert found == sorted(found) and len(found) == sum(len(t) + 1 for t in texts)
