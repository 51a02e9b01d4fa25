import numpy as np
import pytest

from chartframe.llm import near_duplicates as N
from tests.llm.test_ngram_join import brute, varied_rows


@pytest.mark.parametrize("size,percent", [(4, 80), (5, 85), (1, 60)])
def test_groups_equal_all_pairs(spark, documents, size, percent):
    rows = varied_rows(size + 10)
    got = N.near_duplicates(documents(rows), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_groups_split_over_blocks(spark, documents, monkeypatch):
    rows = varied_rows(3)
    monkeypatch.setattr(N, "BLOCK_SHINGLES", 64)
    got = N.near_duplicates(documents(rows), 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows, 4, 80)


def test_odd_rows(spark, documents):
    text, other = "a b c d e f g h i j", "k l m n o p q r s t"
    rows = [(7, text), (7, other), (None, text), (3, text), (9, None), (8, " \n"), (None, "z"), (None, None)]
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in N.near_duplicates(documents(rows)).collect()))
    assert got == [(0, 0, 0, False), (0, 1, 0, False), (0, 6, 3, False), (3, 6, 3, True), (7, 6, 3, False), (7, 6, 7, True), (8, 0, 8, True), (9, 0, 9, True)]
    assert N.near_duplicates(documents([])).count() == 0
    extra = documents([(1, text)]).selectExpr("*", "1 as component_id", "'x' as row", "2 as n", "3 as signature")
    assert [tuple(r) for r in N.near_duplicates(extra).collect()] == [(1, 6, 1, True)]


def test_every_pair_within_the_distance_shares_a_list():
    rng = np.random.default_rng(1)
    distance = N.signature_distance(80)
    a = rng.integers(0, 256, (200, N.HASHES), dtype=np.uint8)
    b = a.copy()
    for row in b:
        row[rng.choice(N.HASHES, distance, replace=False)] += 1
    shared = N.chunk_keys(a, distance) == N.chunk_keys(b, distance)
    assert shared.any(axis=1).all()
