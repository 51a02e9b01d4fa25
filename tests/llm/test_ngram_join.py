import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from chartframe.llm import ngram_join as J


def shingles(text, size):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def brute(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return {rows[i][0]: (len(sets[i]), min(rows[k][0] for k in range(len(rows)) if group[k] == group[i])) for i in range(len(rows))}


def varied_rows(seed):
    """Made-up texts: groups of edited copies of all lengths, with odd rows among them."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    common = " ".join(rng.choice(words) for _ in range(12))
    texts = [None, "", "  \n\t", "One two", "one  TWO", "one two three", "x y z", common, common + " tail"]
    for n in (5, 9, 11, 14, 17, 20, 26, 40, 90, 200):
        for _ in range(3):
            base = [rng.choice(words) for _ in range(n)]
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.choice([0, 1, 1, 2, 3]) if n > 8 else rng.choice([0, 1])):
                    copy[rng.randrange(len(copy)) if rng.random() < 0.5 else -1] = rng.choice(words)
                texts.append((common + "\n" if rng.random() < 0.2 else "") + " ".join(copy))
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (1, 60)])
def test_components_equal_all_pairs(spark, documents, size, percent):
    rows = varied_rows(size)
    got = J.similar_documents(documents(rows), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows, size, percent)


def test_odd_rows(spark, documents):
    text = "a b c d e f g h i j"
    rows = [(7, text), (7, text), (None, text), (3, text), (9, None)]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in J.similar_documents(documents(rows)).collect())
    assert got == [(0, 6, 3), (3, 6, 3), (7, 6, 3), (7, 6, 3), (9, 0, 9)]
    assert J.similar_documents(documents([])).count() == 0
    extra = documents([(1, text)]).selectExpr("*", "1 as component_id", "'x' as class_id", "2 as n")
    assert [tuple(r) for r in J.similar_documents(extra).collect()] == [(1, 6, 1)]


def test_subset_sizes_cover_every_partner():
    for percent in (60, 80, 85):
        for n in range(1, 15):
            for m in range(1, 30):
                need = J.least_overlap(n, m, percent)
                if need <= min(n, m):
                    assert need in J.subset_sizes(n, percent)


def test_tables_that_grow_with_the_corpus_are_not_gathered_on_the_driver(spark, documents):
    found = J.similar_documents(documents(varied_rows(7)), size=4, percent=85)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_sets_that_share_many_rare_shingles_give_one_row(spark):
    shared = [(100 + k, k) for k in range(8)]
    rows = [(1, 9, node, node, 50, first, shared) for node in (4, 5, 6) for first in (True, False)]
    rows += [(1, 9, 7, 7, 50, False, [(7, 0), (100, 1)]), (1, 9, 8, 4, 50, True, shared[:1])]
    schema = "block long, family long, node long, part long, n long, first boolean, signature array<struct<shingle: long, pos: int>>"
    found = J.sharing_pairs(spark.createDataFrame(rows, schema), 85).collect()
    assert sorted(map(tuple, found)) == sorted(2 * [(4, 5, 9), (4, 6, 9), (5, 6, 9)])


def test_counting_shingles_takes_little_memory_for_any_batch():
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(400)) for _ in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    tracemalloc.start()
    blocks = list(J.count_slots(iter([batch]), 5))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(int(np.frombuffer(c.as_buffer(), np.uint32).sum()) for b in blocks for c in b.column("counts")) == 1500 * 396
    assert peak < 45 << 20
