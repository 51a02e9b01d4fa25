"""Texts in this file are made up; the insulting ones serve as examples for training."""

import random

import numpy as np

from chartframe.llm import perplexity, tables, toxicity

WORDS = "river stone garden letter window morning paper yellow market silent kitchen travel number simple reason the of and to in".split()


def prose(rng, n=60):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_toxic_texts_score_higher(spark, documents):
    rng = random.Random(1)
    bad = ["idiot", "st0pid", "grumfle", "grumfling", "grumfler", "moron"]
    text = lambda toxic: prose(rng) + (" you " + rng.choice(bad) + ", " + rng.choice(bad) + "! " if toxic else " ") + prose(rng)
    known = spark.createDataFrame([(text(k % 4 == 0), int(k % 4 == 0)) for k in range(300)] + [(None, 0), ("x", None)], "text string, toxic int")
    rows = [text(k % 2) for k in range(60)] + [None, "", "x " * 100_000]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(rows).selectExpr("*", "1 as toxic", "2 as features"), known).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.7) == bool(k % 2) for k in range(60))
    assert all(scores[k] < 0.7 for k in (60, 61, 62))


def test_labels_of_one_class(spark, documents):
    known = spark.createDataFrame([("a", 0), ("b", 0)], "text string, toxic int")
    assert [r.score for r in toxicity.score_toxicity(documents(["x", None]), known).collect()] == [0.0, 0.0]
    assert [r.score for r in toxicity.score_toxicity(documents(["x"]), known.limit(0)).collect()] == [0.0]


def test_probabilities_sum_to_one(spark, documents):
    rng = random.Random(2)
    counts, less = perplexity.train(documents([prose(rng) for _ in range(40)] + [None, "", "é"]))
    model = perplexity.shares(*counts.toPandas().to_numpy().T, less)
    for context in (b"rive", b"the ", b"\n\n\n\n", b"zzzz", b" sto"):
        grams = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert abs(np.exp(perplexity.log_probability(model, grams)).sum() - 1) < 1e-6


def test_rare_passages_of_a_large_trusted_text_count(spark, documents):
    rng = random.Random(4)
    common, rare = "the river " * 300_000, "".join(chr(rng.randrange(33, 127)) for _ in range(400))
    unseen = "".join(chr(rng.randrange(33, 127)) for _ in range(400))
    trusted = documents([common, rare])
    found = {r.doc_id: r.perplexity for r in perplexity.add_perplexity(documents([rare, unseen, "abc", None]), trusted).collect()}
    counts, less = perplexity.train(trusted)
    model = perplexity.shares(*counts.toPandas().to_numpy().T, less)
    for k, text in enumerate((rare, unseen, "abc")):
        data = np.frombuffer(text.encode(), np.uint8)
        whole = perplexity.log_probability(model, perplexity.grams(data, np.array([0, len(data)])).view(np.int64))
        assert abs(found[k] - np.exp(-whole.mean())) < 1e-6 * found[k]
    assert found[0] < 10 < found[1] and found[3] is None


def test_quality_limit_by_language(spark, documents):
    rng = random.Random(3)
    noise = lambda: "".join(chr(rng.randrange(33, 127)) for _ in range(300))
    rows = [prose(rng) for _ in range(100)] + [noise() for _ in range(10)] + [None, ""]
    docs = documents(rows).selectExpr("*", "1 as limit", "2 as kept")
    found = {r.doc_id: r for r in perplexity.judge_quality(docs, docs.where("doc_id < 60")).collect()}
    assert sum(found[k].kept for k in range(100)) >= 95
    assert not any(found[k].kept for k in range(100, 112)) and found[110].perplexity is None
    untrained = perplexity.judge_quality(docs, docs.limit(0)).collect()
    assert sum(r.kept for r in untrained) == 110
    assert perplexity.judge_quality(documents([]), docs).count() == 0


def test_texts_are_rated_without_a_shuffle_and_alike_by_a_model_of_any_size(spark, documents, monkeypatch):
    rng = random.Random(5)
    docs, trusted = documents([prose(rng) for _ in range(30)] + ["zebra", "", None, (0, "again")]), documents([prose(rng) for _ in range(30)])
    sent = perplexity.add_perplexity(docs, trusted)
    assert "Exchange" not in sent._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(perplexity, "SENT_GRAMS", 0)
    values = lambda df: sorted((r.doc_id, r.lang, -1 if r.perplexity is None else round(r.perplexity, 9)) for r in df.collect())
    assert values(sent) == values(perplexity.add_perplexity(docs, trusted)) and sent.count() == 34


def test_trusted_texts_are_exact_where_ids_share_a_place_in_the_filter(spark, documents, monkeypatch):
    monkeypatch.setattr(tables, "FILTER_BITS", 16)
    docs = documents([(k % 40, f"text {k}") for k in range(80)] + [(None, "no id")])
    found = perplexity.trusted_texts(docs, spark.range(0, 40, 5).withColumnRenamed("id", "doc_id")).collect()
    assert sorted(r.text for r in found) == sorted(f"text {k}" for k in range(80) if k % 5 == 0)


def test_equal_texts_have_the_same_perplexity_wherever_they_stand(spark, documents):
    rng = random.Random(6)
    same = prose(rng)
    docs = documents([prose(rng, 5 + k) if k % 2 else same for k in range(60)])
    assert len({r.perplexity for r in perplexity.add_perplexity(docs, docs).where("doc_id % 2 = 0").collect()}) == 1
