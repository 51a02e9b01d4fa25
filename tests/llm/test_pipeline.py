"""Texts in this file are made up; the insulting ones serve as examples for training."""

import random

import corpus_pipeline

WORDS = "river stone garden letter window morning paper yellow market silent kitchen travel number simple reason".split()


def prose(seed, n=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def rows(docs):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in docs.collect())


def test_leaks_go_by_row(spark, documents, tmp_path):
    item = prose(1, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([(None, item), (None, prose(2)), (7, f"so {item}"), (7, prose(3))])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and rows(kept) == [(False, 7, prose(3)), (True, 0, prose(2))]


def test_similar_texts_go_by_row(spark, documents, tmp_path):
    docs = documents([(None, prose(4)), (9, prose(4)), (5, prose(4)), (9, prose(5)), (None, prose(6)), (None, prose(6))])
    kept = corpus_pipeline.drop_similar(spark, docs, str(tmp_path))
    assert rows(kept) == [(False, 5, prose(4)), (False, 9, prose(5)), (True, 0, prose(6))]


def test_toxic_texts_go_by_row(spark, documents, tmp_path):
    insult = lambda seed: f"{prose(seed)} you idiot, moron! {prose(seed + 1)}"
    known = [(k, insult(k) if k % 4 == 0 else prose(k)) for k in range(100, 400)]
    spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in known], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents([*known, (None, insult(1)), (None, prose(2)), (7, insult(3)), (7, prose(5))])
    kept = [r for r in rows(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))) if r[1] < 100]
    assert kept == [(False, 7, prose(5)), (True, 0, prose(2))]


def test_no_secret_stays_and_columns_do_not_clash(spark, documents, tmp_path):
    secret = "password=abcdefghij0123"
    docs = documents([(1, f"{prose(1)} {secret}"), (1, f"{prose(1)} {secret}"), (None, None), (2, "")]).selectExpr("*", "7 as secrets", "8 as row", "9 as doc")
    kept = corpus_pipeline.redact_secrets(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and rows(kept) == [(False, 1, f"{prose(1)} [secret]")] * 2 + [(False, 2, ""), (True, 0, None)]
    assert {(r.secrets, r.row, r.doc) for r in kept.collect()} == {(7, 8, 9)}


def test_all_stages_together(spark, documents, tmp_path, monkeypatch):
    insult = lambda seed: f"{prose(seed)} you idiot, moron! {prose(seed + 1)}"
    item = prose(900, 20)
    known = [(k, insult(k) if k % 4 == 0 else prose(k)) for k in range(100, 400)]
    spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in known], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "river")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    extra = [(500, known[1][1]), (501, f"{prose(5)} {item}"), (502, None), (503, ""), (None, prose(6)), (504, "password=abcdefghij0123")]
    docs = documents(known + extra).selectExpr("*", "1 as _row", "'x' as component_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test-stage")
        empty = stage(spark, docs.limit(0), str(tmp_path))
        assert empty.count() == 0 and empty.columns == docs.columns
    clean = [(False, k, t) for k, t in known if k % 4]
    assert rows(docs.where("text is not null")) == sorted([*clean, (False, 503, ""), (False, 504, "[secret]"), (True, 0, prose(6))])
    assert docs.where("text is null").count() == 1
