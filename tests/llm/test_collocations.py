import random
import re
from collections import Counter, defaultdict

import pytest

from chartframe.llm import collocations as C


def brute(rows, least, contained, top):
    """The rows of ``collocations`` from all runs of words."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for size in range(1, min(4, len(words) - i) + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    found = []
    for lang, f in counts.items():
        rows = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            around = [b for p, b in f.items() if b >= least and len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
            if any(100 * b >= contained * a for b in around):
                continue
            score, _, l, r = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(found)


@pytest.mark.parametrize("at_once", [50, 1 << 20])
def test_phrases_equal_all_runs_of_words(spark, documents, monkeypatch, at_once):
    monkeypatch.setattr(C, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(C, "TRIGGER", 3)
    rng = random.Random(2)
    words = ["the", "The", "of", "a", "été", "new york", "state-of", "x1", "日本", "\x85b"] + [f"w{k}" for k in range(8)]
    passages = [" ".join(rng.choice(words) for _ in range(12)) for _ in range(3)]
    texts = [None, "", " \t", ".,\n", "of the"]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(60))]
        texts.append("".join(p + rng.choice([" ", " ", "  ", "\t", " ", ", ", "\n", "\x0b", ". "]) for p in parts))
    texts += texts[-3:]
    langs = [rng.choice(["en", "en", None, "und", "日本語の言語", "日本語の言葉"]) for _ in texts]
    docs = spark.createDataFrame(list(zip(texts, langs)), "text string, lang string").selectExpr("*", "1 as n", "'x' as phrase", "2 as own")
    got = sorted(tuple(r) for r in C.collocations(docs.repartition(3), 4, 80, 40).collect())
    assert got == brute(list(zip(texts, langs)), 4, 80, 40)


def test_no_documents(spark, documents):
    assert C.collocations(documents([])).count() == 0
    assert C.collocations(documents([None, "a b"])).count() == 0


def test_large_counts_are_exact(spark):
    big = 90_000_000_000_000_001
    rows = [("en", 2, "a b", big), ("en", 1, "b", 7)]
    dictionary = spark.createDataFrame(rows, "lang string, own int, chunk string, n long")
    found = {r.phrase: r.f for r in C.phrase_counts(dictionary, 30).collect()}
    assert found == {"a": big, "b": big + 7, "a b": big}
