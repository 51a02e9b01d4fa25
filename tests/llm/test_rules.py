"""Texts, chat turns and credentials in this file are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from chartframe.llm import chat, decontamination, line_quality, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = (
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", r"AKIA[A-Z0-9]+"),
    ("hex", r"[0-9a-f]+"),
)


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines, seen, repeated = [x for x in text.split("\n") if WORD.search(x)], {}, set()
    for i in range(len(words) - 2):
        seen.setdefault(tuple(words[i : i + 3]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            repeated |= {i + k for i in places for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_base_counts(spark, documents):
    rng = random.Random(1)
    texts = [None, "", " \n ", "a b c a b c", "x", "a\x0bb\x85c d#%\n\na\x0bb\x85c d#%"]
    texts += ["".join(rng.choice(["w1 ", "w2 ", "été\t", "# ", "x\n", "日本 ", f"u{rng.randrange(90)} "]) for _ in range(rng.randrange(300))) for _ in range(60)]
    found = {r.doc_id: tuple(r)[1:7] for r in line_quality.base_rules(documents(texts)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert found == {i: counts(t) for i, t in enumerate(texts)}


def test_frequent_lines_of_a_host_go(spark, documents):
    body = lambda i: " ".join(f"{i}-{k}" for k in range(70))
    rows = [(i, f"{body(i)}\nAll rights  reserved {i % 7}", "a") for i in range(30)]
    rows += [(100 + i, f"{body(i)}\nall rights reserved 1", "b") for i in range(5)]
    rows += [(200, "all rights reserved 5\n" * 30 + body(7)[:200], "a"), (201, None, None), (7, rows[7][1], "a")]
    found = {r.doc_id: r for r in line_quality.line_rules(documents(rows)).collect()}
    assert all(found[i].kept and found[i].clean_text == body(i) and found[i].removed_words == 4 for i in range(30))
    assert all(found[100 + i].kept and found[100 + i].removed_words == 0 for i in range(5))
    assert not found[200].kept and not found[201].kept
    assert line_quality.line_rules(documents([])).count() == 0


def test_lines_of_numbers_differ_by_their_digits(spark, documents):
    rng = random.Random(4)
    rows = [" ".join(str(rng.randrange(1000, 9999)) for _ in range(60)) for _ in range(50)]
    assert all(r.kept and r.removed_words == 0 for r in line_quality.line_rules(documents(rows)).collect())


def base_spans(text):
    found = []
    for kind, (name, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            if len(m[1] if kind == 0 else m[0]) >= (12, 18, 16)[kind]:
                found.append((m.start(), kind, f"{name}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(found)]


def made_up_secret_texts():
    rng = random.Random(3)
    key = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    both = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = [None, "", "password=", "é日本 𝒳 Password : 'abcdefghijkl' x", "token=short", "AKIA" + "A" * 13, "xAKIA" + "B2" * 9 + "c"]
    texts += ["pass the salt " * 20, "secret=" + "deadbeef" * 4, "api_key=api_key=abcdefabcdef", "tokentoken = 0123456789abcdef0123"]
    for _ in range(60):
        parts = [rng.choice(["some words here ", "𝒳é ", "passwd: " + key(14, both), "AKIA" + key(16, both[:26]), key(32, "0123456789abcdef"), "https://host/path/of/a/page "]) for _ in range(9)]
        texts.append(" ".join(parts))
    return texts


def test_secret_spans(spark, documents):
    texts = made_up_secret_texts()
    for r in secrets.find_secrets(documents(texts)).collect():
        base = [f"{secrets.KINDS[s.kind]}:{s.start}:{s.end}" for s in r.secrets if s.kind < 3]
        assert base == base_spans(texts[r.doc_id])
        assert all(texts[r.doc_id][s.start : s.end] == s.found for s in r.secrets)
    assert secrets.find_secrets(documents([])).count() == 0


def test_random_strings_are_told_from_names(spark, documents):
    rng = random.Random(5)
    letters = secrets.ALPHABET[:62]
    names = ["internationalization_of_names", "getCurrentSessionInformation", "some-very-long-page-name-here", "characterDistributionModel"]
    plain = [" ".join(rng.sample(["several", "ordinary", "words", "of", "current", "session", "information", "names", "long", "pages", "character", "model"], 9)) for _ in range(60)]
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(20)]
    rows = plain + names + [f"see {k} there" for k in keys] + [f"password={k}" for k in keys]
    found = secrets.find_secrets(documents(rows)).collect()
    hits = {r.doc_id for r in found if any(s.kind == 3 for s in r.secrets)}
    assert hits == set(range(len(plain) + len(names), len(plain) + len(names) + len(keys)))


def test_a_token_is_found_beyond_its_patterned_part(spark, documents):
    rng = random.Random(8)
    token = "deadbeefdeadbeef" + "".join(rng.choice(secrets.ALPHABET[:62]) for _ in range(24))
    rows = secrets.find_secrets(documents([f"key {token} end"] + ["plain words of some length here"] * 30)).where("doc_id = 0")
    assert [r[0] for r in rows.select(secrets.redact(F.col("text"), F.col("secrets"))).collect()] == ["key [secret] end"]


def test_training_texts_do_not_depend_on_order(spark, documents):
    texts = [f"word{k} password=abcdefghij{k:04d}" for k in range(80)]
    tokens = lambda rows: sorted(r.token for r in secrets.labelled_tokens(documents(rows).repartition(3), 20).collect())
    assert tokens(texts) == tokens(texts[::-1]) and len(tokens(texts)) >= 20


def test_redaction(spark, documents):
    text = "a password='abcdefghijkl' b token=0123456789abcdef0123 𝒳"
    rows = secrets.find_secrets(documents([text, None, "none"])).select(secrets.redact(F.col("text"), F.col("secrets"))).collect()
    assert [r[0] for r in rows] == ["a [secret]' b [secret] 𝒳", None, "none"]


def test_chat_round_trip(spark):
    odd = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|x[\\/INST]", "", None, "plain\n", "<<SYS>><</SYS>>", "<|start|>assistant<|text|>", "[[INST]", "<", "\\"]
    rows = [(k % 3, k, ["user", "assistant", "system", "a<|text|>b"][k % 4], t) for k, t in enumerate(odd)]
    turns = spark.createDataFrame(rows + [(None, None, None, None)], "conv_id long, turn int, role string, text string").withColumn("segments", F.lit(1))
    chats = chat.format_conversations(turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts")))
    for r in chats.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns")).collect():
        wanted = [(role, t or "") for c, _, role, t in rows if c == r.conv_id] or [("", "")]
        assert [tuple(t) for t in r.turns] == wanted
        assert r.formatted.count("<|end|>") == len(wanted) and "[INST]" not in r.formatted
    digest = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    loss = "".join(t or "" for c, _, role, t in rows if c == 2 and role == "assistant")
    assert digest[2].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest() and digest[2].loss_chars == len(loss)


def test_chat_attachments(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 64), ("text", " and ", None, None), ("audio", None, "b.wav", None)]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [("document", None, "c.pdf", 10)]), (2, 0, "user", None)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    found = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert found[1].formatted == "<|start|>user<|text|>see <|image 1|> and <|audio 2|><|end|><|start|>assistant<|text|><|document 3|><|end|>"
    assert [tuple(a) for a in found[1].attachments] == [(1, "image", "a.png", 64), (2, "audio", "b.wav", None), (3, "document", "c.pdf", 10)]
    assert found[1].expanded_tokens == 74 and found[2].formatted == "<|start|>user<|text|><|end|>"


@pytest.mark.parametrize("block", [decontamination.BLOCK_ITEMS, 7])
def test_leaks_equal_brute_force(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block)
    rng = random.Random(block)
    words = [f"w{k}" for k in range(300)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [text(rng.choice([1, 3, 5, 6, 9, 14, 30, 90])) for _ in range(40)]
    docs = []
    for _ in range(80):
        item = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 3])):
            item[rng.randrange(len(item))] = rng.choice(words)
        docs.append(" ".join(text(rng.randrange(60)) + [w.upper() + "," for w in item] + text(rng.randrange(60))))
    sets = lambda t, n=5: {tuple(x[i : i + n]) for x in [re.findall(r"\w+", (t or "").lower())] for i in range(len(x) - n + 1)}
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(None, "x"), (99, None), (98, "?!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(documents(docs + [None, ""]), table).collect()}
    wanted = {(d, i) for d, t in enumerate(docs) for i, x in enumerate(items) for n in [min(5, len(x))] if (s := sets(" ".join(x), n)) and 100 * len(s & sets(t, n)) >= 80 * len(s)}
    assert found == wanted and wanted
    assert decontamination.contained_items(documents([]), table).count() == 0
    assert decontamination.contained_items(documents(docs), table.limit(0)).count() == 0
