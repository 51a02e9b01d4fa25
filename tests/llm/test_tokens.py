import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartframe.llm import packing, token_files
from chartframe.llm.tokens import PieceEncoder, tokenizer_definition

# Made-up texts with odd white space, control strings and incomplete words.
ODD = [None, "", " ", "\n\n  ", "One  two \n three", "it's <|endoftext|> now", "a  b", "tail \n", "x" * 300, "É́ e ́", "12 345\t6,7", "\x1c a \x1d\x1e b"]


def texts(seed, n=120):
    rng = random.Random(seed)
    return ODD + ["".join(rng.choice(["a", "the ", "Ünd ", " \n", "don't", "!? ", "x1 ", "日本 "]) for _ in range(rng.randrange(400))) for _ in range(n)]


def whole_text_ids(name, text, end_id):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.encode_special_tokens = True
    return t.encode(text or "", add_special_tokens=False).ids + [end_id]


@pytest.mark.parametrize("mixture", [None, {"a": 1, "b": 3, "c": 0.2}, {"a": 1}])
def test_pack_keeps_every_token_once_in_full_sequences(spark, documents, mixture):
    rows = [(i, t, "aabc"[i % 4]) for i, t in enumerate(texts(1))] + [(900, "no source", None)]
    docs = documents(rows).repartition(5)
    pieces = packing.pack(docs, tokenizer_definition("word_bpe_49k.json"), 2, 64, mixture).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text, _ in rows:
        got = [x for _, ids, _ in sorted(by_doc[i]) for x in ids]
        assert got == whole_text_ids("word_bpe_49k.json", text, 2)
        assert all(n == len(got) for _, _, n in by_doc[i])
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for number, parts in by_sequence.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or number == len(by_sequence) - 1


def test_mixture_holds_in_every_sequence():
    totals, weights = [40_000, 10_000, 50_000], [4.0, 1.0, 5.0]
    phases = packing.plan(totals, weights, 100)
    queue = np.array([0, 1, 2])
    row, x, sequence, offset = packing.cut(queue, np.zeros(3, np.int64), np.array(totals), phases, 100)
    for q, share in enumerate((40, 10, 50)):
        given = np.bincount(sequence[row == q])
        assert given.max() == 1 and len(given) >= 999
        sizes = np.diff(np.r_[x[row == q], totals[q]])
        assert abs(sizes[:990] - share).max() <= 1


@pytest.mark.parametrize("mixture", [None, {"large": 0.5, "s0": 0.3, "s1": 0.2}])
def test_small_sources_keep_their_shares(spark, documents, monkeypatch, mixture):
    monkeypatch.setattr(packing, "OWN_QUEUES", 1)
    rows = [(s, "a river and a stone") for s in ["large"] * 900 + [f"s{k}" for k in range(6) for _ in range(150)]]
    docs = documents([(i, text, source) for i, (source, text) in enumerate(rows)]).coalesce(1)
    pieces = packing.pack(docs, tokenizer_definition("word_bpe_49k.json"), 2, 100, mixture).collect()
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    early, given = 20, defaultdict(int)
    for p in pieces:
        if p.sequence_id < early:
            given[rows[p.doc_id][0]] += p.length
    for source, share in (mixture or {"large": 1 / 2} | {f"s{k}": 1 / 12 for k in range(6)}).items():
        assert abs(given[source] / (100 * early) - share) < 0.03


def test_token_files_round_trip(spark, documents, tmp_path):
    rows = [(5 * i - 20, t) for i, t in enumerate(texts(2))]
    docs = documents(rows + [(None, "lost id")]).repartition(4)
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, path, tokenizer_definition("byte_bpe_50k.json"), 0)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, text in [(-(1 << 63), "lost id"), *sorted(rows)]:
        ids = whole_text_ids("byte_bpe_50k.json", text, 0)
        assert (got[i].start, got[i].n_tokens, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_bits(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003).astype(np.uint32)
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == -(-1003 * width // 8)
    assert (token_files.unpack_bits(packed, width, 1003) == ids).all()
    by_hand = sum(int(x) << (width * k) for k, x in enumerate(ids))
    assert int.from_bytes(packed, "little") == by_hand


def test_empty_table(spark, documents, tmp_path):
    assert packing.pack(documents([]), tokenizer_definition("word_bpe_49k.json"), 2).count() == 0
    token_files.write_token_files(documents([]), f"{tmp_path}/none", tokenizer_definition("byte_bpe_50k.json"), 0)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_a_word_is_encoded_once_whatever_mark_follows():
    encoder = PieceEncoder(tokenizer_definition("word_bpe_49k.json"))
    text = "an egg egg, egg. egg; it's egg!? egg"
    data = np.frombuffer(text.encode(), np.uint8)
    ids, _ = encoder.encode(data, np.array([0, len(data)]), 2)
    assert ids.tolist() == whole_text_ids("word_bpe_49k.json", text, 2)
    assert [p for p in encoder.known if "egg" in p] == [" egg"]
