"""Tokenising Arrow batches of texts, each distinct word once.

The tokenizers used here never merge across the end of a word, nor a letter with a full stop or
the like after it, so a text's ids are those of its pieces: a word with the white space before
it, and what follows from such a mark on. Encoding every distinct piece once is several times
faster than encoding whole texts and gives the same ids. Texts with white space outside ASCII
are encoded whole, as a tokenizer may join it with its neighbours.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from chartframe.llm.words import ragged, word_bounds

#: Pieces remembered by a worker before it starts afresh.
REMEMBERED = 1_000_000
#: Bytes of text to encode at once. In larger chunks more pieces repeat, and each is looked up once a chunk.
ENCODED_BYTES = 4 << 20
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, bool)
MARK[list(b"!,.:;?")] = True


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON definition of a tokenizer, read on the driver and sent with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def odd_space(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which texts hold white space other than space, tab, newline, VT, FF and CR."""
    found = (data >= 0x1C) & (data <= 0x1F)
    if len(data) > 1:
        a, b = data[:-1], data[1:]
        found[:-1] |= (a == 0xC2) & ((b == 0x85) | (b == 0xA0))
        lead = np.flatnonzero((a >= 0xE1) & (a <= 0xE3) & (b >= 0x80) & (b <= 0x9A))
        lead = lead[lead + 2 < len(data)]
        x, y, z = data[lead], data[lead + 1], data[lead + 2]
        wide = (x == 0xE1) & (y == 0x9A) & (z == 0x80)
        wide |= (x == 0xE2) & (y == 0x80) & ((z <= 0x8A) | (z == 0xA8) | (z == 0xA9) | (z == 0xAF))
        wide |= (x == 0xE2) & (y == 0x81) & (z == 0x9F)
        wide |= (x == 0xE3) & (y == 0x80) & (z == 0x80)
        found[lead[wide]] = True
    at = np.flatnonzero(found)
    return np.searchsorted(at, bounds[1:]) > np.searchsorted(at, bounds[:-1])


class PieceEncoder:
    """Encodes chunks of texts; remembers the ids of the pieces it has met."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def learn(self, pieces: list[str]) -> np.ndarray:
        """Numbers of the pieces in this encoder's memory."""
        if len(self.known) > REMEMBERED:
            self.forget()
        new = [p for p in pieces if p not in self.known]
        if new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, flat])
            first = len(self.known)
            self.known.update(zip(new, range(first, first + len(new))))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, ``end_id`` after each, and how many each text has."""
        _, ends, _ = word_bounds(data, bounds)
        ends = np.concatenate([ends, np.flatnonzero(LETTER[data[:-1]] & MARK[data[1:]]) + 1])
        odd = np.flatnonzero(odd_space(data, bounds))
        if len(odd):
            whole = np.searchsorted(bounds, ends, side="left") - 1
            ends = ends[~np.isin(whole, odd)]
        cut = np.zeros(len(data) + 1, bool)
        cut[ends] = cut[bounds] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(
            pa.large_utf8(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        number = self.learn(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()] if len(cuts) > 1 else np.zeros(0, np.int64)
        lengths = self.lengths[number]
        before = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(before[np.searchsorted(cuts, bounds)])
        ids = self.ids[ragged(self.starts[number], lengths)]
        return np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32), counts + 1


@lru_cache(maxsize=1)
def encoder(definition: str) -> PieceEncoder:
    """One encoder per worker process, kept between tasks."""
    return PieceEncoder(definition)
