"""Vectorised word and byte-string hashing over Arrow batches of texts.

A chunk is a slice of a batch of at most about one megabyte of text (or one longer
document), so that the numpy arrays derived from it stay small whatever the table holds.
Words are maximal runs of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
#: Text to hash at a time where nothing is summed up over a chunk: a byte takes up some forty in arrays.
HASHED_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batch with the bytes of their texts, about ``size``, and each text's bounds in them."""
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    bounds = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (batch.slice(first, last - first), raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit hash."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(n: int, inverse: bool = False) -> np.ndarray:
    key = "inverse" if inverse else "base"
    have = _powers.get(key)
    if have is None or len(have) < n:
        size = -(-(n - 1) // HASHED_BYTES) * HASHED_BYTES + 1
        have = np.full(size, BASE_INVERSE if inverse else BASE, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 4 * CHUNK_BYTES + 1:
            _powers[key] = have
    return have[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``string_hashes`` turns differences of them into hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=sums[1:])
    return sums


def string_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end], equal for equal strings wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's range in those lists."""
    inside = ~SPACE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after[bounds] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, with the text's number.

    A text of fewer words gives its whole word sequence as one shingle; one without words
    gives none.
    """
    counts = np.diff(ranges)
    owner = np.repeat(np.arange(len(counts)), counts)
    h = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        h = h * BASE + words[k : k + len(h)]
    whole = owner[: len(h)] == owner[size - 1 :] if len(h) else np.zeros(0, bool)
    h, of = mix(h[whole]), owner[: len(whole)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            more = counts[short] > k
            at = ranges[:-1][short] + k
            extra[more] = extra[more] * BASE + words[at[more]]
        extra = mix(extra ^ counts[short].astype(np.uint64))
        h, of = np.concatenate([h, extra]), np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        h, of = h[order], of[order]
    return h, of


def distinct_shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingle hashes in ascending order, and each text's range."""
    data = LOWER[data]
    starts, ends, ranges = word_bounds(data, bounds)
    h, of = shingle_hashes(string_hashes(prefix_hashes(data), starts, ends), ranges, size)
    order = np.lexsort((h, of))
    h, of = h[order], of[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (of[1:] != of[:-1])
    h, of = h[new], of[new]
    return h, np.searchsorted(of, np.arange(len(bounds)))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of all ranges, one after another."""
    total = np.cumsum(lengths)
    if not len(total) or not total[-1]:
        return np.zeros(0, dtype=np.int64)
    return np.arange(total[-1]) + np.repeat(starts - (total - lengths), lengths)
