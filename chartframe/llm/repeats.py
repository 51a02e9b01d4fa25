"""Removing passages that an earlier document already has.

A byte goes if a string of 50 bytes that covers it also starts in a document with a smaller id.
Every such window is filed under its minimizer, the 24-byte string in it with the least hash.
Equal windows have the same minimizer, and neighbours mostly share theirs, so runs of them
travel together as one segment. Segments under minimizers of a single document are left out.

The distinct segments of a minimizer are then ordered by building their collection's
Burrows-Wheeler transform column by column: each round inserts one more symbol of every
segment, from the last to the first. Equal windows end up next to each other. Spark's sorted
shuffle files hold the collection; a task reads them in sequence, one block at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm.tables import likely_members, stored
from chartframe.llm.words import chunks, mix, prefix_hashes, ragged, string_hashes
from chartframe.sources.tables import read_table

#: Bytes of a window, and of the string in it that names its group.
WINDOW = 50
MINIMIZER = 24
#: Most windows of one segment.
RUN = 64
#: Bits of the map of minimizers that occur in several documents (16 MB).
MAP_BITS = 27
#: Segments ordered at once. A minimizer with more of them is compared window by window.
BLOCK_SEGMENTS = 20_000
NO_ID = (1 << 63) - 1


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimizer: text, first byte, windows, minimizer and content hash."""
    count = len(data) - WINDOW + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_hashes(data)
    at = np.arange(len(data) - MINIMIZER + 1)
    least, width, wanted = string_hashes(sums, at, at + MINIMIZER), 1, WINDOW - MINIMIZER + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[wanted - width :][:count])
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    inside = owner[:count] == owner[WINDOW - 1 :]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:count] != owner[: count - 1])
    edges = np.flatnonzero(new | ~inside)
    sizes = np.diff(np.r_[edges, count])
    edges, sizes = edges[inside[edges]], sizes[inside[edges]]
    parts = -(-sizes // RUN)
    step = ragged(np.zeros(len(parts), np.int64), parts) * RUN
    starts = np.repeat(edges, parts) + step
    sizes = np.minimum(np.repeat(sizes, parts) - step, RUN)
    content = mix(string_hashes(sums, starts, starts + sizes + WINDOW - 1) + sizes.astype(np.uint64))
    return owner[starts], starts, sizes, mix(least[starts]), content


def shared_minimizers(docs: DataFrame) -> np.ndarray:
    """Map of fixed size that has the minimizers found in two documents, and a few others."""

    def find(batches):
        for batch in batches:
            for _, data, bounds in chunks(batch):
                owner, _, _, key, _ = segments(data, bounds)
                key = key >> np.uint64(24)
                order = np.lexsort((owner, key))
                key, owner = key[order], owner[order]
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(key[new].view(np.int64))], names=["key"])

    often = docs.select("text").mapInArrow(find, "key long").groupBy("key").count().where("count > 1")
    slot = F.shiftright("key", 40 - MAP_BITS) + 1
    found = often.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for row in found.collect():
        part = np.frombuffer(row.bits, np.uint8)
        bits[(row.bucket - 1) * len(part) :][: len(part)] = part
    return bits


def sorted_suffixes(texts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the texts in ascending order, as text numbers and suffix lengths.

    ``texts`` has a row per text, aligned to the right. After round j the lists hold every
    suffix of up to j symbols and the transform, the symbol before each (0: none). The symbols
    before the suffixes of the last round say where their extensions belong.
    """
    n = len(texts)
    symbols = np.where(np.arange(texts.shape[1], 0, -1) <= lengths[:, None], texts.astype(np.uint16) + 1, 0).astype(np.uint16)
    before, suffix = symbols[:, -1].copy(), np.arange(n, dtype=np.int32) << 7  # text number and suffix length
    last, ended = np.arange(n), int(np.count_nonzero(before == 0))
    for j in range(1, texts.shape[1] + 1):
        last = last[before[last] > 0]
        if not len(last):
            break
        order = np.argsort(before, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        to = n + place[last] - ended
        who = suffix[last] >> 7
        old = np.ones(len(before) + len(last), bool)
        old[to] = False
        following = symbols[who, -j - 1] if j < texts.shape[1] else np.zeros(len(who), np.uint16)
        ended += int(np.count_nonzero(following == 0))
        merged = []
        for have, new in ((before, following), (suffix, who << 7 | j)):
            both = np.empty(len(old), have.dtype)
            both[old] = have
            both[to] = new
            merged.append(both)
        before, suffix = merged
        last = to
    return suffix >> 7, suffix & 127


def least_owners(texts: list[bytes], least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of the texts, one after another, the least id of a text that has it."""
    lengths = np.array([len(t) for t in texts])
    width = int(lengths.max())
    table = np.frombuffer(b"".join(t.rjust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)
    owner, size = sorted_suffixes(table, lengths)
    whole = size >= WINDOW
    owner, first = owner[whole], width - size[whole].astype(np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(table, WINDOW, axis=1)[owner, first]
    new = np.ones(len(owner), bool)
    new[1:] = (windows[1:] != windows[:-1]).any(axis=1)
    smallest = np.minimum.reduceat(least[owner], np.flatnonzero(new))[np.cumsum(new) - 1]
    counts = lengths - WINDOW + 1
    begins = np.cumsum(counts) - counts
    found = np.empty(int(counts.sum()), np.int64)
    found[begins[owner] + first - (width - lengths[owner])] = smallest
    return found, counts


def first_owners(rows: DataFrame) -> DataFrame:
    """Ranges of windows in distinct segments with the least id of a document that has them.

    ``rows`` has ``key``, ``content``, ``body``, ``least`` and ``most``: a segment, its bytes and the
    least and greatest id of documents that have it. Segments may repeat. Returns ``key``, ``content``, ``at``, ``windows`` and ``first``, without
    the ranges that no other document has.
    """
    names = ["key", "content", "at", "windows", "first", "most", "window"]

    def out(keys, contents, at, windows, first, most, bodies=None):
        columns = [pa.array(np.asarray(c, np.int64)) for c in (keys, contents, at, windows, first, most)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(bodies if bodies is not None else [None] * len(at), pa.binary())], names=names)

    def settle(key, content, body, least, most):
        """Rows of whole groups; groups of one segment need no comparison."""
        counts = np.array([len(b) for b in body]) - WINDOW + 1
        same = np.zeros(len(key) + 1, bool)
        same[1:-1] = key[1:] == key[:-1]
        group = same[1:] | same[:-1]
        begins = np.flatnonzero(~same[:-1])
        if len(begins):  # what only one document has stays
            shared = np.minimum.reduceat(least, begins) < np.maximum.reduceat(most, begins)
            group &= np.repeat(shared, np.diff(np.r_[begins, len(key)]))
        one = np.flatnonzero(~(same[1:] | same[:-1]) & (least < most))
        yield out(key[one], content[one], np.zeros(len(one)), counts[one], least[one], most[one])
        rows = np.flatnonzero(group)
        if not len(rows):
            return
        first, counts = least_owners([body[k] for k in rows], least[rows])
        owner = np.repeat(rows, counts)
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (owner[1:] != owner[:-1])
        begins = np.flatnonzero(new)
        sizes = np.diff(np.r_[begins, len(first)])
        at = begins - np.repeat(np.cumsum(counts) - counts, counts)[begins]
        keep = first[begins] < most[owner[begins]]
        begins, sizes, at = begins[keep], sizes[keep], at[keep]
        yield out(key[owner[begins]], content[owner[begins]], at, sizes, first[begins], most[owner[begins]])

    def windows_of(key, content, body, least, most):
        for k, text in enumerate(body):
            n = len(text) - WINDOW + 1
            yield out([key[k]] * n, [content[k]] * n, range(n), [1] * n, [least[k]] * n, [most[k]] * n, [text[i : i + WINDOW] for i in range(n)])

    def merged(key, content, body, least, most):
        """One row for all copies of a segment, which follow one another."""
        new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (content[1:] != content[:-1])])
        return [key[new], content[new], body[new], np.minimum.reduceat(least, new), np.maximum.reduceat(most, new)]

    def compare(batches):
        held, large = None, None
        for batch in batches:
            if not len(batch):
                continue
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "content", "body", "least", "most")]
            held = merged(*(columns if held is None else [np.concatenate(c) for c in zip(held, columns)]))
            while len(held[0]):
                if large is not None:
                    rest = int(np.searchsorted(held[0] != large, True)) if held[0][-1] != large else len(held[0])
                    yield from windows_of(*(c[:rest] for c in held))
                    held = [c[rest:] for c in held]
                    large = large if not len(held[0]) else None
                    continue
                if len(held[0]) < BLOCK_SEGMENTS:
                    break
                cut = int(np.flatnonzero(held[0] != held[0][-1])[-1]) + 1 if held[0][0] != held[0][-1] else 0
                if not cut:
                    large = held[0][0]
                    continue
                yield from settle(*(c[:cut] for c in held))
                held = [c[cut:] for c in held]
        if held is not None and len(held[0]):
            yield from settle(*held)

    kind = "key long, content long, at long, windows long, first long, most long, window binary"
    found = stored(rows.repartition("key").sortWithinPartitions("key", "content").mapInArrow(compare, kind), "window-owners")
    single = found.where("window is not null")
    owners = single.groupBy("window").agg(F.min("first").alias("owner"))
    single = single.join(owners, "window").where("owner < most").withColumn("first", F.col("owner"))
    columns = ["key", "content", "at", "windows", "first"]
    return found.where("window is null").select(columns).unionByName(single.select(columns))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes every byte covered by a 50-byte string that a smaller ``doc_id`` has too.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Strings are judged on
    the input, not on what is left. A null text is empty. Rows without an id count as later than
    all others, and rows with the same id as one document.

    Returns a row per input row: ``doc_id``, ``n_bytes``, ``spans`` (start and end of every removed
    run, in bytes) and ``kept``, the remaining bytes.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("version"))
    shared = docs.sparkSession.sparkContext.broadcast(shared_minimizers(docs))

    def likely(data, bounds):
        found = segments(data, bounds)
        slot = found[3] >> np.uint64(64 - MAP_BITS)
        hit = (shared.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return tuple(c[hit] for c in found)

    def distinct(batches):
        for batch in batches:
            for part, data, bounds in chunks(batch):
                owner, start, windows, key, content = likely(data, bounds)
                ids = part.column("id").to_numpy()[owner]
                order = np.lexsort((ids, content, key))
                k, c = key[order], content[order]
                new = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]) | (c[1:] != c[:-1])]) if len(k) else np.zeros(0, np.int64)
                ends = np.r_[new[1:], len(k)][: len(new)] - 1
                first = order[new]
                sizes = windows[first] + WINDOW - 1
                body = pa.Array.from_buffers(
                    pa.binary(), len(first), [None, pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.py_buffer(data[ragged(start[first], sizes)])]
                )
                columns = [pa.array(k[new].view(np.int64)), pa.array(c[new].view(np.int64)), body, pa.array(ids[first]), pa.array(ids[order[ends]])]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "content", "body", "least", "most"])

    def places(batches):
        for batch in batches:
            for part, data, bounds in chunks(batch):
                owner, start, _, key, content = likely(data, bounds)
                of = pa.array(owner)
                columns = [pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), part.column("id").take(of), part.column("version").take(of), pa.array(start - bounds[owner])]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "content", "id", "version", "start"])

    rows = docs.select("id", "text").mapInArrow(distinct, "key long, content long, body binary, least long, most long")
    owners = first_owners(rows)
    found = docs.select("id", "version", "text").mapInArrow(places, "key long, content long, id long, version long, start long")
    found = found.join(owners, ["key", "content"]).where("first < id").select("id", "version", (F.col("start") + F.col("at")).alias("start"), "windows")
    ranges = found.groupBy("id", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    ranges = stored(ranges, "ranges")

    def cut(batches):
        for batch in batches:
            for part, data, bounds in chunks(batch):
                lists, sizes = part.column("starts"), part.column("windows").flatten().to_numpy()
                owner = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy())
                start = lists.flatten().to_numpy() + bounds[owner]
                depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + sizes + WINDOW - 1, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                edge = np.zeros(len(data) + 1, bool)
                edge[bounds] = True
                begins = np.flatnonzero(gone & (~np.r_[False, gone[:-1]] | edge[:-1]))
                ends = np.flatnonzero(gone & (~np.r_[gone[1:], False] | edge[1:])) + 1
                ranges = np.searchsorted(begins, bounds)
                base = bounds[np.repeat(np.arange(len(part)), np.diff(ranges))]
                spans = pa.StructArray.from_arrays([pa.array(begins - base), pa.array(ends - base)], names=["start", "end"])
                left = np.r_[0, np.cumsum(~gone)][bounds].astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
                columns = [part.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), spans), kept]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    touched, whole = (likely_members(docs, "version", ranges.select("version"), others) for others in (False, True))
    touched = touched.join(ranges, ["id", "version"], "left").select("doc_id", "text", "starts", "windows")
    none = F.lit(None).cast("array<long>")
    return touched.unionByName(whole.select("doc_id", "text", none.alias("starts"), none.alias("windows"))).mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how much an earlier one already has, and a checksum of the rest."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
