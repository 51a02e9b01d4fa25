"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A signature holds eight bits of each of 128 MinHash values. Two documents of a given Jaccard
similarity differ in about that share of the positions, so there is a signature distance that
such pairs practically never exceed. The positions are cut into so many chunks that, by the
pigeonhole principle, a pair within this distance differs in at most one position of some
chunk. Every signature is therefore listed under each of its chunks with each position left
out in turn, and no pair within the distance escapes. Links are confirmed on the full sets.

Lists are not expanded into pairs. All members of a list are first compared with one leader,
the member that meets most others in its lists.
What this leaves outside the leader's component is then compared, in blocks of bounded size,
with the other members of the leader's lists. Blocks return links only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm.tables import components, likely_members, stored_large
from chartframe.llm.words import chunks, distinct_shingles, mix, ragged
from chartframe.sources.tables import read_table

HASHES = 128
#: How likely a pair of just the asked similarity is to exceed the signature distance.
MISS = 1e-4
#: Positions in which a chunk may differ.
CHUNK_ERRORS = 1
#: Shingles on either side of a block that is compared at once.
BLOCK_SHINGLES = 1 << 19


def signature_distance(percent: int) -> int:
    """Distance that a pair of ``percent`` similarity exceeds with a chance below ``MISS``."""
    p = 1 - percent / 100
    chance = [math.comb(HASHES, k) * p**k * (1 - p) ** (HASHES - k) for k in range(HASHES + 1)]
    return next(t for t in range(HASHES + 1) if sum(chance[t + 1 :]) < MISS)


def chunk_keys(signatures: np.ndarray, distance: int) -> np.ndarray:
    """The list keys of each signature, one for each chunk and choice of left-out positions."""
    n_chunks = -(-(distance + 1) // (CHUNK_ERRORS + 1))
    bounds = [HASHES * k // n_chunks for k in range(n_chunks + 1)]
    symbols = mix(np.arange(1, HASHES * 256 + 1, dtype=np.uint64))[signatures + np.arange(HASHES) * 256]
    keys = []
    for first, last in zip(bounds, bounds[1:]):
        whole = symbols[:, first:last].sum(axis=1, dtype=np.uint64)
        for left_out in combinations(range(first, last), min(CHUNK_ERRORS, last - first)):
            marker = np.uint64(reduce(lambda a, k: a * (HASHES + 1) + k + 1, left_out, 0))
            keys.append(mix(whole - symbols[:, list(left_out)].sum(axis=1, dtype=np.uint64) + marker))
    return np.stack(keys, axis=1)


def signed_rows(docs: DataFrame, size: int) -> DataFrame:
    """The documents with their set's size, two fingerprints and MinHash signature."""
    salts = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
    factors, terms = salts[:HASHES] | np.uint64(1), salts[HASHES:]

    def build(batches):
        for batch in batches:
            for part, data, bounds in chunks(batch):
                h, ranges = distinct_shingles(data, bounds, size)
                n = np.diff(ranges)
                prints = []
                for salt in (1, 2):
                    total = np.zeros(len(h) + 1, np.uint64)
                    np.cumsum(mix(h + np.uint64(salt)), out=total[1:])
                    prints.append((total[ranges[1:]] - total[ranges[:-1]]).view(np.int64))
                signatures = np.zeros((len(n), HASHES), np.uint8)
                if len(h):
                    for k in range(HASHES):
                        least = np.minimum.reduceat(h * factors[k] + terms[k], ranges[:-1][n > 0])
                        signatures[n > 0, k] = mix(least) >> np.uint64(56)
                ends = pa.py_buffer(np.arange(0, signatures.size + 1, HASHES, dtype=np.int32))
                packed = pa.Array.from_buffers(pa.binary(), len(n), [None, ends, pa.py_buffer(signatures)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), pa.array(n), pa.array(prints[0]), pa.array(prints[1]), packed],
                    names=["doc_id", "text", "n_shingles", "f1", "f2", "signature"],
                )

    schema = "doc_id long, text string, n_shingles long, f1 long, f2 long, signature binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(build, schema)


def signature_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), HASHES)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Successive rows that share the key, one batch for each key."""
    held, last = [], None

    def together() -> pa.RecordBatch:
        return held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        keys = batch.column(key).to_numpy()
        starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1] if len(keys) else []
        for start, end in zip(starts, np.r_[starts[1:], len(keys)].astype(int) if len(keys) else []):
            if held and keys[start] != last:
                yield together()
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield together()


def possible(x: int, rows: dict[str, np.ndarray], others: np.ndarray, distance: int, percent: int) -> np.ndarray:
    """Those of the other rows that may be similar to row x and are not connected to it yet."""
    n, part = rows["n"], rows["part"]
    fit = (part[others] != part[x]) & (100 * n[others] >= percent * n[x]) & (100 * n[x] >= percent * n[others])
    others = others[fit]
    return others[np.count_nonzero(rows["signature"][others] != rows["signature"][x], axis=1) <= distance]


def block_rows(block: pa.RecordBatch) -> dict[str, np.ndarray]:
    rows = {c: block.column(c).to_numpy(zero_copy_only=False).copy() for c in ("node", "part", "n", "first")}
    return rows | {"signature": signature_matrix(block.column("signature"))}


def family_blocks(sides: DataFrame, sets: DataFrame) -> DataFrame:
    """Blocks in which the rows of a family marked as ``first`` meet all its others.

    ``sides`` has ``family``, ``node``, ``part`` and ``first``, ``sets`` the ``node``, its set's size
    ``n`` and a ``signature``. Both sides are split into groups of about ``BLOCK_SHINGLES``, and each
    pair of groups forms a block.
    """
    rows = stored_large(sides.join(sets, "node"), "signed-sides")
    weight = lambda first: F.ceil(F.sum(F.when(F.col("first") == first, F.col("n")).otherwise(0)) / BLOCK_SHINGLES).cast("int")
    splits = rows.groupBy("family").agg(weight(True).alias("firsts"), weight(False).alias("others")).where("firsts > 0 and others > 0")
    own = F.when(F.col("first"), F.col("firsts")).otherwise(F.col("others"))
    met = F.explode(F.sequence(F.lit(0), F.when(F.col("first"), F.col("others")).otherwise(F.col("firsts")) - 1))
    rows = rows.join(splits, "family").withColumn("mine", F.pmod(F.xxhash64("node"), own).cast("int")).withColumn("met", met)
    pair = F.when(F.col("first"), F.struct("mine", "met")).otherwise(F.struct(F.col("met").alias("mine"), F.col("mine").alias("met")))
    return rows.select(F.xxhash64("family", pair).alias("block"), "family", "node", "part", "n", "first", "signature")


def links_between(sides: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of a family that are not connected yet.

    ``sides`` has ``family``, ``node``, ``part`` (the component so far) and ``first``: rows for
    which it is true are compared with the others of their family, in blocks. Texts travel only
    for rows that have a partner within the signature distance in their block.
    """
    distance = signature_distance(percent)
    blocks = family_blocks(sides, sets.select(F.col("row").alias("node"), F.col("n_shingles").alias("n"), "signature")).drop("family")

    def with_partner(batches):
        for block in runs(batches, "block"):
            rows = block_rows(block)
            others, keep = np.flatnonzero(~rows["first"]), np.zeros(len(rows["n"]), bool)
            for x in np.flatnonzero(rows["first"]):
                near = possible(x, rows, others, distance, percent)
                keep[near] = True
                keep[x] = len(near) > 0
            if keep.any():
                yield block.filter(pa.array(keep))

    def link(batches):
        for block in runs(batches, "block"):
            rows, found = block_rows(block), []
            sets = []
            for _, data, bounds in chunks(block):
                h, ranges = distinct_shingles(data, bounds, size)
                sets += [h[a:b] for a, b in zip(ranges, ranges[1:])]
            n = np.array([len(s) for s in sets])
            starts, values = np.r_[0, np.cumsum(n)], np.concatenate(sets)
            others = np.flatnonzero(~rows["first"])
            for x in np.flatnonzero(rows["first"]):
                near = possible(x, rows, others, distance, percent)
                if not len(near):
                    continue
                theirs = values[ragged(starts[near], n[near])]
                at = np.minimum(np.searchsorted(sets[x], theirs), n[x] - 1)
                shared = np.add.reduceat((sets[x][at] == theirs).astype(np.int64), np.r_[0, np.cumsum(n[near])[:-1]])
                similar = near[100 * shared >= percent * (n[x] + n[near] - shared)]
                found += [(rows["node"][x], rows["node"][y]) for y in similar]
                rows["part"][np.isin(rows["part"], rows["part"][similar])] = rows["part"][x]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    by_block = lambda df: df.repartition("block").sortWithinPartitions("block")
    schema = "block long, node long, part long, n long, first boolean, signature binary"
    near = stored_large(by_block(blocks).mapInArrow(with_partner, schema), "near-rows")
    texts = likely_members(sets.select("row", "text"), "row", near.select("node"))
    texts = near.join(texts, F.col("node") == F.col("row")).drop("row")
    return by_block(texts).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``size``-word shingles are ``percent`` similar.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Words are runs of
    bytes other than ASCII white space, with A-Z lower-cased. A text of fewer than ``size``
    words is one shingle; a null text or one without words has none and no link. Each row is
    judged by its own text, also where its id is null or repeated. Returns a row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the group; null if no
    row of it has one) and ``kept``, true for the rows of that id.
    """
    distance = signature_distance(percent)
    sets = stored_large(signed_rows(docs, size).withColumn("row", F.monotonically_increasing_id()), "signatures")
    classes = sets.where("n_shingles > 0").groupBy("f1", "f2").agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id"))
    classes = stored_large(classes, "set-classes")
    firsts = sets.join(classes.select(F.col("node").alias("row")), "row")

    def list_keys(batches):
        for batch in batches:
            if len(batch):
                keys = chunk_keys(signature_matrix(batch.column("signature")), distance)
                nodes = np.repeat(batch.column("row").to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(keys.ravel().view(np.int64))], names=["node", "key"])

    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = stored_large(firsts.select("row", "signature").repartition(spread), "first-signatures").mapInArrow(list_keys, "node long, key long")
    members = stored_large(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "list-sizes")
    lists = stored_large(likely_members(keys, "key", members.select("key")).join(members, "key"), "lists")
    # A node that meets many others is near the middle of its group, so most of them link to it.
    met = lists.groupBy("node").agg(F.sum("members").alias("met")).withColumn("met", F.col("met") * (1 << 20) + F.pmod(F.xxhash64("node"), F.lit(1 << 20)))
    leads = lists.join(met, "node").groupBy("key").agg(F.max_by("node", "met").alias("family"))
    led = stored_large(lists.join(leads, "key").where("node <> family").select("family", "node").distinct(), "led")

    one = F.lit(True)
    leaders = led.select("family", F.col("family").alias("node")).distinct().withColumn("first", one)
    sides = led.withColumn("first", ~one).unionByName(leaders).withColumn("part", F.col("node"))
    links = stored_large(links_between(sides, sets, size, percent), "links")
    known = stored_large(components(links), "components")

    part_of = lambda node, name: known.select(F.col("id").alias(node), F.col("component").alias(name))
    parts = led.join(part_of("node", "part"), "node", "left").join(part_of("family", "lead_part"), "family", "left")
    parts = parts.select("family", "node", F.coalesce("part", "node").alias("part"), F.coalesce("lead_part", "family").alias("lead_part"))
    parts = stored_large(parts, "led-parts")
    apart = parts.where("part <> lead_part").withColumn("first", one)
    sides = parts.withColumn("first", ~one).unionByName(apart).drop("lead_part")
    more = stored_large(links_between(sides, sets, size, percent), "links")
    if not more.isEmpty():
        known = stored_large(components(links.unionByName(more)), "components")

    groups = classes.join(known, F.col("node") == F.col("id"), "left").withColumn("group", F.coalesce("component", "node"))
    least = groups.groupBy("group").agg(F.min("least_id").alias("component_id"))
    groups = groups.join(least, "group").select("f1", "f2", "component_id", F.lit(1).alias("grouped"))
    component = F.when(F.col("grouped").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    found = sets.select("doc_id", "n_shingles", "f1", "f2").join(groups, ["f1", "f2"], "left").withColumn("component_id", component)
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def kept_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group that shares 80% of its four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=4, percent=80)
