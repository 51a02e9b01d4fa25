"""Similarity join of documents on their word shingles, by set size.

Two documents link when the Jaccard similarity of their distinct shingles reaches a given
percentage. Sets are first reduced to classes of equal sets. Small sets are joined through
enumerated subsets: two sets link exactly if they share a subset of the overlap that their
sizes demand, so equal subset keys need no further check. Large sets are joined through
inverted lists of their rarest shingles: two linked sets always share one of them. The size
at which one way takes over from the other is the one at which it gets cheaper on the data.

Groups of many similar documents are not expanded into all pairs. Every inverted list first
compares its members with one leader, the member that shares its rare shingles with most
others. Only members that this leaves outside the leader's component are then compared with
the rest of the leader's lists, in blocks of bounded size that return only pairs that may link.
No link between components is lost, as both steps together look at every pair that is not connected already.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm.near_duplicates import family_blocks, runs
from chartframe.llm.tables import components, likely_members, stored_large
from chartframe.llm.words import HASHED_BYTES, LOWER, chunks, distinct_shingles, mix, prefix_hashes, ragged, shingle_hashes, string_hashes, word_bounds
from chartframe.sources.tables import read_table

#: Shingles are counted in 2 to this power slots, by the upper bits of their hash.
SLOT_BITS = 22
#: Slots that travel together when the counts of all tasks are added up.
BLOCK_SLOTS = 1 << 12
#: Sets up to this size are kept whole and may be joined by subsets.
SUBSET_LIMIT = 20
#: Cost of comparing two texts, in rows of an inverted list.
COMPARE_COST = 20
#: A leader is compared with the sets that it leads in lists of this share of their shingles.
LEADER_PERCENT = 1
#: Documents on either side of a block of pairs that is compared at once.
BLOCK_MEMBERS = 512


def least_overlap(n: int, m: int, percent: int) -> int:
    """Fewest shared shingles with which sets of n and m shingles link."""
    return -(-percent * (n + m) // (100 + percent))


def subset_sizes(n: int, percent: int) -> list[int]:
    """Overlaps with which a set of n shingles can link to a set of any size."""
    partners = range(-(-percent * n // 100), 100 * n // percent + 1)
    return sorted({o for m in partners if (o := least_overlap(n, m, percent)) <= min(n, m)})


def subset_count(n: int, percent: int) -> int:
    return sum(len(list(combinations(range(n), n - o))) for o in subset_sizes(n, percent))


def count_slots(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How many shingles of the texts fall in each slot, as blocks of slots."""
    counts = np.zeros(1 << SLOT_BITS, np.uint32)
    for batch in batches:
        for _, data, bounds in chunks(batch, size=HASHED_BYTES):
            data = LOWER[data]
            starts, ends, ranges = word_bounds(data, bounds)
            h = shingle_hashes(string_hashes(prefix_hashes(data), starts, ends), ranges, size)[0]
            found, n = np.unique(slots(h), return_counts=True)
            counts[found] += n.astype(np.uint32)
    for k, block in enumerate(counts.reshape(-1, BLOCK_SLOTS)):
        if block.any():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([block.tobytes()], pa.binary())], names=["block", "counts"])


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """For each slot of shingles, the binary logarithm of how often they occur in all texts.

    Every shingle of every text is counted. The answer only orders shingles, so sharing a slot
    costs time, not links. A task sends its counts as blocks of slots, whatever its texts hold,
    so tables, memory and the four megabytes of the answer keep their size as the corpus grows.
    """

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                total[k] = total.get(k, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        for k, counts in total.items():
            level = np.log2(np.maximum(counts, 1)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([level.tobytes()], pa.binary())], names=["block", "levels"])

    counted = docs.select("text").mapInArrow(lambda batches: count_slots(batches, size), "block long, counts binary").repartition("block")
    levels = np.zeros(((1 << SLOT_BITS) // BLOCK_SLOTS, BLOCK_SLOTS), np.uint8)
    for row in counted.mapInArrow(add, "block long, levels binary").collect():
        levels[row.block] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel()


def slots(h: np.ndarray) -> np.ndarray:
    """The slots in which shingles of these hashes are counted."""
    return (h >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document the size and fingerprint of its shingle set, and its rarest shingles."""
    levels = shingle_frequencies(docs, size)

    def build(batches):
        for batch in batches:
            for part, data, bounds in chunks(batch, size=HASHED_BYTES):
                h, ranges = distinct_shingles(data, bounds, size)
                n = np.diff(ranges)
                owner = np.repeat(np.arange(len(n)), n)
                prints = []
                for salt in (1, 2):
                    total = np.zeros(len(h) + 1, np.uint64)
                    np.cumsum(mix(h + np.uint64(salt)), out=total[1:])
                    prints.append((total[ranges[1:]] - total[ranges[:-1]]).view(np.int64))
                h = h[np.argsort(owner * 64 + levels[slots(h)], kind="stable")]
                keep = np.where(n <= SUBSET_LIMIT, n, n - -(-percent * n // 100) + 1)
                values = h[ragged(ranges[:-1], keep)].view(np.int64)
                rarest = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(keep)].astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(prints[0]), pa.array(prints[1]), rarest],
                    names=["doc_id", "n_shingles", "f1", "f2", "rarest"],
                )

    return docs.select("doc_id", "text").mapInArrow(build, "doc_id long, n_shingles long, f1 long, f2 long, rarest array<long>")


def subset_boundary(sets: DataFrame, percent: int) -> int:
    """Largest set size up to which enumerating subsets is cheaper than reading lists.

    A list costs a row for each rare shingle, and a comparison for each other set in it.
    Sizes at which only equal sets link cost nothing either way.
    """
    rows = sets.where(F.col("n_shingles") <= SUBSET_LIMIT).select(F.explode("rarest").alias("shingle"))
    lists = rows.groupBy("shingle").count().agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 1.0
    boundary = 0
    for n in range(1, SUBSET_LIMIT + 1):
        rare = n - -(-percent * n // 100) + 1
        if subset_sizes(n, percent) != [n] and subset_count(n, percent) > rare * (1 + COMPARE_COST * (lists - 1)):
            break
        boundary = n
    return boundary


def subset_links(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all small sets linked to each other.

    Of the sets that hold a subset, the smallest links to every one that any of them links to.
    """

    def enumerate_subsets(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            n = batch.column("n_shingles").to_numpy()
            lists = batch.column("rarest")
            values = mix(lists.flatten().to_numpy().view(np.uint64))
            starts = np.r_[0, np.cumsum(n)][:-1]
            for size in np.unique(n):
                rows = np.flatnonzero(n == size)
                members = values[starts[rows][:, None] + np.arange(size)]
                total = members.sum(axis=1, dtype=np.uint64)
                for o in subset_sizes(int(size), percent):
                    left_out = np.array(list(combinations(range(size), int(size) - o)), dtype=np.int64)
                    keys = total[:, None] - members[:, left_out].sum(axis=2, dtype=np.uint64)
                    keys = mix(keys + np.uint64(o)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids[rows], keys.shape[1])), pa.array(np.full(keys.size, size)), pa.array(np.full(keys.size, o)), pa.array(keys.ravel())],
                        names=["doc_id", "n", "overlap", "subset"],
                    )

    small = sets.where(F.col("n_shingles").between(1, boundary)).select("doc_id", "n_shingles", "rarest")
    keys = small.mapInArrow(enumerate_subsets, "doc_id long, n long, overlap long, subset long")
    order = F.col("n") * (1 << 32) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    leads = keys.groupBy("subset").agg(F.min_by("doc_id", order).alias("lead"), F.min("n").alias("lead_n"), F.count("*").alias("members")).where("members > 1").drop("members")
    enough = F.col("overlap") * 100 >= percent * (F.col("n") + F.col("lead_n") - F.col("overlap"))
    return keys.join(leads, "subset").where(enough & (F.col("doc_id") != F.col("lead"))).select(F.col("doc_id").alias("a"), F.col("lead").alias("b")).distinct()


def linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b, family) whose whole texts reach the similarity, as (a, b).

    The pairs of a family share most of their documents. They are compared in blocks of at
    most about ``BLOCK_MEMBERS`` documents a side, so a text travels once to each block that
    needs it instead of once for each pair, and no family has to fit into one task.
    """
    ids = pairs.select("family", F.explode(F.array("a", "b")).alias("id"))
    splits = ids.distinct().groupBy("family").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).alias("splits"))
    side = lambda c: F.pmod(F.xxhash64(c), F.col("splits"))
    blocks = pairs.join(splits, "family").select(F.xxhash64("family", side("a"), side("b")).alias("block"), "a", "b")
    blocks = stored_large(blocks, "blocks")
    needed = blocks.select("block", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = likely_members(docs.select("doc_id", "text").where("text is not null"), "doc_id", needed.select("doc_id"))
    texts = needed.join(texts, "doc_id").select("block", F.col("doc_id").alias("a"), F.lit(None).cast("long").alias("b"), "text")
    rows = texts.unionByName(blocks.withColumn("text", F.lit(None).cast("string")))

    def compare(batches):
        block, sets = None, {}
        for batch in batches:
            found = []
            for part, data, bounds in chunks(batch, size=HASHED_BYTES):
                h, ranges = distinct_shingles(data, bounds, size)
                columns = (part.column(c).to_pylist() for c in ("block", "a", "b"))
                for k, (at, a, b) in enumerate(zip(*columns)):
                    if at != block:
                        block, sets = at, {}
                    if b is None:
                        sets.setdefault(a, []).append(h[ranges[k] : ranges[k + 1]].copy())
                    elif any(similar(x, y, percent) for x in sets.get(a, ()) for y in sets.get(b, ())):
                        found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return rows.repartition("block").sortWithinPartitions("block", F.col("b").asc_nulls_first()).mapInArrow(compare, "a long, b long")


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two ascending lists of distinct hashes reach the Jaccard similarity."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)) or not len(x):
        return False
    both = np.sort(np.concatenate([x, y]))
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def sharing_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, family) of sets in a block that share as many of their rarest shingles as linked sets do.

    Only pairs of different parts are looked at. Of either set, no more shingles than its size less
    the demanded overlap are missing in the other. So the first k shared ones stand before that
    number plus k in both orders. Two per cent of the smaller set are asked for, as far as the
    lists reach, and one at least. The signature of a set has its rare shingles that others share,
    each with its position.
    """

    def pairs(batches):
        for block in runs(batches, "block"):
            node, part, n = (block.column(c).to_numpy() for c in ("node", "part", "n"))
            first = block.column("first").to_numpy(zero_copy_only=False)
            lists = block.column("signature")
            shingles, position = (c.to_numpy() for c in lists.flatten().flatten())
            starts = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
            order = np.argsort(shingles, kind="stable")
            listed, owner = shingles[order], np.repeat(np.arange(len(n)), np.diff(starts))[order]
            place = position[order]
            for x in np.flatnonzero(first):
                mine = shingles[starts[x] : starts[x + 1]]
                at = np.searchsorted(listed, mine)
                found = np.searchsorted(listed, mine, side="right") - at
                at, before = ragged(at, found), np.repeat(position[starts[x] : starts[x + 1]], found)
                y = owner[at]
                need = -(-percent * (n[y] + n[x]) // (100 + percent))
                asked = np.minimum(1 + np.minimum(n[y], n[x]) // 50, need + 1 + np.minimum(-percent * n[y] // 100, -percent * n[x] // 100))
                fit = ~first[y] & (part[y] != part[x]) & (100 * n[y] >= percent * n[x]) & (100 * n[x] >= percent * n[y])
                fit &= (place[at] < n[y] - need + asked) & (before < n[x] - need + asked)
                y, k, shared = np.unique(y[fit], return_index=True, return_counts=True)
                y = y[shared >= asked[fit][k]]
                if len(y):
                    columns = np.minimum(node[x], node[y]), np.maximum(node[x], node[y]), np.repeat(block.column("family")[0].as_py(), len(y))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["a", "b", "family"])

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(pairs, "a long, b long, family long")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links between similar shingle sets.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Words are runs of
    bytes other than ASCII white space, with A-Z lower-cased. A text of fewer than ``size``
    words is one shingle; a null text or one without words has no shingle and no link.
    Returns a row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id reachable by links. Ids that occur on several rows are one node with all their texts;
    rows without an id are not linked and get no component.
    """
    sets = stored_large(shingle_sets(docs, size, percent), "shingle-sets")
    classes = sets.where("n_shingles > 0 and doc_id is not null").groupBy("f1", "f2").agg(F.min("doc_id").alias("class_id"))
    sets = stored_large(sets.join(classes, ["f1", "f2"], "left").drop("f1", "f2"), "set-classes")
    firsts = sets.where("doc_id = class_id").dropDuplicates(["doc_id", "n_shingles", "rarest"])

    boundary = subset_boundary(firsts, percent)
    links = stored_large(subset_links(firsts, boundary, percent), "links")

    rare = F.slice("rarest", 1, (F.col("n_shingles") - F.ceil(percent * F.col("n_shingles") / 100) + 1).cast("int"))
    large = firsts.where(100 * F.col("n_shingles") >= percent * (boundary + 1))
    rows = large.select("doc_id", F.col("n_shingles").cast("int").alias("n"), F.posexplode(rare).alias("pos", "shingle"))
    members = stored_large(rows.groupBy("shingle").agg(F.count("*").alias("members")).where("members > 1"), "list-sizes")
    lists = stored_large(likely_members(rows, "shingle", members.select("shingle")).join(members, "shingle"), "lists")
    # A set whose rare shingles stand in long lists is near the middle of its group, so most of the group links to it.
    met = lists.groupBy("doc_id").agg((F.sum("members") / F.max("n")).alias("met"))
    lists = lists.drop("members").join(met, "doc_id")
    order = F.struct("met", F.xxhash64("doc_id"))
    leads = lists.groupBy("shingle").agg(F.max_by(F.struct(F.col("doc_id").alias("lead"), F.col("n").alias("lead_n")), order).alias("of"))
    lists = stored_large(lists.drop("met").join(leads.select("shingle", "of.*"), "shingle"), "led-lists")

    led = lists.where(f"doc_id <> lead and 100 * n >= {percent} * lead_n and 100 * lead_n >= {percent} * n")
    first_pairs = led.groupBy(F.least("doc_id", "lead").alias("a"), F.greatest("doc_id", "lead").alias("b")).agg(
        F.min("lead").alias("family"), F.count("*").alias("lists"), F.min("n").alias("n")
    )
    first_pairs = stored_large(first_pairs.where(100 * F.col("lists") >= LEADER_PERCENT * F.col("n")).drop("lists", "n"), "pairs")
    links = stored_large(links.unionByName(linked(first_pairs, docs, size, percent)), "links")

    known = stored_large(components(links), "components")
    lists = lists.join(known, F.col("doc_id") == F.col("id"), "left").withColumn("part", F.coalesce("component", "doc_id")).drop("id", "component")
    of_lead = known.select(F.col("id").alias("lead"), "component")
    lists = stored_large(lists.join(of_lead, "lead", "left").withColumn("lead_part", F.coalesce("component", "lead")).drop("component"), "lists")
    parts = lists.select(F.col("lead").alias("family"), F.col("doc_id").alias("node"), "part", "lead_part").distinct()
    apart = stored_large(parts.where("part <> lead_part").withColumn("first", F.lit(True)), "apart")
    others = likely_members(parts, "family", apart.select("family")).withColumn("first", F.lit(False))
    listed = likely_members(lists, "doc_id", others.select("node")).groupBy(F.col("doc_id").alias("node"), F.col("n").cast("long").alias("n"))
    signed = listed.agg(F.collect_list(F.struct("shingle", "pos")).alias("signature"))
    pairs = sharing_pairs(family_blocks(apart.unionByName(others).drop("lead_part"), signed), percent)
    pairs = pairs.groupBy("a", "b").agg(F.min("family").alias("family")).join(first_pairs, ["a", "b"], "left_anti")
    more = stored_large(linked(stored_large(pairs, "pairs"), docs, size, percent), "links")
    if not more.isEmpty():
        known = stored_large(components(links.unionByName(more)), "components")

    found = sets.join(known, F.col("class_id") == F.col("id"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), size=4, percent=85)
