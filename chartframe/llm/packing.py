"""Packing documents into fixed-length token sequences with a steady mixture of sources.

Every source is a queue of token ids. Deficit round-robin serves the queues for each
sequence: a queue earns its share of the sequence, gives as many whole tokens as it has
earned, and carries the rest over. What a queue has given after any number of sequences has
a closed form, so each task cuts its own documents without knowing the other tasks' state.
When a queue runs dry, the remaining ones share its part from there on.

Small sources share queues. Their documents stand in them in the order in which queues of their
own would have served them, so each of these sources keeps its share too, to within a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartframe.llm.tables import stored
from chartframe.llm.tokens import ENCODED_BYTES, encoder, tokenizer_definition
from chartframe.llm.words import chunks
from chartframe.sources.tables import read_table

#: Sources with a queue of their own; the others share queues with those that end at about the same time.
OWN_QUEUES = 127
#: Shares are rounded to this fraction.
UNIT = 1 << 18


def plan(tokens: list[int], weights: list[float], length: int) -> list[tuple[int, int, list[int], list[int]]]:
    """Phases of the round-robin: (first sequence, sequences, tokens given before, bounds).

    ``bounds`` are the running sums of the queues' shares in a phase, in ``UNIT``; in a phase
    of one sequence they are token positions in it.
    """
    left, given, at, phases = list(tokens), [0] * len(tokens), 0, []
    least = -(-UNIT // length)
    while any(left):
        total = sum(w for w, n in zip(weights, left) if n)
        shares = [max(least, int(UNIT * w / total)) if n else 0 for w, n in zip(weights, left)]
        shares[shares.index(max(shares))] += UNIT - sum(shares)
        count = min((n * UNIT - UNIT) // (length * s) for n, s in zip(left, shares) if n)
        if count > 0:
            bounds = [0, *np.cumsum(shares).tolist()]
            ends = [count * length * b // UNIT for b in bounds]
            took = [y - x for x, y in zip(ends, ends[1:])]
        else:
            count, room = 1, length
            took = [min(n, length * s // UNIT) for n, s in zip(left, shares)]
            room -= sum(took)
            for k in sorted(range(len(left)), key=lambda k: took[k] - left[k]):
                more = min(room, left[k] - took[k])
                took[k] += more
                room -= more
            bounds = [0, *np.cumsum(took).tolist()]
        phases.append((at, count, list(given), bounds))
        left = [n - t for n, t in zip(left, took)]
        given = [g + t for g, t in zip(given, took)]
        at += count
    return phases


def cut(queue: np.ndarray, start: np.ndarray, end: np.ndarray, phases: list, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of the queue ranges [start, end): row, first token, sequence and offset in it."""
    found = []
    for k, (first, count, given, bounds) in enumerate(phases):
        given, bounds = np.array(given, np.int64), np.array(bounds, np.int64)
        done = np.array(phases[k + 1][2] if k + 1 < len(phases) else [1 << 62] * len(given), np.int64)
        rows = np.flatnonzero((start < done[queue]) & (end > given[queue]))
        q = queue[rows]
        a = np.maximum(start[rows], given[q]) - given[q]
        b = np.minimum(end[rows], done[q]) - given[q]
        low, high = bounds[q], bounds[q + 1]
        if count == 1 and high.size and bounds[-1] <= length:
            found.append((rows, a + given[q], np.full(len(rows), first), low + a))
            continue

        def gave(w, low, high):
            return w * length * high // UNIT - w * length * low // UNIT

        def sequence(x):
            w = np.clip(x * UNIT // (length * (high - low)), 0, count - 1)
            while (late := gave(w, low, high) > x).any():
                w = w - late
            while (early := gave(w + 1, low, high) <= x).any():
                w = w + early
            return w

        w0, w1 = sequence(a), sequence(b - 1)
        n = w1 - w0 + 1
        each = np.repeat(np.arange(len(rows)), n)
        w = w0[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
        x = np.maximum(gave(w, low[each], high[each]), a[each])
        place = (w + 1) * length * low[each] // UNIT - w * length * low[each] // UNIT
        place += x - gave(w, low[each], high[each])
        some = gave(w + 1, low[each], high[each]) > x
        found.append(tuple(c[some] for c in (rows[each], x + given[q][each], w + first, place)))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    parts = [np.concatenate(c) for c in zip(*found)]
    order = np.lexsort((parts[1], parts[0]))
    return tuple(p[order] for p in parts)


def weighted(sizes: DataFrame, mixture: dict[str, float] | None) -> DataFrame:
    """Adds the ``weight`` of each source (``source``, ``tokens``).

    Sources without a weight in the mixture have a thousandth of its lowest one together, each
    in proportion to its tokens.
    """
    if not mixture:
        return sizes.withColumn("weight", F.col("tokens").cast("double"))
    given = sizes.sparkSession.createDataFrame([(s, float(w)) for s, w in mixture.items() if w > 0], "of string, weight double")
    found = sizes.join(F.broadcast(given), sizes.source.eqNullSafe(given.of), "left").drop("of")
    row = found.agg(F.min("weight").alias("lowest"), F.sum(F.when(F.col("weight").isNull(), F.col("tokens"))).alias("rest")).first()
    return found.withColumn("weight", F.coalesce("weight", F.col("tokens") / (row.rest or 1) * (row.lowest or 1.0) * 1e-3))


def in_turn(docs: DataFrame, before: dict[int, int]) -> DataFrame:
    """Gives documents of shared queues their ``start`` there, by how far their source is at each.

    ``docs`` has ``start`` in the source and its ``weight``; ``before`` has the tokens of all
    earlier shared queues.
    """

    def number(batches):
        run, given = TaskContext.get().partitionId(), 0
        for batch in batches:
            tokens = batch.column("doc_tokens").to_numpy()
            start = given + np.cumsum(tokens) - tokens
            given += int(tokens.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("queue"), pa.array(np.full(len(tokens), run)), pa.array(start), batch.column("doc_tokens"), batch.column("ids")],
                names=["doc_id", "queue", "run", "start", "doc_tokens", "ids"],
            )

    order = ["queue", (F.col("start") + F.col("doc_tokens") / 2) / F.col("weight"), "source", "start"]
    dealt = docs.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "queue", "start", "doc_tokens", "ids")
    dealt = stored(dealt.mapInArrow(number, "doc_id long, queue long, run long, start long, doc_tokens long, ids binary"), "shared-queues")
    skips, total = [], 0
    for r in dealt.groupBy("run").agg(F.sum("doc_tokens").alias("tokens")).orderBy("run").collect():
        skips += [(r.run, q, total - n) for q, n in before.items()]
        total += r.tokens
    skips = docs.sparkSession.createDataFrame(skips, "run long, queue long, skip long")
    return dealt.join(F.broadcast(skips), ["run", "queue"]).select("doc_id", "queue", (F.col("start") + F.col("skip")).alias("start"), "ids")


def pack(docs: DataFrame, definition: str, end_id: int, length: int = 4096, mixture: dict[str, float] | None = None) -> DataFrame:
    """Cuts all documents into pieces and gives each its place in a sequence.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. A null text is
    empty and still gives its end id; null sources are one source. ``mixture`` holds the wanted
    token share by source; by default each source has its share of the corpus, so that all end
    together, however many there are. Nothing is dropped: what a mixture leaves over follows at the
    end. Only the last sequence can be shorter than ``length``.

    Returns a row per piece: ``doc_id``, ``start`` (position in the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.
    """

    def tokenise(batches):
        task, given = TaskContext.get().partitionId(), {}
        for batch in batches:
            for part, data, bounds in chunks(batch, size=ENCODED_BYTES):
                ids, counts = encoder(definition).encode(data, bounds, end_id)
                before = np.zeros(len(counts), np.int64)
                for k, (source, n) in enumerate(zip(part.column("source").to_pylist(), counts.tolist())):
                    before[k] = given.get(source, 0)
                    given[source] = given.get(source, 0) + n
                narrow = ids.astype("<u2" if small else "<u4")
                ends = np.concatenate([[0], np.cumsum(counts)]) * narrow.itemsize
                packed = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(narrow)])
                columns = [part.column("doc_id"), part.column("source"), pa.array(np.full(len(counts), task)), pa.array(before), pa.array(counts), packed]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "source", "task", "before", "doc_tokens", "ids"])

    from tokenizers import Tokenizer

    small = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16
    schema = "doc_id long, source string, task long, before long, doc_tokens long, ids binary"
    coded = stored(docs.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(tokenise, schema), "token-ids")

    by_task = stored(coded.groupBy("source", "task").agg(F.sum("doc_tokens").alias("tokens")), "token-counts")
    sizes = weighted(by_task.groupBy("source").agg(F.sum("tokens").alias("tokens")), mixture)
    own = sizes.orderBy(F.desc("weight"), F.desc("tokens"), "source").limit(OWN_QUEUES).collect()
    queues = docs.sparkSession.createDataFrame([(r.source, k) for k, r in enumerate(own)], "of string, queue long")
    sizes = sizes.join(F.broadcast(queues), sizes.source.eqNullSafe(queues.of), "left").drop("of")
    ends = F.floor(F.log2(F.col("tokens") / F.col("weight")))
    shared = sizes.where("queue is null").groupBy(ends.alias("ends")).agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight")).orderBy("ends").collect()
    first = shared[0].ends if shared else 0
    totals = [r.tokens for r in own] + [0] * (shared[-1].ends - first + 1 if shared else 0)
    weights = [r.weight for r in own] + [0.0] * (len(totals) - len(own))
    for r in shared:
        totals[len(own) + r.ends - first], weights[len(own) + r.ends - first] = r.tokens, r.weight
    phases = plan(totals, weights, length)

    places = sizes.select(F.col("source").alias("of"), "weight", F.coalesce("queue", ends - first + len(own)).alias("queue"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("source", F.col("task").alias("by"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("skip"))
    offsets = offsets.join(places, offsets.source.eqNullSafe(places.of)).drop("source")
    placed = coded.join(offsets, coded.source.eqNullSafe(offsets.of) & (coded.task == offsets.by)).withColumn("start", F.col("before") + F.col("skip"))
    queued = placed.where(F.col("queue") < len(own)).select("doc_id", "queue", "start", "ids")
    if shared:
        before = {q: sum(totals[len(own) : q]) for q in range(len(own), len(totals))}
        queued = queued.unionByName(in_turn(placed.where(F.col("queue") >= len(own)), before))

    def deal(batches):
        for batch in batches:
            for part, data, bounds in chunks(batch, "ids"):
                ids = data.view("<u2" if small else "<u4").astype("<u4")
                bounds = bounds // (2 if small else 4)
                start = part.column("start").to_numpy()
                tokens = np.diff(bounds)
                row, x, sequence, offset = cut(part.column("queue").to_numpy(), start, start + tokens, phases, length)
                at = bounds[row] + x - start[row]
                ends = np.concatenate([at, bounds[-1:]])
                pieces = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                columns = [part.column("doc_id").take(pa.array(row)), *map(pa.array, (x - start[row], np.diff(ends))), pieces, *map(pa.array, (tokens[row], sequence, offset))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return queued.mapInArrow(deal, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack(docs, tokenizer_definition("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
