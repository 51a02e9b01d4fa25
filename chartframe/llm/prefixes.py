"""Tree of the prefixes that conversations share.

Turn ids stand in positional columns, and one SQL ROLLUP over these columns aggregates the
conversations below every prefix at once; grouping_id tells a row's depth. There are eight
columns. A longer conversation goes on in further blocks of columns, each keyed by the node
at which the block before it ended.

A turn's id holds two hashes of its position, role and text. A node's id is the exclusive or
of its turns' ids, so a turn less gives the parent's id, and a block's first key is a running
total over the turns before it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.llm.arrays import words
from chartframe.llm.tables import stored

WIDTH = 8
TURNS = [f"t{k}" for k in range(1, WIDTH + 1)]


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and block of eight turns, the first one also without turns.

    Columns: ``conv_id``, ``block``, ``start`` (the node before the block), ``t1`` to ``t8``
    (ids ``a`` and ``b`` and the number of words) and ``last``, whether the conversation ends
    in the block.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"))
    tie = F.xxhash64("role", "text")
    plain = rows.select("conv_id", "turn", tie.alias("tie"), F.xxhash64(F.lit(1), "role", "text").alias("other"), F.size(words(F.col("text"))).cast("long").alias("words"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "tie", "other")
    placed = plain.withColumn("at", F.row_number().over(by_turn) - 1)
    for name, content in (("a", "tie"), ("b", "other")):
        placed = placed.withColumn(name, F.xxhash64("at", content))
    before = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("conv_id").orderBy("at")
    for name in ("a", "b"):
        placed = placed.withColumn(f"before_{name}", F.coalesce(F.bit_xor(name).over(before), F.lit(0)))
    placed = placed.withColumn("ends", F.lead("at").over(after).isNull())
    turn = F.struct("a", "b", "words")
    first = F.col("at") % WIDTH == 0
    blocks = placed.groupBy("conv_id", F.floor(F.col("at") / WIDTH).alias("block")).agg(
        F.struct(*(F.max(F.when(first, F.col(f"before_{n}"))).alias(n) for n in ("a", "b"))).alias("start"),
        *(F.max(F.when(F.col("at") % WIDTH == k, turn)).alias(t) for k, t in enumerate(TURNS)),
        F.max("ends").alias("last"),
    )
    silent = conversations.select("conv_id").distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
    start = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return blocks.unionByName(silent.withColumns({"block": F.lit(0).cast("long"), "start": start, "last": F.lit(True)}), allowMissingColumns=True)


def node_id(start: Column, turns: list[Column]) -> Column:
    def joined(name: str) -> Column:
        total = start[name]
        for t in turns:
            total = total.bitwiseXOR(F.coalesce(t[name], F.lit(0)))
        return total.alias(name)

    return F.struct(joined("a"), joined("b"))


def rolled_up(blocks: DataFrame, totals: str) -> DataFrame:
    """The SQL aggregates ``totals`` for every prefix, with its ``node``, ``depth`` and last ``turn``."""
    columns = ", ".join(TURNS)
    rows = blocks.sparkSession.sql(
        f"SELECT block, start, {columns}, {WIDTH} - bit_count(grouping_id()) AS level, {totals} FROM {{blocks}} GROUP BY block, start, ROLLUP ({columns})",
        blocks=blocks,
    )
    turn = F.element_at(F.array(*TURNS), F.greatest(F.col("level"), F.lit(1)).cast("int"))
    rows = rows.withColumn("turn", F.when(F.col("level") > 0, turn))
    # A prefix that ends before its last column, or a block's start, is a row of another level or block.
    rows = rows.where(F.when(F.col("level") > 0, F.col("turn").isNotNull()).otherwise(F.col("block") == 0))
    depth = F.col("block") * WIDTH + F.col("level")
    return rows.withColumns({"node": node_id(F.col("start"), [F.col(t) for t in TURNS]), "depth": depth.cast("long")}).drop("block", "start", "level", *TURNS)


def joined_digests(ids: DataFrame) -> DataFrame:
    """For each node the SHA-256 of its ``conv_id``s, ascending and joined by commas.

    The ids are hashed as they arrive in order, so a node of any number takes no memory.
    """

    def digest(batches):
        node, state, done = None, None, []
        for batch in batches:
            for a, b, conv in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "conv_id"))):
                if (a, b) != node:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            if len(done) > 10_000:
                yield rows(done)
                done = []
        if node is not None:
            yield rows([*done, (*node, state.hexdigest())])

    def rows(done):
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], kind) for k, kind in enumerate(kinds)], names=["a", "b", "digest"])

    ids = ids.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ids.mapInArrow(digest, "a long, b long, digest string").select(F.struct("a", "b").alias("node"), "digest")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, null first; those with the same number all count, in an order
    that depends on their content alone. Null roles and texts are empty. Conversations without
    turns count only if ``conversations`` names them. Rows without a conversation are left out,
    and without any conversation there is no node.

    Returns ``conv_id`` (the smallest below the node), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (words that
    the subtree would repeat if each conversation were stored by itself) and ``ends_sha256`` (of
    the ids, joined by commas, of the conversations that end at the node). ``conv_id`` and
    ``depth`` are a key.

    Sums over subtrees need no walk through the levels. Each node counts for its smallest
    conversation, whose nodes are the last ones on its path, and a second ROLLUP adds up what
    the conversations below a node carry.
    """
    turns = turns.where("conv_id is not null")
    listed = turns if conversations is None else conversations.where("conv_id is not null")
    blocks = stored(turn_blocks(turns, listed), "turn-blocks")
    nodes = rolled_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs")
    nodes = stored(nodes.withColumn("parent", F.when(F.col("depth") > 0, node_id(F.col("node"), [F.col("turn")]))), "prefixes")

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, "node", "left").join(parents, "parent", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    # What conversations repeat from a node on, along the nodes that count for its smallest one.
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    saved = (F.col("n_convs") - 1) * F.coalesce(F.col("turn")["words"], F.lit(0))
    nodes = stored(nodes.withColumn("saved", F.sum(saved).over(onwards)), "linked-prefixes")

    carried = nodes.groupBy("conv_id").agg(F.max("saved").alias("saved"), F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaves"))
    below = rolled_up(blocks.join(carried, "conv_id", "left"), "sum(saved) AS saved_below, sum(leaves) AS n_leaves").select("node", "saved_below", "n_leaves")
    ends = blocks.where("last").select(node_id(F.col("start"), [F.col(t) for t in TURNS]).alias("node"), "conv_id")
    found = nodes.join(below, "node").join(carried.select("conv_id", F.col("saved").alias("carried")), "conv_id").join(joined_digests(ends), "node", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("saved_below") - F.col("carried") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
