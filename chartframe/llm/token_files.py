"""Token-id files of fixed bit width, readable at random positions.

A file holds the documents of one range of ids. Layout, all numbers little-endian:

    8 bytes   magic "TOKBITS1"
    4 x u64   bit width, documents, tokens, ids per block
    i64 each  document ids
    u64 each  first token of each document, and the end of the last
    u64 each  byte offset of each block of ids
    blocks    ids packed in the least bits that hold the vocabulary, lowest bit first

Each block starts on a byte, so any block is unpacked alone. A Parquet table beside the files
lists them in order with the number of tokens before each.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartframe.llm.tokens import encoder, tokenizer_definition
from chartframe.llm.words import chunks
from chartframe.session import fresh_path
from chartframe.sources.tables import read_table

MAGIC = b"TOKBITS1"
#: Ids per block, a multiple of eight.
BLOCK = 1 << 16


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Ids in ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count).astype("<u4")
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    return (bits.astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or of a URI such as file:, hdfs: or s3:."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        store, name = open_store(path)
        self.file = store.open_input_file(name)
        head = self.file.read_at(40, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"not a token file: {path}")
        self.width, self.documents, self.tokens, self.block = np.frombuffer(head, "<u8", 4, 8).tolist()
        blocks = -(-self.tokens // self.block)
        index = self.file.read_at(8 * (2 * self.documents + 1 + blocks), 40)
        self.doc_ids = np.frombuffer(index, "<i8", self.documents)
        self.bounds = np.frombuffer(index, "<u8", self.documents + 1, 8 * self.documents).astype(np.int64)
        self.offsets = np.frombuffer(index, "<u8", blocks, 8 * (2 * self.documents + 1)).astype(np.int64)

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids from position ``start`` up to ``end``."""
        if end <= start:
            return np.zeros(0, "<u4")
        first, last = start // self.block, (end - 1) // self.block
        found = []
        for k in range(first, last + 1):
            count = min(self.block, self.tokens - k * self.block)
            found.append(unpack_bits(self.file.read_at(-(-count * self.width // 8), int(self.offsets[k])), self.width, count))
        return np.concatenate(found)[start - first * self.block : end - first * self.block]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encodes all texts and writes them below ``path`` in ascending order of ``doc_id``.

    ``path`` is a new folder that driver and executors share. A null text is empty; every
    document ends in ``end_id``. Rows without an id come first and get the id -2^63; repeated
    ids stay next to each other. A task that runs again writes a new file, and the index lists
    only the files of tasks that succeeded.
    """
    from tokenizers import Tokenizer

    width = max(max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_id).bit_length(), 1)
    store, folder = open_store(path)
    store.create_dir(f"{folder}/files", recursive=True)

    def write(batches):
        shard = TaskContext.get().partitionId()
        doc_ids, counts, blocks, rest = [], [], [], np.zeros(0, np.uint32)
        for batch in batches:
            for part, data, bounds in chunks(batch):
                ids, n = encoder(definition).encode(data, bounds, end_id)
                doc_ids.append(part.column("doc_id").to_numpy())
                counts.append(n)
                ids = np.concatenate([rest, ids])
                full = len(ids) // BLOCK * BLOCK
                blocks += [pack_bits(ids[k : k + BLOCK], width) for k in range(0, full, BLOCK)]
                rest = ids[full:]
        if not counts:
            return
        if len(rest):
            blocks.append(pack_bits(rest, width))
        doc_ids = np.concatenate(doc_ids).astype("<i8")
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype("<u8")
        sizes = np.array([0, *map(len, blocks)], np.int64)
        offsets = (40 + 8 * (len(doc_ids) + len(bounds) + len(blocks)) + np.cumsum(sizes)[:-1]).astype("<u8")
        name = f"files/{shard:06d}-{uuid.uuid4().hex}.bits"
        there, at = open_store(f"{path}/{name}")
        with there.open_output_stream(at) as out:
            out.write(MAGIC + np.array([width, len(doc_ids), int(bounds[-1]), BLOCK], "<u8").tobytes())
            for column in (doc_ids, bounds, offsets):
                out.write(column.tobytes())
            for block in blocks:
                out.write(block)
        yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([name]), pa.array([len(doc_ids)]), pa.array([int(bounds[-1])])], names=["shard", "file", "documents", "tokens"])

    ordered = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "shard long, file string, documents long, tokens long").write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before; ``ids`` are unsigned 32-bit integers.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    index = spark.read.parquet(f"{path}/index").withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))

    def read(batches):
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                source = TokenFile(f"{path}/{name}")
                first = 0
                while first < source.documents:
                    last = int(np.searchsorted(source.bounds, source.bounds[first] + 4 * BLOCK, side="right")) - 1
                    last = min(max(last, first + 1), source.documents)
                    bounds = source.bounds[first : last + 1]
                    ids = source.read(int(bounds[0]), int(bounds[-1]))
                    ends = (4 * (bounds - bounds[0])).astype(np.int32)
                    column = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(source.doc_ids[first:last]), pa.array(bounds[:-1] + before), pa.array(np.diff(bounds)), column],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                    first = last

    files = index.select("file", "before")
    return files.repartition(max(1, index.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reads them back, with checksums of their ids."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_definition("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
