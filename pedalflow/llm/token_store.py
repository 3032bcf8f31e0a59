"""A store of token ids with fast access to single short documents.

Each document's ids are compressed on their own, so one can be read without
its neighbours. Short documents compress badly alone; a zstandard dictionary
trained on serialized id arrays makes up for it and is shared by the store.

A store is a folder of two Parquet tables. ``blocks`` has one row per block of
consecutive documents: part and block (their order), first_id and last_id,
tokens_before (in the part), the dictionary's hash, the index (doc_ids,
n_tokens, and offsets into the payload) and the payload. ``dictionary`` has one
row: hash and content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.llm.shared import handing_over_few
from pedalflow.llm.tokens import encoder, text_groups

#: The dictionary is trained on so many documents, of each so many ids at most. Nothing else is sampled.
SAMPLE_DOCS, SAMPLE_IDS, DICTIONARY_BYTES = 1000, 4096, 64 << 10
BLOCK_BYTES = 1 << 20
_BLOCKS = ("part int, block int, first_id long, last_id long, tokens_before long, dictionary string,"
           " doc_ids array<long>, n_tokens array<int>, offsets array<int>, payload binary")


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary from the documents with the smallest hashed ids; empty if they are too few to learn from."""
    import zstandard
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).distinct()
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").limit(2 * SAMPLE_DOCS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x[:4 * SAMPLE_IDS] for x in encoder(tokenizer).encode(batch[0])]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    samples = sorted(bytes(r.ids) for r in texts.mapInArrow(encode, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(content: bytes):
    import zstandard
    return zstandard.ZstdCompressionDict(content) if content else None


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts, append ``end_id`` to each and write them in ascending doc_id order.

    Null texts count as empty, null ids come first, rows with equal ids follow
    each other in the order of their texts.
    """
    spark = docs.sparkSession
    with handing_over_few(spark):
        content = train_dictionary(docs, tokenizer)
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, content)], "hash string, content binary").write.parquet(f"{path}/dictionary")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        part, block, before = TaskContext.get().partitionId(), 0, 0
        compressor = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(content), write_dict_id=False)
        held: list[tuple[int | None, int, bytes]] = []
        size = 0

        def full() -> pa.RecordBatch:
            nonlocal block, before, size
            ids, counts, frames = (list(x) for x in zip(*held, strict=True))
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            known = [i for i in ids if i is not None]
            row = {"part": part, "block": block, "first_id": min(known, default=None), "last_id": max(known, default=None),
                   "tokens_before": before, "dictionary": name, "doc_ids": ids, "n_tokens": counts,
                   "offsets": offsets, "payload": b"".join(frames)}
            block, before, size = block + 1, before + sum(counts), 0
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        for batch in batches:
            for doc_ids, texts in text_groups(batch):
                for doc_id, ids in zip(doc_ids, encoder(tokenizer).encode(texts), strict=True):
                    frame = compressor.compress(ids + end)
                    held.append((doc_id, len(ids) // 4 + 1, frame))
                    size += len(frame)
                    if size >= BLOCK_BYTES:
                        yield full()
        if held:
            yield full()

    with handing_over_few(spark):
        (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(write, _BLOCKS).write.parquet(f"{path}/blocks"))


_BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("tokens_before", pa.int64()), ("dictionary", pa.string()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32())), ("payload", pa.binary())])


def read_store(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian unsigned 32-bit) of the stored documents.

    start counts the ids of all documents before. With ``doc_id``, only that
    document is decompressed, from the one block whose range of ids holds it.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    (name, content), = spark.read.parquet(f"{path}/dictionary").collect()
    content = bytes(content)
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written part.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x))
                                       .alias("n")).select(
        "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("part_start"))
    if doc_id is not None:
        blocks = blocks.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    rows = blocks.join(F.broadcast(parts), "part").select(
        (F.col("part_start") + F.col("tokens_before")).alias("start"), "dictionary", "doc_ids", "n_tokens",
        "offsets", "payload")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for batch in batches:
            for row in range(batch.num_rows):
                start, used, ids, counts, offsets, payload = (column[row].as_py() for column in batch.columns)
                if used != name:
                    raise ValueError(f"block written with dictionary {used}, found {name}")
                starts = (start + np.cumsum([0, *counts[:-1]])).tolist()
                wanted = [i for i, x in enumerate(ids) if doc_id is None or x == doc_id]
                for k in range(0, len(wanted), 500):
                    some = wanted[k:k + 500]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([ids[i] for i in some], pa.int64()), pa.array([starts[i] for i in some], pa.int64()),
                        pa.array([counts[i] for i in some], pa.int64()),
                        pa.array([decompressor.decompress(payload[offsets[i]:offsets[i + 1]]) for i in some],
                                 pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
