"""Packing of tokenised documents into training sequences of fixed length.

Best-two-fit: a sequence is filled greedily, the largest piece that fits first;
then its smallest piece is exchanged for two unpacked ones if they fill the
gap more tightly. The choice depends on lengths alone, and there are no more
lengths than a sequence has tokens. So the packing is worked out on the table
of how many pieces each length has, and each piece then looks up its place by
its length and its rank among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.shared import handing_over_few, small_side, stored
from pedalflow.llm.tokens import encoder, text_groups

SEQUENCE_TOKENS = 1024


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian unsigned 32-bit) of each document of ``docs``.

    A document is its whole text's ids and ``end_id``; a null text has the
    latter only. Longer ones than ``size`` are cut: all pieces but the first
    are full. ``doc_tokens`` counts the document's ids, and ``nth`` numbers the
    pieces of one length within a task, ``part``.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "doc_tokens", "ids", "part", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, met = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for doc_ids, texts in text_groups(batch):
                rows = []
                for doc_id, ids in zip(doc_ids, encoder(tokenizer).encode(texts), strict=True):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((doc_id, k, a, b - a, n, ids[4 * a:4 * b], part, met[b - a]))
                        met[b - a] += 1
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(),
                                                pa.int32(), pa.int64()), strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, doc_tokens long, ids binary, part int, nth long")


def best_two_fit(counts: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (the lengths in a sequence) and how many sequences follow each.

    ``counts`` has the number of pieces of each length. A pattern is repeated
    while every length that it was chosen from still has pieces, which gives
    the same packing as filling one sequence at a time.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    packed = []
    while left:
        taken: Counter[int] = Counter()
        lengths = sorted(left)
        gap = size
        while lengths and (i := bisect_right(lengths, gap)):
            best = lengths[i - 1]
            taken[best] += 1
            gap -= best
            if taken[best] == left[best]:
                lengths.pop(i - 1)
        if gap and len(taken) + max(taken.values()) > 2:
            smallest = min(taken)
            if pair := _two_that_fit(lengths, left, taken, smallest, smallest + gap):
                taken[smallest] -= 1
                taken.update(pair)
        taken = +taken
        times = min(left[length] // n for length, n in taken.items())
        packed.append((tuple(sorted(taken.elements(), reverse=True)), times))
        left -= Counter({length: n * times for length, n in taken.items()})
    return packed


def _two_that_fit(lengths: list[int], left: Mapping[int, int], taken: Mapping[int, int], above: int,
                  room: int) -> tuple[int, int] | None:
    """The unpacked two with the largest sum over ``above`` and up to ``room``."""
    best, pair = above, None
    low, high = 0, bisect_right(lengths, room) - 1
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > room or (low == high and left[a] - taken[a] < 2):
            high -= 1
            continue
        if a + b > best:
            best, pair = a + b, (a, b)
        low += 1
    return pair


def ranked_by_length(pieces: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """``pieces`` with ``_rank``, counted from 0 among those of equal length, and how many there are of each length.

    ``pieces`` is a stored table with length, part and nth, which the result
    lacks. A small table of how many pieces of each length the parts have gives
    every piece its rank, so nothing else is shuffled. One count for each
    length is sent to the driver, whatever the number of pieces.
    """
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(pieces.groupBy("length", "part").count()
                   .withColumn("_base", F.coalesce(F.sum("count").over(before), F.lit(0))), "packing")
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    ranked = pieces.join(small_side(parts.drop("count")), ["length", "part"]).withColumn("_rank", F.col("_base") + F.col("nth"))
    return ranked.drop("part", "nth", "_base"), counts


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, a stored table with length, part and nth.

    Other columns are carried along, except part and nth.
    """
    ranked, counts = ranked_by_length(pieces)
    slots, first = defaultdict(int), 0
    places = []
    for pattern, times in best_two_fit(counts, size):
        offset = 0
        for length in pattern:
            places.append((length, slots[length], slots[length] + times, first - slots[length], offset))
            slots[length] += times
            offset += length
        first += times
    plan = pieces.sparkSession.createDataFrame(places, "length long, _from long, _to long, _shift long, offset long")
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (F.col("_rank") >= F.col("_from"))
                        & (F.col("_rank") < F.col("_to")))
            .select(*[ranked[c] for c in pieces.columns if c not in ("part", "nth")],
                    (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents and keep their ids: one row per piece."""
    with handing_over_few(docs.sparkSession):
        pieces = stored(token_pieces(docs, tokenizer, end_id, size), "packing")
    return pack(pieces, size)
