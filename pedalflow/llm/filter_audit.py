"""What each of several filters does to a corpus, whatever the order they run in.

Filters overlap: what one removes, another would have removed as well. What a
set of filters removes together is a coalition's worth in a cooperative game.
There are few coalitions, so the documents are counted once by the set of
filters that they fail, and the rest follows from those counts: a step of a
pipeline removes the difference between two coalitions, and a filter's fair
share (its Shapley value) is the difference between two potentials, which are
worked out from small coalitions to large ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.shared import handing_over_few, stored

#: Short texts, few distinct words, many capitals, symbols, and copies of a text with a smaller id.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
_CAPITALS, _SYMBOLS, _LATER_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|", bytes(range(0x80, 0xC0))
_COPY = 1 << 4


def failures(text: bytes) -> int:
    """Which of the first four filters a text (UTF-8) fails: a bit for each, the first filter's is 1."""
    words = text.split()
    short = len(words) < LEAST_WORDS
    repetitive = 100 * len(set(words)) < LEAST_DISTINCT * len(words)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    loud = 100 * capitals > MOST_CAPITALS * len(text.translate(None, _LATER_BYTES))
    marked = len(text.translate(None, _SYMBOLS)) < len(text)
    return short | repetitive << 1 | loud << 2 | marked << 3


def _failed(text: Column) -> Column:
    @F.pandas_udf("int")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([failures(t) for t in texts], dtype="int32")
    return of(text.cast("binary"))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed, n, good and toxic: documents by language and by the set of filters they fail.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic. A
    null text counts as empty, a null language as the empty text. A copy fails if
    any row with the same text has a smaller id; a null id is larger than all
    others. A document without a label is neither good nor toxic; if it has
    several, one that says so is enough.
    """
    text = F.coalesce("text", F.lit(""))
    with handing_over_few(docs.sparkSession):
        marks = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                                   F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), _failed(text).alias("failed")),
                       "filter_audit")
    rows = marks.groupBy("doc_id", "digest", "part", "failed").agg(F.count(F.lit(1)).alias("n"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = rows.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Equal texts are combined before they meet, so that one text with most of the rows is no burden.
    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "n")
    alike = rows.groupBy("digest", "part", "failed", "good", "toxic").agg(F.sum("n").alias("n"), F.min(first).alias("first"))
    smallest = F.min("first").over(Window.partitionBy("digest"))
    alike = alike.withColumn("originals", F.when(
        F.col("first.doc_id").eqNullSafe(smallest["doc_id"]), F.col("first.n")).otherwise(0))
    both = alike.select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("originals").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(_COPY)).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
    )).alias("_r")).select("part", "good", "toxic", "_r.*").where("n > 0")
    return both.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def worths(counts: Sequence[int]) -> list[int]:
    """What each coalition of filters removes; ``counts`` has the documents by the set of filters that they fail."""
    return [sum(n for failed, n in enumerate(counts) if failed & coalition) for coalition in range(len(counts))]


def potentials(worth: Sequence[int], players: int) -> list[int]:
    """The Hart-Mas-Colell potential of each coalition, times ``players`` factorial, which makes all of them whole.

    A coalition's potential is its worth and the potentials of the coalitions
    with one member less, divided by the number of its members.
    """
    found = [0]
    for coalition in range(1, 1 << players):
        fewer = [found[coalition ^ 1 << i] for i in range(players) if coalition >> i & 1]
        found.append((factorial(players) * worth[coalition] + sum(fewer)) // len(fewer))
    return found


def steps(n: Sequence[int], good: Sequence[int], toxic: Sequence[int], filters: str = FILTERS) -> list[tuple]:
    """(filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for every order.

    The arguments have all, good and toxic documents by the set of filters that they fail.
    """
    total, everyone = sum(n), len(n) - 1
    worth, worth_good, worth_toxic = worths(n), worths(good), worths(toxic)
    potential = potentials(worth, len(filters))
    rows = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = worth[after] - worth[before]
            rows.append(("".join(filters[k] for k in order), step, total - worth[after], removed, worth[1 << i] - removed,
                         worth[everyone] - worth[everyone ^ 1 << i], worth_good[after] - worth_good[before],
                         worth_toxic[after] - worth_toxic[before], potential[everyone] - potential[everyone ^ 1 << i]))
            before = after
    return rows


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """``steps`` for each part of ``counts`` (part, failed, n, good, toxic), which has a row per set of failed filters.

    shapley is a filter's share summed over all orders. An empty table gives no rows.
    """
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def one_part(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((3, 1 << len(filters)), np.int64)
        table[:, rows["failed"]] = rows[["n", "good", "toxic"]].to_numpy().T
        found = pd.DataFrame(steps(*table.tolist(), filters), columns=names)
        found.insert(0, "part", key[0])
        return found

    return counts.groupBy("part").applyInPandas(
        one_part, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names[2:]))
