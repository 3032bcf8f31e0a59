"""Importance resampling: draw the documents that look most like a target set of texts.

Documents and targets are described by hashed runs of words. A bucket that is
more common in the targets than in the corpus has a gain; a document's weight
is the sum of the gains of its features. Gumbel noise on the weights turns
taking the highest scores into drawing without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.shared import handing_over_few, numbered, stored

#: What separates words, once A-Z are lower case: all ASCII characters but digits and a-z.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST_RUN, BUCKETS = 1, 10_000
LEAST_WORDS, DRAWN_PERCENT, SEED = 20, 10, 2024


def features(texts: pa.Array, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words of each text, the text that each feature is from, each feature's bucket); features are sorted by text.

    A feature is a run of 1 to ``longest`` words, joined by spaces. Only
    distinct runs are hashed: words are numbered, and a run is the number of the
    run before its last word together with that of the last word.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), NO_WORD)
    found = pc.list_flatten(split)
    filled = pc.greater(pc.binary_length(found), 0)
    words = found.filter(filled).dictionary_encode()
    text_of = pc.list_parent_indices(split).filter(filled).to_numpy().astype(np.int64)
    names = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    last = runs = words.indices.to_numpy().astype(np.int64)
    sums = np.fromiter(map(crc32, names), np.int64, len(names))
    owners, hashed = [text_of], [(sums % buckets)[runs]]
    for n in range(2, longest + 1):
        same = text_of[n - 1:] == text_of[:len(text_of) - n + 1]  # the run does not reach into the next text
        pairs = pa.array(runs[:-1] * len(names) + last[n - 1:]).dictionary_encode()
        before, word = np.divmod(pairs.dictionary.to_numpy(), max(len(names), 1))
        sums = np.array([crc32(b" " + names[w], int(sums[b])) for b, w in zip(before, word, strict=True)], np.int64)
        runs = pairs.indices.to_numpy().astype(np.int64)
        owners.append(text_of[:len(same)][same])
        hashed.append((sums % buckets)[runs[same]])
    order = np.argsort(np.concatenate(owners), kind="stable") if longest > 1 else slice(None)
    return np.bincount(text_of, minlength=len(texts)), np.concatenate(owners)[order], np.concatenate(hashed)[order]


def feature_table(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words and ``buckets`` (little-endian unsigned 32-bit) for each row of ``docs`` (doc_id, text), stored.

    A null text has no words. Texts are read once; what follows reads this table.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, owner, bucket = features(batch[1], longest, buckets)
            ends = 4 * np.searchsorted(owner, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([
                batch[0], pa.array(n_words, pa.int64()), pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(bucket.astype("<u4"))])],
                ["doc_id", "n_words", "buckets"])

    with handing_over_few(docs.sparkSession):
        return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            describe, "doc_id long, n_words long, buckets binary"), "resampling")


def _content(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of serialised arrays, and where each row's begin and end."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", "<u4", count=ends[-1] // 4), ends // 4


def bucket_counts(table: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features each bucket holds. Tasks count their own rows; at most ``buckets`` sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            if batch.num_rows:
                numbers, ends = _content(batch[0])
                total += np.bincount(numbers[ends[0]:ends[-1]], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in table.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target; one is added to every count."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(table: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of its features' gains, for each row of a feature table."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers, ends = _content(batch[2])
                sums = np.append(0, np.cumsum(gain.take(numbers[ends[0]:])))[ends - ends[0]]
                yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(np.diff(ends)), pa.array(np.diff(sums))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return table.select("doc_id", "n_words", "buckets").mapInArrow(
        add_up, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on seed and id only; a null id counts as empty text."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, targets: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank for each row of ``docs`` (doc_id, text).

    ``targets`` has a column ``text``. Of the documents with ``least_words``
    words, ``percent`` in a hundred are drawn, those with the highest scores;
    ties go to the smaller id, a null id last. rank counts the drawn ones from 1
    and is null for all others. Without any target text all buckets are equally
    rare there, and an empty table gives none.
    """
    table = feature_table(docs, longest, buckets)
    wanted = feature_table(targets.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    weighed = weigh(table, gains(bucket_counts(table, buckets), bucket_counts(wanted, buckets)))
    able = F.col("n_words") >= least_words
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).withColumn(
        "_able", F.when(able, F.col("score")))
    draws = percent * table.where(able).count() // 100
    ranked = numbered(scored, [F.col("_able").desc_nulls_last(), F.col("doc_id").asc_nulls_last()], "rank", "resampling")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= draws, F.col("rank")).alias("rank"))
