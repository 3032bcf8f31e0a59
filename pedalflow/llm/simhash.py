"""Near duplicates by SimHash fingerprints that differ in few bits.

A fingerprint has a bit set where more than half the hashes of a text's word
shingles have it. Fingerprints are cut into blocks, so many that any two close
ones agree on at least two of them (the pigeonhole principle). Distinct
fingerprints that agree on two blocks meet in a join, where their distance is
verified; the links are contracted to components.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.shared import handing_over_few, keep_one, row_key, stored
from pedalflow.operators.graph import connected_components

SHINGLE_WORDS, MOST_BITS, SEED = 3, 2, 42
#: Fingerprints that may share a pair of blocks and still be compared one by one.
DENSE = 48
_HASHES_AT_ONCE = 1 << 15


def text_fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit number; 0 for a text without words."""
    from xxhash import xxh64_intdigest
    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < width else list(
        map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), _HASHES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles[i:i + _HASHES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a column; a null text has none of the words."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, width) for t in texts], dtype="int64")
    return of(F.coalesce(text, F.lit("")).cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_pairs(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``most_bits`` apart.

    ``prints`` holds distinct values in ``fingerprint``; ``most_bits`` is even.
    Where more than ``DENSE`` of them agree on two blocks, comparing all pairs
    would grow with the square of their number. These are linked by a second
    exact rule instead: two fingerprints are within 2k bits of each other if and
    only if changing k bits at most in each can make them equal. The smallest
    that reach the same value stands for all that do.
    """
    if most_bits % 2:
        raise ValueError("most_bits must be even")
    parts = most_bits + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [_signed(a | b) for a, b in combinations(blocks, 2)]
    keys = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("_key")).select("fingerprint", "_key.*")
    shared = keys.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stored(keys.join(shared, ["pair", "bits"]), "simhash")
    few = met.where(F.col("n") <= DENSE)
    a, b = (few.select("pair", "bits", F.col("fingerprint").alias(x)) for x in "ab")
    near = (a.join(b, ["pair", "bits"]).where(F.col("a") < F.col("b"))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits).select("a", "b"))
    changes = [0] + [_signed(sum(1 << i for i in bits)) for k in range(1, most_bits // 2 + 1)
                     for bits in combinations(range(64), k)]
    dense = met.where(F.col("n") > DENSE).select("fingerprint").distinct()
    reached = dense.select("fingerprint", F.explode(F.transform(
        F.array(*map(F.lit, changes)), lambda c: F.col("fingerprint").bitwiseXOR(c))).alias("value"))
    # As many fingerprints reach a value as there are changes, at most.
    meeting = reached.groupBy("value").agg(F.collect_list("fingerprint").alias("_all")).where(F.size("_all") > 1)
    chained = meeting.select(F.array_min("_all").alias("a"), F.explode("_all").alias("b")).where("a < b")
    return near.unionByName(chained).distinct()


def near_duplicates(rows: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """fingerprint, label and component_id for each distinct fingerprint of ``rows`` (doc_id, fingerprint).

    label, the component's smallest fingerprint, tells components apart.
    component_id is the smallest doc_id that can be reached over links of at
    most ``most_bits`` differing bits; null if all those ids are null. Several
    components have the same one if ids are missing or repeated.
    """
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    labels = connected_components(prints.select(F.col("fingerprint").alias("node")), close_pairs(prints, most_bits))
    labels = prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint")
    firsts = labels.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return stored(labels.join(firsts, "label").select("fingerprint", "label", "component_id"), "simhash")


def _fingerprints(docs: DataFrame, width: int, *more: Column) -> DataFrame:
    with handing_over_few(docs.sparkSession):
        return stored(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fingerprint"), *more), "simhash")


def mark_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits) and component_id."""
    rows = _fingerprints(docs, width)
    return rows.join(near_duplicates(rows, most_bits), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row for each group of near duplicates: that with the smallest doc_id.

    All columns stay unchanged. If several rows have that id, one of them stays.
    Null texts and texts without words have equal fingerprints, so one of them
    stays. An empty table stays empty.
    """
    rows = _fingerprints(docs, width, row_key(F.col("text")).alias("text_hash"))
    grouped = rows.join(near_duplicates(rows, most_bits).select("fingerprint", "label"), "fingerprint")
    return keep_one(docs, grouped.select("label", "doc_id", "text_hash"))
