"""Shards that each hold the corpus's mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by
a seeded hash and ranked, a row's place is its rank divided by its source's
size, and all rows are sorted by place. A seeded offset for each source, less
than one rank, keeps sources with few rows from all having the same places.
Cutting that order into equal runs gives every shard about the same share of
every source, and of all small sources together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.shared import bucket_count, running_sum, stored, unit_hash


def interleave_shards(docs: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to ``docs``.

    ``docs`` needs doc_id, source and text_crc32; other columns are carried
    along. Shard sizes differ by at most one row. Rows without a source form a
    source of their own. The result depends on the rows' values only; rows
    equal in all three columns are interchangeable.
    """
    rows = stored(docs.select(
        F.struct("*").alias("_row"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        unit_hash(F.lit(seed), F.col("doc_id"), F.col("text_crc32")).alias("_shuffle")), "sharding")
    total = rows.count()
    buckets = bucket_count(total)
    ties = ["_row.doc_id", "_row.text_crc32"]
    ranked = running_sum(rows, ["_source"], "_shuffle", ties, F.lit(1), "_rank", buckets)
    offset = unit_hash(F.lit(seed), F.col("_source"))
    placed = ranked.withColumn("_place", (F.col("_rank") + offset) / F.col("_rank_all"))
    # An own table for the places: the second ranking reads it twice.
    placed = stored(placed.select("_row", "_source", "_place", "_shuffle"), "sharding")
    ordered = running_sum(placed, [], "_place", ["_source", "_shuffle", *ties], F.lit(1), "_position", buckets)
    shard = F.expr(f"(_position * {shards}) div {max(total, 1)}")
    return ordered.withColumn("_shard", shard).select(
        "_row.*", F.col("_shard").cast("int").alias("shard"),
        F.expr(f"_position - (_shard * {total} + {shards - 1}) div {shards}").cast("long").alias("slot"))
