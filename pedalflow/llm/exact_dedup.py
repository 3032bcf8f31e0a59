"""Exact duplicates by progressive refinement: length, then a prefix hash, then a full hash.

Rows whose text length is unique cannot have a copy, nor can rows whose
(length, prefix hash) is unique. Both tests need a few bytes per row, so only
the rows that survive them have their full content hashed and grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.shared import small_side, stored

PREFIX_CHARS = 128


def digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes in lowercase hex; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _alike(docs: DataFrame) -> DataFrame:
    """The ids (``_id``) of rows whose text has the length and the beginning of another row's."""
    text = F.coalesce("text", F.lit(""))
    marks = stored(docs.select("doc_id", F.octet_length(text).alias("n_bytes"),
                               F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix")), "exact_dedup")
    repeated = F.col("count") > 1
    lengths = stored(marks.groupBy("n_bytes").count().where(repeated).select("n_bytes"), "exact_dedup")
    same_length = marks.join(small_side(lengths), "n_bytes", "left_semi")
    prefixes = stored(same_length.groupBy("n_bytes", "prefix").count().where(repeated).select("n_bytes", "prefix"), "exact_dedup")
    return stored(marks.join(small_side(prefixes), ["n_bytes", "prefix"], "left_semi")
                  .select(F.col("doc_id").alias("_id")).distinct(), "exact_dedup")


def duplicate_groups(docs: DataFrame, alike: DataFrame | None = None) -> DataFrame:
    """One row for each text that several rows of ``docs`` (doc_id, text) share.

    Columns: text_sha256, keep_id (the largest doc_id), group_size (rows) and
    keepers (rows that have keep_id; more than one only where a row is
    repeated). A null text counts as empty; null ids lose against any other.
    Counts are combined before each shuffle, so a text held by a third of all
    rows is no burden to one task.
    """
    left = docs.join(small_side(_alike(docs) if alike is None else alike), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    per_id = (left.groupBy(digest(F.col("text")).alias("text_sha256"), "doc_id")
              .agg(F.count(F.lit(1)).alias("n")))
    groups = per_id.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.sum("n").alias("group_size"),
        F.max(F.struct("doc_id", "n"))["n"].alias("keepers"))
    return stored(groups.where(F.col("group_size") > 1), "exact_dedup")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id is kept; of such a row's
    own repeats, one.
    """
    groups = duplicate_groups(docs)
    rows = docs.select("doc_id", digest(F.col("text")).alias("text_sha256")).join(
        small_side(groups), "text_sha256", "left")
    alone = F.col("group_size").isNull()
    last = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    marked = rows.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | last).alias("kept"), "text_sha256", (last & (F.col("keepers") > 1)).alias("_again"))
    if not groups.where(F.col("keepers") > 1).isEmpty():
        again = F.coalesce("_again", F.lit(False))
        nth = F.row_number().over(Window.partitionBy("text_sha256").orderBy("doc_id"))
        marked = marked.where(~again).unionByName(marked.where(again).withColumn("kept", nth == 1))
    return marked.drop("_again")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, the one with the largest doc_id; all its columns are unchanged.

    Null texts count as empty, and null ids lose against any other. Only texts
    that may have a copy are read in full. An empty table stays empty.
    """
    alike = _alike(docs)
    groups = duplicate_groups(docs, alike)
    rows = docs.select(F.struct("*").alias("_doc"), docs["doc_id"].alias("doc_id"), docs["text"].alias("text")).join(
        small_side(alike), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    # The sides of a null-safe join both are null for a null id, so such a text is hashed in any case.
    hashed = F.when(F.col("_id").isNotNull() | F.col("doc_id").isNull(), digest(F.col("text")))
    rows = rows.select("_doc", "doc_id", hashed.alias("text_sha256")).join(small_side(groups), "text_sha256", "left")
    kept = rows.where(F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")))
    if not groups.where(F.col("keepers") > 1).isEmpty():
        again = F.coalesce(F.col("keepers") > 1, F.lit(False))
        kept = kept.where(~again).unionByName(kept.where(again).dropDuplicates(["text_sha256"]))
    return kept.select("_doc.*")
