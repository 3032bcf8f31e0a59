"""Quality rules for web texts: repetition inside a document, and lines a host repeats across documents.

Menus, notices and other boilerplate are lines that many documents of a host
share. They are found by counting, for each normalised line and host, the
distinct texts with that line. Lines above the limit are taken off; a document
that has lost most of its text by this is rejected.

Documents are read twice: once for the lines of each host, and once to judge
them beside the few lines that are boilerplate there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.shared import row_key, small_side, stored, words

LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: A line is boilerplate in more than this part of a host's texts, and in more than the few that may share it by chance.
MOST_PART, CHANCE_TEXTS = 0.05, 3
#: The part of its characters that a document may lose.
MOST_LOST = 0.5


def _filled(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line)))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Replace ``_words`` by ``n_repeat_words``: how many stand in a 3-word window that occurs again.

    Each step is a column of its own, so that no array is built twice.
    """
    windows = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get("_words", i + 1), F.get("_words", i + 2)))
    df = df.withColumn("_windows", windows).drop("_words")
    # Sorted by hash, equal windows are neighbours.
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    again = F.filter("_sorted", lambda w, k: F.coalesce(F.get("_sorted", k - 1)["h"] == w["h"], F.lit(False))
                     | F.coalesce(F.get("_sorted", k + 1)["h"] == w["h"], F.lit(False)))
    df = df.withColumn("_again", F.sort_array(F.transform(again, lambda w: w["i"]))).drop("_sorted")
    # A window adds the words up to the next repeated window, three at most.
    covered = F.transform("_again", lambda at, k: F.least(F.coalesce(F.get("_again", k + 1) - at, F.lit(3)), F.lit(3)))
    return df.withColumn("n_repeat_words", F.coalesce(F.aggregate(
        covered, F.lit(0).cast("long"), lambda n, x: n + x), F.lit(0))).drop("_again")


def measure(docs: DataFrame, *carried: str) -> DataFrame:
    """Counts for each row of ``docs`` (doc_id, text); null texts have no words.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and those named in ``carried``.
    """
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", *carried, text.alias("_text"), words(F.col("text")).alias("_words"),
                     F.filter(F.split(text, "\n"), _filled).alias("_lines"))
    df = df.select(
        "doc_id", *carried, "_words", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    return _repeated_words(df)


def boilerplate(docs: DataFrame) -> DataFrame:
    """Per source of ``docs`` (source, text) the hashes of the lines that too many of its distinct texts have.

    A null source is a host. There are no more such lines than one text has,
    divided by ``MOST_PART``.
    """
    texts = docs.select("source", row_key(F.col("text")).alias("text_hash"), F.array_distinct(F.transform(
        F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), _filled), _line_hash)).alias("hashes"))
    texts = stored(texts, "line_quality")
    hosts = texts.select("source", "text_hash").distinct().groupBy("source").agg(F.count(F.lit(1)).alias("texts"))
    limits = hosts.select(F.col("source").alias("_host"), F.greatest(
        F.lit(float(CHANCE_TEXTS)), F.col("texts") * MOST_PART).alias("_limit"))
    lines = texts.select("source", "text_hash", F.explode("hashes").alias("hash")).distinct().groupBy("source", "hash").count()
    common = (lines.where(F.col("count") > CHANCE_TEXTS).join(limits, F.col("source").eqNullSafe(F.col("_host")))
              .where(F.col("count") > F.col("_limit")))
    return stored(common.groupBy("source").agg(F.collect_list("hash").alias("hashes")), "line_quality")


def judge(docs: DataFrame, *carried: str) -> DataFrame:
    """The counts of ``measure`` with base_failed, clean_text, lost_chars and kept for each row of ``docs``.

    clean_text is the text without the boilerplate lines of its source, and
    lost_chars counts what they had. A document fails with fewer than
    ``LEAST_WORDS`` words, with more than half of its words in repeated windows,
    or if more than ``MOST_LOST`` of its lines' characters are boilerplate. A
    null text stays null.
    """
    known = small_side(boilerplate(docs)).select(F.col("source").alias("_host"), F.col("hashes").alias("_hashes"))
    rows = docs.join(known, F.col("source").eqNullSafe(F.col("_host")), "left")
    every = F.split("text", "\n")
    left = F.filter(every, lambda line: ~F.array_contains(F.col("_hashes"), _line_hash(line)))
    rows = rows.select("doc_id", "text", *carried, F.when(F.col("_hashes").isNotNull(), F.array_join(left, "\n")).alias("_clean"),
                       F.aggregate(F.filter(every, _filled), F.lit(0), lambda n, line: n + F.length(line)).alias("_chars"))
    rows = rows.withColumn("clean_text", F.coalesce("_clean", "text")).withColumn("_left", F.aggregate(
        F.filter(F.split("_clean", "\n"), _filled), F.lit(0), lambda n, line: n + F.length(line)))
    rows = rows.withColumn("lost_chars", F.coalesce(F.col("_chars") - F.col("_left"), F.lit(0)).cast("long"))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (measure(rows, *carried, "clean_text", "lost_chars", "_chars").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= MOST_LOST * F.coalesce("_chars", F.lit(0))))
            .drop("_chars"))


def clean(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, their texts without boilerplate lines; other columns stay unchanged."""
    kept = judge(docs.withColumn("_doc", F.struct("*")), "_doc").where("kept")
    return kept.select(*[(F.col("clean_text") if c == "text" else F.col("_doc")[c]).alias(c) for c in docs.columns])
