"""The corpus operators applied to a folder of tables: one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.config import run_dir
from pedalflow.llm import (
    chat,
    exact_dedup,
    filter_audit,
    language,
    line_quality,
    mixing,
    packing,
    resampling,
    secrets,
    sharding,
    simhash,
    token_store,
    window_filling,
)
from pedalflow.llm.shared import handing_over_few, stored
from pedalflow.llm.tokens import tokenizer_file
from pedalflow.sources.tables import read_table

WORD_TOKENIZER, BYTE_TOKENIZER, END_ID, SHARDS = "word_bpe_49k.json", "byte_bpe_50k.json", 2, 8
WINDOW_END_ID = 0


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by kind, all spans, and a digest of those that patterns found."""
    found = secrets.scan(documents(spark, folder))
    known = F.filter("spans", lambda s: s["kind"] < len(secrets.KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        "doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
                    for i, kind in enumerate(secrets.KINDS)],
        F.sha2(secrets.listing(known).cast("binary"), 256).alias("base_sha256"),
        secrets.listing(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it belongs to."""
    return simhash.mark_near_duplicates(documents(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and report, from the store, where each lies and its checksum."""
    path = run_dir(spark, "token_store")
    token_store.write_store(documents(spark, folder), path, tokenizer_file(WORD_TOKENIZER), END_ID)
    return token_store.read_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def chat_training_text(events: DataFrame) -> DataFrame:
    """Format the conversations of an event log and report, from the formatted text, what can be read back."""
    done = stored(chat.render(chat.fold_messages(events)), "chat")
    read = done.select("conv_id", "segments", chat.formatted(F.col("segments")).alias("formatted"))
    read = read.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                       chat.parse(F.col("formatted")).alias("turns"),
                       F.array_join(chat.loss_texts(F.col("segments")), "").alias("learned"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def transcript_training_text(turns: DataFrame) -> DataFrame:
    """The same for finished transcripts: conv_id, turn, role and text."""
    return chat_training_text(chat.transcript_events(turns))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's copies: how many there are and which one is kept."""
    return exact_dedup.mark_duplicates(documents(spark, folder))


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in eight shards that hold every source in proportion."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents(spark, folder).select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                                           F.crc32(text).alias("text_crc32"))
    return sharding.interleave_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, beside its source's size and target, in training order."""
    mixed = mixing.by_first_reading(mixing.mix_documents(documents(spark, folder).drop("lang")))
    return mixed.select("doc.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("positions")).alias("taken"), "positions")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by dictionaries from documents that are not held out."""
    docs = documents(spark, folder).withColumn("held_out", language.held_out(F.col("doc_id")))
    known = language.train(docs.where(~F.col("held_out")))
    with handing_over_few(spark):
        return stored(language.identify(docs, known).select("doc_id", "held_out", "lang_pred", "score", "undecided"), "language")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of each document, whether it is fit for training, and what is left without boilerplate lines."""
    return line_quality.judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_chars", F.length("clean_text").cast("long").alias("clean_chars"),
        F.sha2(F.col("clean_text").cast("binary"), 256).alias("clean_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.token_pieces(documents(spark, folder), tokenizer_file(BYTE_TOKENIZER), END_ID)
    with handing_over_few(spark):
        pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "nth"),
                        "packing")
    return packing.pack(pieces)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark's texts, and which documents are drawn for that."""
    return resampling.resample(documents(spark, folder), read_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language at every step of all their orders."""
    return filter_audit.audit(filter_audit.failure_counts(documents(spark, folder), read_table(spark, folder, "labels")))


def filled_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training windows without padding, with a checksum of its ids."""
    pieces = packing.token_pieces(documents(spark, folder), tokenizer_file(BYTE_TOKENIZER), WINDOW_END_ID)
    with handing_over_few(spark):
        pieces = stored(pieces.drop("piece"), "window_filling")
    return window_filling.fill_windows(pieces).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
