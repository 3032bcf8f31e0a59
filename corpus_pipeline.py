"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and its result is written as Parquet
before the next one reads it, so a failure costs one stage. All stages but the
last return rows of their input with all columns unchanged. They take null
texts as empty ones, and rows with missing or repeated ids as documents of
their own; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.llm import exact_dedup, language, mixing, packing, simhash
from pedalflow.llm.jobs import BYTE_TOKENIZER, END_ID
from pedalflow.llm.shared import stored
from pedalflow.llm.tokens import tokenizer_file
from pedalflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language can be told."""
    return language.drop_undecided(docs, language.train(docs))


def no_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each set of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until sources meet their targets.

    Packing places texts by length, so they are not sorted by training position first.
    """
    return mixing.taken_documents(mixing.mix_documents(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut all documents into pieces of token ids and give each its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), END_ID)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", no_copies),
    ("SimHash near-dedup", no_near_copies),
    ("mixing sources to target weights", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus_pipeline")
    return docs
