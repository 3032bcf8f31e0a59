"""Language identification by compression.

A text compresses best beside text of its own language. For each language a
zstandard dictionary of raw sample text is prepared; a text is encoded with
every dictionary and belongs to the language that gives the fewest bytes. If
the runner-up is almost as short, the text is rejected as undecided.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.shared import handing_over_few, row_key, stored, without

UNKNOWN = "und"
#: Training reads a passage of so many documents per language, at most; they become a dictionary of limited size.
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 800, 200, 64 << 10
#: Texts are compressed whole, in blocks, so that the dictionary counts as much at a long text's end as at its start.
BLOCK_BYTES, LEVEL = 1024, 6
NARROW_MARGIN = 0.005


def train(labelled: DataFrame) -> dict[str, bytes]:
    """Raw dictionary content for each language of ``labelled`` (doc_id, text, lang).

    The sample holds the documents with the smallest hashed ids of each
    language. Lines that occur under several languages (licences, quotations)
    are left out, as they tell nothing. Null texts and languages are ignored.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Only ids with a small enough hash are ranked: some four samples of a language, however many documents it has.
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    hashed = F.xxhash64("doc_id")
    likely = known.select("doc_id", "lang").join(F.broadcast(counts), "lang").where(
        (hashed / F.lit(2.0 ** 64) + 0.5) * F.col("_n") < 4 * SAMPLE_DOCS)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(hashed, "doc_id"))
    chosen = likely.select("doc_id", "lang", nth.alias("_nth")).where(F.col("_nth") <= SAMPLE_DOCS)
    # A passage from anywhere in the text, so that the end of long ones counts as much as their start.
    passage = 8 * SAMPLE_CHARS
    start = 1 + F.pmod(hashed, F.greatest(F.length("text") - passage, F.lit(0)) + 1)
    texts = (known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
             .select("lang", F.lower(F.substr("text", start.cast("int"), F.lit(passage))).alias("text")).collect())
    languages, samples = defaultdict(set), defaultdict(list)
    for row in texts:
        for line in row.text.split("\n"):
            languages[line].add(row.lang)
    for lang, text in sorted((r.lang, r.text) for r in texts):
        own = "\n".join(line for line in text.split("\n") if len(languages[line]) == 1)
        samples[lang].append(own[:SAMPLE_CHARS])
    shares = {lang: max(1, DICTIONARY_BYTES // len(found)) for lang, found in samples.items()}
    return {lang: b"\n".join(s.encode()[:max(shares[lang], SAMPLE_CHARS)] for s in found)[:DICTIONARY_BYTES]
            for lang, found in samples.items()}


def identify(docs: DataFrame, dictionaries: Mapping[str, bytes], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``undecided`` to ``docs``.

    score is the part by which the best encoding is shorter than the next, from
    0 to 1 (1 if only one language is known); undecided is true below
    ``NARROW_MARGIN``. A null text, or one without any letter, is ``und`` with
    score 0 and undecided, as is every text if no language is known. Of equally
    short encodings the first language by name is named.
    """
    found = docs.withColumn("_language", _classifier(dictionaries)(F.col(text)))
    return found.withColumns({
        "lang_pred": F.col("_language.lang"), "score": F.col("_language.score"),
        "undecided": F.col("_language.score") < NARROW_MARGIN}).drop("_language")


def drop_undecided(docs: DataFrame, dictionaries: Mapping[str, bytes]) -> DataFrame:
    """``docs`` without the texts that ``identify`` leaves undecided, null texts among them; columns are unchanged."""
    with handing_over_few(docs.sparkSession):
        marked = identify(docs.select("doc_id", "text", row_key(F.col("text")).alias("text_hash")), dictionaries)
        dropped = stored(marked.where("undecided").select("doc_id", "text_hash").distinct(), "language")
    return without(docs, dropped)


def _classifier(dictionaries: Mapping[str, bytes]):
    contents = dict(sorted(dictionaries.items()))

    @F.pandas_udf("lang string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import zstandard
        compressors = {}
        for lang, content in contents.items():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            compressors[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False)

        def one(text: str | None) -> tuple[str, float]:
            if not compressors or not text or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            raw = text.lower().encode()
            blocks = [raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]
            sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors.items())
            return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score"])

    return classify


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
