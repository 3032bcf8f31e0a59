"""Secrets in texts: known forms by pattern, unknown ones by how random they look.

Passwords behind a keyword, access keys and long hex strings have patterns of
their own. Other long strings are judged by two character Markov models, one of
random strings and one of ordinary identifiers, both learned from labelled
samples: a string is reported if its log-likelihood ratio favours the former.
The samples are made here, from alphabets and words, so what is found in a text
does not depend on the other texts.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.llm.shared import stored

#: Patterns in the order in which kinds are listed, the group that holds the secret, and its least length.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
RANDOM = "random"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=."
#: Mean log-likelihood ratio per character, in nats, above which a string counts as random.
LEAST_RATIO = 0.5
#: Number of samples of each label.
SAMPLES = 20_000
_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: What keys and tokens are written in: hex, base 32, base 36, base 62, both forms of base 64, and letters.
KEY_ALPHABETS = (
    _DIGITS + "abcdef", _DIGITS + "ABCDEF", _LOWER.upper() + "234567", _DIGITS + _LOWER, _DIGITS + _LOWER.upper(),
    _DIGITS + _LOWER + _LOWER.upper(), _DIGITS + _LOWER + _LOWER.upper() + "+/", _DIGITS + _LOWER + _LOWER.upper() + "-_",
    _LOWER + _LOWER.upper())
#: Parts of identifiers, paths and compounds, in the languages they are mostly written in.
WORDS = """
    access account action active address after agent all amount and answer app archive array art async auth author auto
    back backup base batch before begin between block board body book bool branch browser bucket buffer build button by
    cache call cancel card case category center change channel char check child city class clean click client clock cloud
    code collection color column command comment common company complete component config connection constant container
    content context control convert cookie copy core count country create current customer daily data database date day
    debug default delete delivery department description design detail device dialog digest directory disk display
    distance document domain double down download driver duration dynamic edit element email empty enable encoding end
    engine english entry environment error event every example exception exchange execute expected export express
    extension external factory failed feature field file filter final find first flag folder font for form format forward
    frame free from function game general generate get global graph green group guide handler hash head header health
    height help hidden history home host hour house html icon identifier image import in index info initial inner input
    insert install instance integer interface internal invalid invoice is item job join journal json key keyboard label
    language large last layout left length level library license light limit line link list load local location lock log
    login long machine mail main manager map market master match max media member memory menu merge message method
    middle min minute missing mobile mode model module money month mouse move multi music name network new news next
    node normal not note notification number object of office offset old on online open operation option order other
    output over owner package page panel parent parse part password path pattern payment people percent permission person
    phone photo picture place platform player plugin point policy position post power prefix preview previous price
    primary print private process product profile program project property provider public publish purchase quality query
    question queue quick random range rate read record red reference region register release remote remove render repeat
    report request required reset resource response result return review right role root route row rule run sample save
    scale schedule schema school science score screen script search second secret section security select send sequence
    server service session set setting shadow shape share shift short show side sign simple single size small social
    software sort source space special speed stack stage standard start state static station status step stop storage
    store stream street string structure student style submit success summary support switch symbol sync system tab table
    tag target task team template temp test text that the theme thread throw time title to token tool top total trace
    track transaction transfer transform translation tree trigger true type under unique unit unknown up update upload
    url user utility valid value variable vector version video view visible wait warning water way web week weight white
    widget width window with word work worker world write year yellow zone
    ability ation ing international ization ment ness responsibility tion
    arbeit auf bericht beschreibung bund bundes der die ein einheit entwicklung ergebnis flug freundschaft gesellschaft
    gesetz geschwindigkeit heit keit kranken lichkeit mannschaft nicht recht schaft schiff schicht schule staat sicher
    stadt strasse und ung ver verkehr versicherung vertrag verwaltung wirtschaft wissenschaft zeichnung zeit zwischen
    aujourd avec beaucoup bonjour chez compte dans donnees eau entreprise est eux fichier gouvernement heureux jour
    les lieu mairie mente monde notre nouveaux pour quelque recherche reseau travail utilisateur vous
    ayuntamiento cion ciudad con desarrollo empresa entre gobierno informacion mente mundo nuestro para por que rapida
    servicio trabajo usuario""".split()
_PARTS = "array<struct<gap:int,length:int,value:string>>"


def _matches(text: Column, pattern: str, group: int) -> Column:
    """For each match: the characters since the last one, its own length and the text of ``group``."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("g"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("v"))
    found = F.transform(F.filter(found, lambda x: x["m"].isNotNull()), lambda x: F.struct(
        F.length(x["g"]).alias("gap"), F.length(x["m"]).alias("length"), x["v"].alias("value")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_PARTS))


def find_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A stored table of rows (row, doc_id) and one of all matches and candidates in whole texts.

    The latter has row, kind, start, end (code points, end exclusive) and
    value. Texts are read once. Null texts have no matches.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = {**{kind: p[:2] for kind, p in KINDS.items()}, RANDOM: (CANDIDATE, 0)}
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array(*[
        F.struct(F.lit(i).alias("kind"), _matches(text, *p).alias("parts"))
        for i, p in enumerate(patterns.values())]).alias("found")), "secrets")
    parts = rows.select("row", F.explode("found").alias("_f")).select(
        "row", F.col("_f.kind").alias("kind"), F.posexplode("_f.parts").alias("nth", "_p"))
    upto = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("_p.gap") + F.col("_p.length")).over(upto)
    spans = parts.select("row", "kind", (end - F.col("_p.length")).alias("start"), end.alias("end"),
                         F.col("_p.value").alias("value"))
    least = F.get(F.array(*[F.lit(p[2]) for p in KINDS.values()], F.lit(0)), F.col("kind"))
    return rows.select("row", "doc_id"), stored(spans.where(F.length("value") >= least), "secrets")


def _pairs(value: Column) -> Column:
    """A number for each character of ``value`` together with the one before it."""
    codes = F.transform(F.array_remove(F.split(value, ""), ""), lambda c: F.position(c, F.lit(ALPHABET)))
    before = F.concat(F.array(F.lit(0)), codes)
    return F.filter(F.zip_with(before, codes, lambda a, b: a * (len(ALPHABET) + 1) + b), lambda x: x.isNotNull())


def labelled_samples(spark: SparkSession) -> DataFrame:
    """``SAMPLES`` random strings and as many identifiers: value and random (the label), the same in each run.

    The strings use each of ``KEY_ALPHABETS``. Identifiers are four of ``WORDS``
    in lower, upper, camel or title case, joined by nothing or a separator;
    a number follows some of the words.
    """
    def pick(most: Column | int, *of: Column | str) -> Column:
        return F.pmod(F.xxhash64("id", *map(lambda x: F.lit(x) if isinstance(x, str) else x, of)), F.lit(most)).cast("int")

    ids = spark.range(SAMPLES)
    keys = ids.withColumn("_from", F.get(F.array(*map(F.lit, KEY_ALPHABETS)), pick(len(KEY_ALPHABETS), "alphabet")))
    keys = keys.select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(32)), lambda k: F.substring(
        F.col("_from"), pick(F.length("_from"), k) + 1, F.lit(1))), "").alias("value"), F.lit(True).alias("random"))
    style = pick(4, "style")

    def part(k: Column) -> Column:
        word = F.get(F.split(F.lit(" ".join(WORDS)), " "), pick(len(WORDS), "word", k))
        word = (F.when(style == 0, F.upper(word)).when((style == 1) | ((style == 2) & (k > 1)), F.initcap(word))
                .otherwise(word))
        number = pick(F.element_at(F.array(*[F.lit(10 ** n) for n in range(1, 5)]), pick(4, "digits", k) + 1), "number", k)
        return F.concat(word, F.when(pick(6, "numbered", k) == 0, number.cast("string")).otherwise(""))
    between = F.get(F.array(*map(F.lit, ("", "", "_", "_", "-", "/"))), pick(6, "between"))
    names = ids.select(F.transform(F.sequence(F.lit(1), F.lit(4)), part).alias("_parts"), between.alias("_between")).select(
        F.expr("array_join(_parts, _between)").alias("value"), F.lit(False).alias("random"))
    return keys.unionByName(names)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of random over ordinary for every character pair.

    ``samples`` has value and random (the label). Both models are counts of
    which character follows which, with one added to each. What reaches the
    driver is a table of character pairs, whatever the number of samples.
    """
    size = len(ALPHABET) + 1
    seen = samples.where(F.col("value").isNotNull() & F.col("random").isNotNull()).select(
        "random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("random", "pair").count().collect()
    models = {label: Counter({r.pair: r["count"] for r in seen if r.random == label}) for label in (True, False)}
    if not all(models.values()):
        return [0.0] * size * size
    totals = {label: Counter() for label in models}
    for label, counts in models.items():
        for pair, n in counts.items():
            totals[label][pair // size] += n
    return [math.log((models[True][p] + 1) / (totals[True][p // size] + size))
            - math.log((models[False][p] + 1) / (totals[False][p // size] + size)) for p in range(size * size)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio of ``value``'s characters; above 0 it resembles random strings."""
    table = F.array(*map(F.lit, ratios))
    total = F.aggregate(_pairs(value), F.lit(0.0), lambda s, pair: s + F.get(table, pair))
    return total / F.greatest(F.length(value), F.lit(1))


def precision_and_recall(samples: DataFrame, ratios: list[float]) -> tuple[float | None, float | None]:
    """How many values taken for random are, and how many random ones are found, on ``samples`` not trained on.

    A share of nothing is None.
    """
    taken, random = randomness(F.col("value"), ratios) > LEAST_RATIO, F.col("random")
    row = samples.where(F.col("value").isNotNull() & random.isNotNull()).agg(
        F.count_if(taken & random).alias("hits"), F.count_if(taken).alias("taken"), F.count_if(random).alias("random")).first()
    return (row.hits / row.taken if row.taken else None), (row.hits / row.random if row.random else None)


def scan(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Secrets of each row of ``docs`` (doc_id, text): doc_id and spans, an array of (start, kind, end).

    ``samples`` (value, random) replace ``labelled_samples`` as what random
    strings and identifiers look like. Spans are in order of start, then kind (an index: the patterns' kinds, then
    random). Random strings that overlap a pattern's span are not reported again.
    """
    rows, spans = find_spans(docs)
    guess = len(KINDS)
    candidate = F.col("kind") == guess
    ratios = train(labelled_samples(docs.sparkSession) if samples is None else samples)
    order = Window.partitionBy("row").orderBy("start", "kind")
    back = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"))  # a frame that grows costs one step a row
    known_end = F.max(F.when(~candidate, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(~candidate, F.col("start"))).over(back.rowsBetween(Window.unboundedPreceding, -1))
    free = (F.coalesce(known_end, F.lit(0)) <= F.col("start")) & (F.coalesce(next_start, F.col("end")) >= F.col("end"))
    # Numbers alone, such as those of accounts, are not keys.
    random = candidate & free & F.col("value").rlike("[A-Za-z]") & (randomness(F.col("value"), ratios) > LEAST_RATIO)
    found = (spans.select("row", "kind", "start", "end", (~candidate | random).alias("_is")).where("_is")
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    return rows.join(found, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("spans"))


def listing(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, [*KINDS, RANDOM]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
