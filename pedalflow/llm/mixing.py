"""A training curriculum: how much of each source the mix takes, and when.

Every source has a weight for each phase of training. The integral of its
weights is its share of the whole mix; its cumulative demand at a time is the
integral up to there. A document stands somewhere in its source's seeded
shuffle, with so many words before it; the time at which the source's demand
reaches that count is the document's training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.shared import small_side, stored, unit_hash, words

#: Weights of the three kinds of source in the three equal phases of training; their means are 5, 2 and 1.
SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))
MIX_SHARE, MOST_PASSES = 1.5, 2
#: Steps into which each source's shuffled order is cut; a task sums up the documents of one at a time.
STEPS = 4096


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES,
                   share: float = MIX_SHARE, most: float = MOST_PASSES) -> DataFrame:
    """Add ``kind`` (index into ``schedules``) and ``target`` to ``sizes`` (source, source_size).

    Sources take their kinds in code point order, null last, again and again.
    The targets add up to ``share`` times all sizes, in proportion to the mean
    weights, but none is above ``most`` times its source: what is over goes to
    the others by weight. The table has one row per source.
    """
    everything = Window.partitionBy()
    means = F.array(*[F.lit(sum(s) / len(s)) for s in schedules])
    ranked = sizes.withColumn("kind", (F.row_number().over(
        everything.orderBy(F.col("source").isNull(), "source")) - 1) % len(schedules))
    ranked = ranked.withColumn("_weight", F.get(means, F.col("kind"))).withColumn(
        "_cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their caps in the order of cap / weight.
    order = everything.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").isNull(), "source")
    caps_before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    mix = F.sum("source_size").over(everything) * F.lit(float(share))
    full = ranked.withColumn("_mix", mix).withColumn(
        "_full", (F.col("_mix") - caps_before) * F.col("_weight") >= F.col("_cap") * weight_left)
    rest = F.col("_mix") - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(everything)
    shared = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everything)
    return full.select(
        "source", "source_size", "kind",
        F.when(F.col("_full"), F.col("_cap")).otherwise(rest * F.col("_weight") / shared).alias("target"))


def training_time(demand: Column, kind: Column, schedules: Sequence[Sequence[float]] = SCHEDULES) -> Column:
    """The time in [0, 1) at which a source has had the part ``demand`` of its target."""
    time = F.lit(None).cast("double")
    for k, weights in enumerate(schedules):
        done, phases, inverse = sum(weights), len(weights), F.lit(0.0)
        for phase in reversed(range(phases)):
            upto, done = done / sum(weights), done - weights[phase]
            low, part = done / sum(weights), weights[phase] / sum(weights)
            if part:
                at = (F.lit(float(phase)) + (demand - low) / part) / phases
                inverse = at if upto > 1 - 1e-12 else F.when(demand < upto, at).otherwise(inverse)
        time = F.when(kind == k, inverse).otherwise(time)
    return time


def mix_documents(docs: DataFrame, seed: int = 5, schedules: Sequence[Sequence[float]] = SCHEDULES,
                  share: float = MIX_SHARE, most: int = MOST_PASSES) -> DataFrame:
    """Plan the mix: per row of ``docs`` its columns in ``doc``, its size and its training positions.

    Further columns: size (words; 0 for a null text), source_size, target (of
    its source) and positions, an array with a time in [0, 1) for each time
    that training reads the document: none, one or at most ``most``. A null
    source is a source; one without any word is not read. A small table holds
    the words before each of a source's ``STEPS`` steps, and a window adds those
    before a document in its step. So no task sorts a whole source, and what a
    source gives differs from its target by about a document.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.size(words(docs["text"])).cast("long").alias("size"),
                       unit_hash(F.lit(seed), docs["doc_id"], docs["text"]).alias("_at"),
                       F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit("")).alias("_source"))
    rows = rows.withColumn("_step", F.floor(F.col("_at") * STEPS))
    steps = stored(rows.groupBy("_source", F.col("doc.source").alias("source"), "_step")
                   .agg(F.sum("size").alias("_words")), "mixing")
    sizes = steps.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, schedules, share, most).withColumn(
        "_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    before = Window.partitionBy("_source").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    plan = stored(steps.drop("source").withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
                  .join(targets, "_source"), "mixing")
    inside = Window.partitionBy("_source", "_step").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    # A document counts by its middle, so the last one taken is off by half its size at most.
    placed = rows.join(small_side(plan.drop("_words")), ["_source", "_step"]).withColumn(
        "_middle", F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2.0)
    times = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: F.try_divide(
        F.col("_middle") + k * F.col("source_size"), F.col("target")))
    demands = F.filter(times, lambda part: part < 1)
    return placed.select("doc", "size", "source_size", "target",
                         F.transform(demands, lambda part: training_time(part, F.col("kind"), schedules))
                         .alias("positions"))


def taken_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a planned mix in no particular order, each as often as it is read."""
    return mixed.select("doc", F.explode("positions").alias("_position")).select("doc.*")


def by_first_reading(mixed: DataFrame) -> DataFrame:
    """A planned mix, one row per document, range-sorted by when training first reads it; those never read come last."""
    first = F.get("positions", F.lit(0)).asc_nulls_last()
    return mixed.repartitionByRange(first, "doc.doc_id").sortWithinPartitions(first, "doc.doc_id")


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The documents of a planned mix, repeats included, range-sorted by training position.

    Documents without a position, such as null and empty texts of a source without words, are left out.
    """
    return (mixed.select("doc", F.explode("positions").alias("_position"))
            .repartitionByRange("_position", "doc.doc_id").sortWithinPartitions("_position", "doc.doc_id")
            .select("doc.*"))
