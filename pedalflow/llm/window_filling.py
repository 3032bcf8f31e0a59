"""Packing of tokenised documents into full windows, with combinations found by non-negative least squares.

Two or three lengths that add up to a window fill it without padding. All such
combinations are enumerated, and how often each is repeated is the solution of
a non-negative least squares problem: the lengths that all combinations use
should match the histogram of the pieces. The counts are rounded, and the
pieces that are left are packed greedily. Those that fill no window are laid end
to end and cut where a window ends, so that only the last window has padding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.packing import SEQUENCE_TOKENS, ranked_by_length

STEPS = 400


def combinations_of(lengths: np.ndarray, size: int) -> np.ndarray:
    """All multisets of one to three ``lengths`` with the sum ``size``: a row each, largest first, filled up with zeros."""
    known = np.zeros(size + 1, bool)
    known[0] = known[lengths] = True
    low, middle = np.meshgrid(np.flatnonzero(known), np.flatnonzero(known), indexing="ij")
    high = size - low - middle
    found = (low <= middle) & (middle <= high) & known[np.maximum(high, 0)]
    return np.stack([high[found], middle[found], low[found]], axis=1)


def repeats(combinations: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each combination so that their lengths match ``counts`` best, without negative numbers.

    Accelerated projected gradient descent on the sum of squared differences.
    Place 0 of ``counts`` stands for no length.
    """
    used = np.bincount(combinations.ravel(), minlength=len(counts))
    used[0] = 0
    pace = np.maximum(used[combinations].sum(axis=1), 1)  # bounds the curvature for each combination
    now = ahead = np.zeros(len(combinations))
    speed = 1.0
    for _ in range(steps):
        over = np.bincount(combinations.ravel(), np.repeat(ahead, 3), len(counts)) - counts
        over[0] = 0
        then = np.maximum(ahead - over[combinations].sum(axis=1) / pace, 0)
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        ahead = then + (speed - 1) / faster * (then - now)
        now, speed = then, faster
    return now


def plan_windows(counts: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """(patterns that fill a window exactly and how many windows follow each, how many pieces of each length are left).

    ``counts`` has the number of pieces of each length, from 1 to ``size``.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    if not left:
        return [], {}
    histogram = np.zeros(size + 1)
    histogram[list(left)] = list(left.values())
    chosen = combinations_of(np.array(sorted(left)), size)
    # Rounding the running total keeps the sum, however small the single numbers are.
    rounded = np.diff(np.floor(np.cumsum(repeats(chosen, histogram)) + 0.5), prepend=0).astype(np.int64)
    patterns = []

    def use(pattern: tuple[int, ...], times: int) -> None:
        patterns.append((pattern, times))
        left.subtract({length: n * times for length, n in Counter(pattern).items()})

    for k in np.flatnonzero(rounded):
        pattern = tuple(int(length) for length in chosen[k] if length)
        times = min(int(rounded[k]), *(left[length] // n for length, n in Counter(pattern).items()))
        if times:
            use(pattern, times)
    rest: Counter[int] = Counter()
    while left := +left:
        taken, gap = Counter(), size
        for length in sorted(left, reverse=True):  # the largest that fits, as often as it fits
            if n := min(left[length], gap // length):
                taken[length] = n
                gap -= n * length
        times = min(left[length] // n for length, n in taken.items())
        if gap:
            rest.update({length: n * times for length, n in taken.items()})
            left.subtract({length: n * times for length, n in taken.items()})
        else:
            use(tuple(taken.elements()), times)
    return patterns, dict(rest)


def fill_windows(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each of ``pieces`` its place: ``sequence_id`` and ``offset``.

    ``pieces`` is a stored table as of ``packing.token_pieces``. Where a window
    ends inside a piece, the piece becomes two rows, with start, length and ids
    of their own. All windows but the last are full. Other columns are carried
    along; an empty table stays empty. The plan depends on the counts of at most
    ``size`` lengths; every piece looks up its place by length and rank.
    """
    ranked, counts = ranked_by_length(pieces)
    patterns, rest = plan_windows(counts, size)
    taken: Counter[int] = Counter()
    places, first = [], 0
    for pattern, times in patterns:
        at = 0
        for length in pattern:  # the n-th of these pieces starts n windows after the first
            places.append((length, taken[length], taken[length] + times, first * size + at, size))
            taken[length] += times
            at += length
        first += times
    at = first * size
    for length, n in sorted(rest.items(), reverse=True):
        places.append((length, taken[length], taken[length] + n, at, length))
        at += n * length
    plan = pieces.sparkSession.createDataFrame(places, "length long, _from long, _to long, _at long, _step long")
    placed = ranked.join(F.broadcast(plan), "length").where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    position = F.col("_at") + (F.col("_rank") - F.col("_from")) * F.col("_step")
    placed = placed.withColumn("_position", position).withColumn("_fits", F.least("length", size - F.col("_position") % size))
    halves = F.array(F.struct(F.lit(0).cast("long").alias("skip"), F.col("_fits").alias("take")),
                     F.struct(F.col("_fits").alias("skip"), (F.col("length") - F.col("_fits")).alias("take")))
    cut = placed.withColumn("_cut", F.explode(F.filter(halves, lambda half: half["take"] > 0)))
    skip, take = F.col("_cut.skip"), F.col("_cut.take")
    changed = {"start": F.col("start") + skip, "length": take,
               "ids": F.substring("ids", (4 * skip + 1).cast("int"), (4 * take).cast("int"))}
    at = F.col("_position") + skip
    return cut.select(*[changed.get(c, F.col(c)).alias(c) for c in pieces.columns if c not in ("part", "nth")],
                      F.floor(at / size).alias("sequence_id"), (at % size).alias("offset"))
