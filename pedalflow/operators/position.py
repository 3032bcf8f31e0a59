"""Dense row positions in a declared order, without a single-task sort.

A plain ``row_number()`` over an unpartitioned window moves every row into
one task. Instead rows are cut into buckets along the order (a major key such
as the topic partition or file name, and a range of the minor key such as the
offset or line number). One aggregation counts each bucket; a running sum over
that small count table gives each bucket's first position; a window inside
each bucket numbers its rows. A bucket never holds more than ``span`` rows when
the minor key is unique within the major key, so one hot partition or file is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPAN = 1 << 20


def dense_position(df: DataFrame, major: str, minor: str, name: str = "position",
                   span: int = DEFAULT_SPAN, first: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based rank of each row in (major, minor) order.

    (major, minor) must be unique. Positions run 0..n-1 and do not depend on
    how the input is stored or split. With ``first``, only so many rows are
    kept; buckets after them are dropped before anything is shuffled.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(minor) / F.lit(span)))
    counts = bucketed.groupBy(major, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    # The count table has one row per bucket: at most rows / span plus one per
    # major key. That bound keeps both the running sum (one task) and the
    # broadcast of the bases small at any input size.
    before = Window.orderBy(major, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(major, "_bucket",
                          F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    if first is not None:
        bases = bases.where(F.col("_base") < first)
    inside = Window.partitionBy(major, "_bucket").orderBy(minor)
    numbered = (bucketed.join(F.broadcast(bases), [major, "_bucket"])
                .withColumn(name, (F.col("_base") + F.row_number().over(inside) - 1).cast("bigint"))
                .drop("_bucket", "_base"))
    return numbered if first is None else numbered.where(F.col(name) < first)


def fixed_batches(df: DataFrame, position: str, size: int, name: str = "batch_id") -> DataFrame:
    """Consecutive batches of ``size`` rows: batch = floor(position / size)."""
    return df.withColumn(name, F.floor(F.col(position) / F.lit(size)).cast("bigint"))


def head_per_group(df: DataFrame, order: str, first: int, count: int) -> DataFrame:
    """Rows whose 1-based ``order`` lies in [first, first + count): a header skip and limit.

    Line numbers are dense per file, so this is a pushed-down range filter and
    needs no sort.
    """
    return df.where((F.col(order) >= first) & (F.col(order) < first + count))
