"""Tables that jobs write and keep: sorted-out rows, and versions that replace each other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalflow.sources.files import exists, file_system


def sort_out(rows: DataFrame, accepted: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` once, accepted and rejected ones in separate folders, and return both as read back.

    The folders are ``outcome=accepted`` and ``outcome=rejected``, the quarantine.
    A null condition rejects.
    """
    outcome = F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome")
    marked = rows.select("*", outcome)
    marked.write.mode("overwrite").partitionBy("outcome").parquet(path)
    written = rows.sparkSession.read.schema(marked.schema).parquet(path)
    return tuple(written.where(F.col("outcome") == name).drop("outcome") for name in ("accepted", "rejected"))


def write_months(table: DataFrame, path: str) -> DataFrame:
    """Replace the months at ``path`` that ``table`` has rows of, leave the others, and read all back.

    Spark sizes the files by rebalancing the rows of each month. A month that is
    the empty text comes back as such, not as null.
    """
    (table.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))
    return read_months(table.sparkSession, path, table.schema)


def merge_months(found: DataFrame, path: str, combine: Callable[[DataFrame], DataFrame], staging: str) -> DataFrame:
    """Merge ``found`` into the table kept by month at ``path`` and read all of it back.

    ``combine`` gets the new rows and those that the table has of the same
    months, and returns them with one row for each thing. ``staging`` is a new
    folder for a table that exists, as it cannot be read and replaced at once.
    """
    spark = found.sparkSession
    if not exists(spark, path):
        return write_months(combine(found), path)
    kept = read_months(spark, path, found.schema)
    merged = combine(found.unionByName(kept.join(found.select("month").distinct(), "month", "left_semi")))
    merged.write.parquet(staging)
    return write_months(spark.read.schema(merged.schema).parquet(staging), path)


def read_months(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema).parquet(path).withColumn("month", F.coalesce("month", F.lit("")))
            .select(*schema.fieldNames()))


def newest_parts(spark: SparkSession, path: str, key: str, below: int | None = None) -> list[str]:
    """Of the folders ``<key>=<value>/batch=<id>`` at ``path``, the last batch of each value, or the last ``below`` an id."""
    fs, pattern = file_system(spark, f"{path}/{key}=*/batch=*")
    newest: dict[str, tuple[int, str]] = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath()
        batch = int(folder.getName().removeprefix("batch="))
        if below is None or batch < below:
            value = folder.getParent().getName()
            newest[value] = max(newest.get(value, (-1, "")), (batch, folder.toString()))
    return [folder for _, folder in newest.values()]


def _last_version(spark: SparkSession, path: str) -> int:
    """The number of the last version written to its end; 0 if there is none."""
    fs, pattern = file_system(spark, f"{path}/version=*/_SUCCESS")
    found = fs.globStatus(pattern)
    return max((int(f.getPath().getParent().getName().removeprefix("version=")) for f in found or []), default=0)


def current_version(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table kept at ``path``; empty before its first version."""
    last = _last_version(spark, path)
    return spark.read.schema(schema).parquet(f"{path}/version={last}") if last else spark.createDataFrame([], schema)


def keep_version(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as the next version at ``path`` and read it back.

    Readers find the version before until this one is complete. ``table`` may
    be derived from the current version. Earlier versions stay.
    """
    spark = table.sparkSession
    target = f"{path}/version={_last_version(spark, path) + 1}"
    table.write.mode("overwrite").parquet(target)
    return spark.read.schema(table.schema).parquet(target)
