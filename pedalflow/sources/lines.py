"""Line-oriented inputs: text folders and the station information CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.functions.csv import split_quoted
from pedalflow.functions.text import decimal, int32
from pedalflow.operators.position import dense_position
from pedalflow.schemas import STATION_FIELDS


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as rows (file_name, line_no, line).

    Only a line feed ends a line: carriage returns stay in the text and empty
    lines are rows. ``file_name`` is relative to the folder. Line numbers come
    from each split's start offset and the scan order inside the split, so they
    are exact however the files are split, and numbering a large file spreads
    over as many tasks as it has splits.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    scanned = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
               .text(folder)
               .select(F.col("value").alias("line"),
                       # The path in the file's URI, whatever its scheme and host; a plus sign there is no space.
                       F.url_decode(F.regexp_replace(F.parse_url(F.col("_metadata.file_path"), F.lit("PATH")), "\\+", "%2B"))
                       .alias("_path"),
                       F.col("_metadata.file_block_start").alias("_split"),
                       F.monotonically_increasing_id().alias("_seq")))
    scanned = scanned.withColumn(
        "file_name", F.when(F.col("_path").startswith(prefix),
                            F.substring("_path", len(prefix) + 1, 1 << 30)).otherwise(F.col("_path")))
    # Number lines inside each (file, split) by scan order, then offset each
    # split by the lines of the earlier splits of the same file.
    counts = scanned.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("file_name", "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("file_name", "_split").orderBy("_seq")
    # One base row per file split: bounded by input size / split size.
    return (scanned.join(F.broadcast(bases), ["file_name", "_split"])
            .select("file_name",
                    (F.col("_base") + F.row_number().over(inside)).cast("bigint").alias("line_no"),
                    "line"))


def scan_station_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Station rows from the lines of the station CSV directory.

    Input: (file_name, line_no, line). Files are taken in file_name order and
    lines in line_no order. Empty lines are skipped; every other line is a
    station row, a header included, numbered from 0 as ``position``. Fields
    follow quoted CSV; a missing or empty field is null; an int or double field
    that does not parse is null while the other fields keep their values;
    text is kept as written; fields after the eighth are ignored. ``keep`` adds
    input columns, such as file_name.
    """
    rows = lines.where(F.col("line") != "").select(
        "file_name", "line_no", split_quoted(F.col("line")).alias("_f"))
    rows = dense_position(rows, "file_name", "line_no")
    cols = []
    for idx, (name, dtype) in enumerate(STATION_FIELDS):
        raw = F.get(F.col("_f"), idx)
        raw = F.when(raw != "", raw)
        if dtype == "int":
            raw = int32(raw)
        elif dtype == "double":
            raw = decimal(raw)
        cols.append(raw.alias(name))
    return rows.select(*keep, "position", *cols)


def read_station_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a station information CSV directory (headerless, 8 columns)."""
    return scan_station_lines(read_text_lines(spark, folder))
