"""Station listing operators: codes, the current row per code, checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.text import int32, strip_space
from pedalflow.schemas import STATION_COLUMNS


def station_code(short_name: Column) -> Column:
    """The station code trips refer to: short_name without surrounding white
    space, read as a 32-bit integer (so 06123 is 6123); null otherwise."""
    return int32(strip_space(short_name))


def with_code(stations: DataFrame) -> DataFrame:
    return stations.withColumn("code", station_code(F.col("short_name")))


def latest_per_code(stations: DataFrame) -> DataFrame:
    """One row per code: the listing with the greatest position wins.

    A grouped max over (position, row) combines map-side, so the hot code
    never gathers its rows in one task.
    """
    coded = with_code(stations).where(F.col("code").isNotNull())
    best = coded.groupBy("code").agg(F.max(F.struct("position", *STATION_COLUMNS)).alias("_r"))
    return best.select("code", "_r.position", *[F.col("_r." + c).alias(c) for c in STATION_COLUMNS])


def merge_latest(current: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert newer listings into a one-row-per-code table.

    Codes present in ``listings`` take their latest listing there; other
    codes keep their current row. Merging the same listings again changes
    nothing.
    """
    newer = latest_per_code(listings)
    kept = current.join(newer.select("code"), "code", "left_anti")
    return kept.unionByName(newer)


def merge_deliveries(versions: DataFrame, listings: DataFrame) -> DataFrame:
    """Merge station files into a table of every version of each code's listing.

    ``versions`` has code, valid_from, valid_to and the station columns;
    ``listings`` are scanned rows with their file_name. Files count in order of
    their names, and none may come before one merged earlier. Within a file, a
    code's last row counts. A listing equal to the one before it opens no
    version, so merging a file again changes nothing.
    """
    coded = with_code(listings).where(F.col("code").isNotNull())
    last = coded.groupBy("code", F.col("file_name").alias("valid_from")).agg(
        F.max(F.struct("position", *STATION_COLUMNS)).alias("_r"))
    delivered = last.select("code", "valid_from", *[F.col("_r." + c).alias(c) for c in STATION_COLUMNS])
    known = versions.drop("valid_to")
    states = known.unionByName(delivered.join(known, ["code", "valid_from"], "left_anti"))
    order = Window.partitionBy("code").orderBy("valid_from")
    listing = F.struct(*STATION_COLUMNS)
    opened = states.withColumn("_before", F.lag(listing).over(order)).where(~listing.eqNullSafe(F.col("_before")))
    return opened.select("code", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), *STATION_COLUMNS)


def duplicate_codes(stations: DataFrame) -> DataFrame:
    """Codes held by two or more station rows, with their positions."""
    coded = with_code(stations).where(F.col("code").isNotNull())
    return (coded.groupBy("code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sort_array(F.collect_list("position")).alias("positions"),
                 F.count_distinct("capacity").alias("capacities"))
            .where(F.col("rows") >= 2))


def row_checks(stations: DataFrame) -> DataFrame:
    """Flags for what is wrong with each station row; valid when all hold."""
    lat, lon = F.col("lat"), F.col("lon")
    name = F.col("name")
    checks = {
        "has_code": station_code(F.col("short_name")).isNotNull(),
        "has_station_id": F.col("station_id").isNotNull(),
        "coords_ok": (lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
                      & ~((lat == 0) & (lon == 0))),
        "capacity_ok": F.col("capacity").isNotNull() & (F.col("capacity") > 0),
        "name_ok": name.isNotNull() & (name != "") & ~name.rlike(r"^\s|\s\z"),
    }
    cols = [F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()]
    out = stations.select("position", *cols)
    valid = F.lit(True)
    for n in checks:
        valid = valid & F.col(n)
    return out.withColumn("valid", valid)


def station_codes(stations: DataFrame) -> DataFrame:
    """The distinct codes any station row holds."""
    return with_code(stations).where(F.col("code").isNotNull()).select("code").distinct()
