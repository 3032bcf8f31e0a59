"""Fixed schemas of the feed: topic records, trips, stations, enriched trips."""

from pyspark.sql import types as T

# Topic record layout (Kafka's columns).
RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# A trip line: start_date,start_station_code,end_date,end_station_code,duration_sec,is_member
TRIP_FIELDS = [
    ("start_date", "string"),
    ("start_station_code", "int"),
    ("end_date", "string"),
    ("end_station_code", "int"),
    ("duration_sec", "int"),
    ("is_member", "int"),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]

# The station information CSV, headerless, in this column order.
STATION_FIELDS = [
    ("system_id", "string"),
    ("timezone", "string"),
    ("station_id", "int"),
    ("name", "string"),
    ("short_name", "string"),
    ("lat", "double"),
    ("lon", "double"),
    ("capacity", "int"),
]
STATION_COLUMNS = [name for name, _ in STATION_FIELDS]

# The enriched trip: the six trip columns, then the eight station columns.
ENRICHED_FIELDS = TRIP_FIELDS + STATION_FIELDS
ENRICHED_COLUMNS = TRIP_COLUMNS + STATION_COLUMNS

TRIP_TOPIC = "bikeshare.trips"
ENRICHED_TOPIC = "bikeshare.trips.enriched"
ENRICHED_SUBJECT = "enriched_trip-value"


def ddl(fields) -> str:
    return ", ".join(f"{name} {typ}" for name, typ in fields)


_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
                "double": T.DoubleType(), "float": T.FloatType(), "boolean": T.BooleanType(),
                "binary": T.BinaryType()}


def spark_type(name: str) -> T.DataType:
    """Spark type for one of the simple type names used in these schemas."""
    return _SPARK_TYPES[name]


def struct(fields, nullable: bool = True) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(t), nullable) for n, t in fields])
