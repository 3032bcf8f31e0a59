"""The schema registry table: look up schemas, list their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIELD_JSON = "struct<type:string,fields:array<struct<name:string,type:string>>>"


def schemas_by_id(registry: DataFrame) -> dict[int, str]:
    """Every AVRO schema text by id (the registry is a handful of rows)."""
    return {r.schema_id: r.schema for r in
            registry.where(F.col("schema_type") == "AVRO").select("schema_id", "schema").collect()}


def _type_of(type_json: F.Column) -> tuple[F.Column, F.Column]:
    """(avro primitive name, nullable) from a field's raw JSON type text."""
    is_union = type_json.startswith("[")
    branches = F.from_json(type_json, "array<string>")
    others = F.filter(branches, lambda b: b != "null")
    union_ok = is_union & (F.size(branches) == 2) & F.array_contains(branches, "null") & (F.size(others) == 1)
    is_object = type_json.startswith("{")
    plain = F.when(is_object, F.get_json_object(type_json, "$.type")).otherwise(type_json)
    name = F.when(union_ok, F.get(others, 0)).when(~is_union, plain)
    return name, F.coalesce(union_ok, F.lit(False))


# Avro schema resolution: which writer types a reader type accepts.
PROMOTIONS = {
    "int": ["int"], "long": ["int", "long"], "float": ["int", "long", "float"],
    "double": ["int", "long", "float", "double"], "string": ["string", "bytes"],
    "bytes": ["bytes", "string"], "boolean": ["boolean"], "null": ["null"],
}
