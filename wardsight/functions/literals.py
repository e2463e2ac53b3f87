"""Array and map literals, each sent to Spark as one JSON string because ``lit`` makes several JVM calls per element."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType


def literal_array(elements: Iterable, element_type: DataType) -> Column:
    """Build an array literal with the given element type."""
    return F.from_json(
        F.lit(json.dumps(list(elements), default=str)),
        ArrayType(element_type),
        {"mode": "FAILFAST"},
    )


def literal_map(entries: Mapping, key_type: DataType, value_type: DataType) -> Column:
    """Build a map literal. Spark looks up keys with a linear scan, so put the most frequent keys first."""
    return F.map_from_arrays(
        literal_array(entries, key_type), literal_array(entries.values(), value_type)
    )


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal of strings."""
    return literal_array(values, StringType())


def struct_array(records: Iterable[Mapping], schema: StructType | str) -> Column:
    """Build an array literal of structs. Fields missing from a record are null."""
    return literal_array(
        records, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
