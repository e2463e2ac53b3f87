"""Cleaning shared by all KPIs, for individual encounters and for aggregated visit counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from wardsight.functions.values import (
    department,
    is_string_column,
    stay_days,
    parse_integer,
)
from wardsight.schemas import CLEANED, struct_of

VISIT_COUNT_KEYS = ("medical_specialty", "stay_days", "readmitted")
VISIT_COUNT_SCHEMA = struct_of(
    medical_specialty=StringType(),
    stay_days=DoubleType(),
    readmitted=StringType(),
    visits=LongType(),
)


def cast_to_declared_types(encounters: DataFrame) -> DataFrame:
    """Cast the columns present in an externally written cleaned table to their declared types.

    Such tables often store ids as strings or codes as numbers. Without the cast, a string id would make the join
    with the raw layer fail or miss matches. Values that can't be cast become null.
    """

    def cast_field(field: StructField) -> Column:
        if is_string_column(encounters, field.name):
            return parse_integer(field.name, field.dataType)
        return F.col(field.name).try_cast(field.dataType)

    actual_types = {field.name: field.dataType for field in encounters.schema}
    mismatched_fields = [
        field
        for field in CLEANED
        if actual_types.get(field.name, field.dataType) != field.dataType
    ]
    return encounters.withColumns(
        {field.name: cast_field(field) for field in mismatched_fields}
    )


def clean(encounters: DataFrame) -> DataFrame:
    """Standardise the department, and parse length of stay and admission code as numbers. No rows are dropped."""
    return encounters.withColumns(
        {
            "medical_specialty": department(),
            "time_in_hospital": stay_days(),
            "admission_type_id": parse_integer("admission_type_id"),
        }
    )


def clean_visit_counts(counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Clean pre-aggregated rows into the :func:`aggregate_visit_counts` schema. ``visits`` may be negative."""
    return counts.select(
        *extra_keys,
        department().alias("medical_specialty"),
        stay_days().alias("stay_days"),
        "readmitted",
        "visits"
    )


def aggregate_visit_counts(encounters: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``visits`` per department, ``stay_days`` and outcome. This is the only input the department KPIs need.

    Rows are aggregated before cleaning, so strings are parsed once per group instead of once per row; the result may
    therefore contain duplicate keys. Counts are integers, so they can be added and subtracted without rounding error.
    """
    keys = (*extra_keys, "medical_specialty", "time_in_hospital", "readmitted")
    return clean_visit_counts(
        encounters.groupBy(*keys).agg(F.count("*").alias("visits")), *extra_keys
    )


def compact_visit_counts(counts: DataFrame) -> DataFrame:
    """Sum visit counts to one row per key, dropping keys whose net count is zero."""
    return (
        counts.groupBy(*VISIT_COUNT_KEYS)
        .agg(F.sum("visits").alias("visits"))
        .filter(F.col("visits") != 0)
    )
