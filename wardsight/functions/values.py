"""Parsing of raw values. Unparseable values become null instead of failing the job."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType

from wardsight.functions.literals import literal_map
from wardsight.settings import (
    ADMISSION_LABELS,
    NOT_READMITTED,
    PLACEHOLDER,
    READMITTED_EARLY,
    UNKNOWN,
)

# Plain decimal notation with optional surrounding spaces. A bare cast would also accept "1e3", "NaN", "3d" and
# tabs, and "$" would allow a trailing newline.
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def is_number(column: Column | str) -> Column:
    """Check whether a string is a number in plain decimal notation."""
    # Fast path: most stays and codes are a single digit, which is much cheaper to check without the regex.
    is_digit = (F.octet_length(column) == 1) & F.contains(F.lit(string.digits), column)
    return is_digit | F.rlike(column, F.lit(_NUMBER_PATTERN))


def parse_double(column: Column | str) -> Column:
    """Parse a string as a double, or return null if it is not numeric."""
    return F.when(is_number(column), F.trim(column).try_cast("double"))


def parse_integer(column: Column | str, data_type: DataType | str = "int") -> Column:
    """Parse a string as an integer, truncating toward zero. Return null if it is invalid or overflows ``data_type``.

    The string is truncated before casting, so IDs beyond double precision stay exact.
    """
    return F.when(
        is_number(column), F.substring_index(column, ".", 1).try_cast(data_type)
    )


def is_string_column(df: DataFrame, col_name: str) -> bool:
    """Check whether the column has string type."""
    return isinstance(df.schema[col_name].dataType, StringType)


def numeric_column(df: DataFrame, col_name: str) -> Column:
    """Convert a string or numeric column to double."""
    return (
        parse_double(col_name)
        if is_string_column(df, col_name)
        else F.col(col_name).cast("double")
    )


def is_blank(column: Column | str) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(column) == ""


def is_missing(column: Column) -> Column:
    """Check whether a string is null, the missing-value placeholder or blank."""
    return column.isNull() | (column == PLACEHOLDER) | is_blank(column)


def trim_or_unknown(column: Column | str) -> Column:
    """Trim surrounding spaces and replace null with ``Unknown``."""
    return F.coalesce(F.trim(column), F.lit(UNKNOWN))


def department(col_name: str = "medical_specialty") -> Column:
    """Return the trimmed department name. Only null and the exact, unpadded placeholder map to ``Unknown``."""
    return trim_or_unknown(F.nullif(F.col(col_name), F.lit(PLACEHOLDER)))


def stay_days(col_name: str = "time_in_hospital") -> Column:
    """Parse the length of stay. Zero and negative values are kept for the quality checks to validate."""
    return parse_double(col_name)


def admission_label(
    col_name: str = "admission_type_id", labels: Mapping[int, str] = ADMISSION_LABELS
) -> Column:
    """Map an admission type code to its label. Unmapped codes return null, which is distinct from ``Unknown``."""
    return F.try_element_at(
        literal_map(labels, IntegerType(), StringType()), parse_integer(col_name)
    )


def is_readmitted_within_30_days(col_name: str = "readmitted") -> Column:
    """Check whether the patient was readmitted within 30 days. Return false if the outcome is null."""
    return F.col(col_name).eqNullSafe(READMITTED_EARLY)


def is_readmitted(col_name: str = "readmitted") -> Column:
    """Check whether the outcome is non-null and not exactly ``NO``."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != NOT_READMITTED)


def record_digest(columns: Sequence[str]) -> Column:
    """Compute a SHA-256 hash to shuffle in place of a wide record. Nulls and empty strings hash differently."""
    return F.unhex(
        F.sha2(
            F.to_json(F.array(*(F.col(name).cast("string") for name in columns))), 256
        )
    )
