"""Strict CSV line parsing.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files. Landed files need
strict quoting and per-file headers, so their lines are split with built-in string functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive quantifiers
# keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed. Backslashes are literal."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_LINE_PATTERN), F.transform(quoted_fields, _unquote)
    )


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if the field is empty or the position is 0."""
    return F.nullif(F.get(fields, position - 1), F.lit(""))
