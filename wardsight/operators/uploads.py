"""Parse landed CSV lines using each file's header, and check uploads for schema drift and completeness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wardsight import schemas
from wardsight.functions.csv_fields import field_at, split_fields
from wardsight.functions.literals import string_array
from wardsight.functions.measures import total
from wardsight.functions.values import is_number, parse_integer
from wardsight.operators.joins import LookupTable, union_by_name

LOADED = "loaded"
BAD_ID = "bad_id"
MALFORMED = "malformed"

# Ordered from narrowest to widest: each type can hold the values of all preceding types.
_TYPES_BY_WIDTH = ("int", "bigint", "double", "string")


def _is_header() -> Column:
    return F.col("line_no") == 1


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each upload's header into a ``names`` array, which is null if the header has invalid quoting."""
    return lines.filter(_is_header()).select(
        "upload_id", split_fields(F.col("line_text")).alias("names")
    )


def parse_lines(
    lines: DataFrame, columns: Sequence[str] = schemas.SOURCE_COLUMNS
) -> DataFrame:
    """Split each non-header line into ``fields`` and assign it a ``status``.

    A line is ``malformed`` if it or its header has invalid quoting or their field counts differ, ``bad_id`` if it
    has no valid encounter id, and ``loaded`` otherwise. ``positions`` holds the 1-based positions of ``columns`` in
    ``fields``. Headers are reduced to these positions, so their size is fixed regardless of the file's contents.
    """
    positions = F.transform(
        string_array(columns), lambda name: F.array_position("names", name).cast("int")
    )
    header_layouts = _parse_headers(lines).select(
        "upload_id",
        F.array_size("names").alias("width"),
        F.array_position("names", "encounter_id").cast("int").alias("id_position"),
        positions.alias("positions"),
    )
    records = LookupTable(header_layouts, "upload_id").join(lines.filter(~_is_header()))

    has_valid_id = parse_integer(
        field_at(F.col("fields"), F.col("id_position")), "long"
    ).isNotNull()
    status = F.when(
        F.array_size("fields") == F.col("width"),
        F.when(has_valid_id, LOADED).otherwise(BAD_ID),
    )
    # The generator blocks predicate pushdown, so a downstream filter on status doesn't parse the line again.
    fields = F.explode(F.array(split_fields(F.col("line_text"))))
    return records.withColumn("fields", fields).select(
        *lines.columns,
        "fields",
        "positions",
        status.otherwise(MALFORMED).alias("status"),
    )


def get_loaded_records(
    parsed_lines: DataFrame, schema: StructType = schemas.SOURCE
) -> DataFrame:
    """Convert loaded lines to the schema they were parsed for. Empty, missing and unparseable fields become null."""
    # Per-column expressions use codegen, whereas a higher-order function over the positions would be interpreted.
    field_exprs = (
        f"nullif(get(fields, get(positions, {index}) - 1), '') AS {name}"
        for index, name in enumerate(schema.names)
    )
    numeric_fields = (
        field for field in schema if not isinstance(field.dataType, StringType)
    )
    return (
        parsed_lines.filter(F.col("status") == LOADED)
        .selectExpr("*", *field_exprs)
        .withColumns(
            {
                field.name: parse_integer(field.name, field.dataType)
                for field in numeric_fields
            }
        )
        .drop("line_text", "fields", "positions", "status")
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and status."""
    return parsed_lines.filter(F.col("status") != LOADED).drop("fields", "positions")


def _type_width(value: Column) -> Column:
    """Return the index of the narrowest type that can hold the value, or null for an empty field."""
    # Regex matches and casts are slow, so short-circuit on the first character and the length where possible.
    return (
        F.when(value == "", None)
        .when(
            (F.ascii(value) > ord("9")) | ~is_number(value),
            _TYPES_BY_WIDTH.index("string"),
        )
        .when(value.contains("."), _TYPES_BY_WIDTH.index("double"))
        .when(
            (F.length(value) < 10) | value.try_cast("int").isNotNull(),
            _TYPES_BY_WIDTH.index("int"),
        )
        .when(value.try_cast("long").isNotNull(), _TYPES_BY_WIDTH.index("bigint"))
        .otherwise(_TYPES_BY_WIDTH.index("double"))
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column's loaded values, and count its non-numeric values.

    Fields are aggregated by file and position first, so column names are joined to aggregates, not to every value.
    """
    position_stats = (
        parse_lines(lines, ["encounter_id"])
        .filter(F.col("status") == LOADED)
        .select("upload_id", F.posexplode("fields").alias("index", "value"))
        .withColumn("type_width", _type_width(F.col("value")))
        .groupBy("upload_id", "index")
        .agg(
            F.count("type_width").alias("filled_count"),
            F.count_if(F.col("type_width") == _TYPES_BY_WIDTH.index("string")).alias(
                "text_count"
            ),
            F.max("type_width").alias("type_width"),
        )
    )
    header_positions = (
        _parse_headers(lines)
        .select("*", F.explode(F.array_distinct("names")).alias("column_name"))
        .withColumn(
            "index", (F.array_position("names", F.col("column_name")) - 1).cast("int")
        )
        .drop("names")
    )
    inferred_type = F.coalesce(
        F.get(string_array(_TYPES_BY_WIDTH), F.max("type_width")), F.lit("string")
    )
    return (
        position_stats.join(header_positions.hint("merge"), ["upload_id", "index"])
        .groupBy("column_name")
        .agg(
            F.count("*").alias("upload_count"),
            total("filled_count").alias("filled_count"),
            total("text_count").alias("text_count"),
            inferred_type.alias("inferred_type"),
        )
    )


def detect_header_changes(lines: DataFrame, expected_names: Sequence[str]) -> DataFrame:
    """Return the ``added``, ``missing`` and ``moved`` columns in each upload's header.

    A column has moved only if its position among the shared columns differs, so adding or dropping other columns
    doesn't count as a move. An upload without a parseable header reports every column as missing.
    """
    expected = string_array(expected_names)
    actual = F.col("found")
    column_name = F.col("column_name")

    def position_in(names: Column) -> Column:
        return F.nullif(F.array_position(names, column_name), F.lit(0)).cast("int")

    change_kind = (
        F.when(position_in(expected).isNull(), "added")
        .when(position_in(actual).isNull(), "missing")
        .when(
            position_in(F.col("shared_as_expected"))
            != position_in(F.col("shared_as_found")),
            "moved",
        )
    )
    return (
        lines.select("upload_id")
        .distinct()
        .join(_parse_headers(lines).hint("merge"), "upload_id", "left")
        .select(
            "upload_id",
            F.coalesce("names", F.array().cast("array<string>")).alias("found"),
        )
        .filter(actual != expected)
        .withColumns(
            {
                "shared_as_expected": F.array_intersect(expected, actual),
                "shared_as_found": F.array_intersect(actual, expected),
            }
        )
        .withColumn("column_name", F.explode(F.array_union(expected, actual)))
        .select(
            "upload_id",
            "column_name",
            change_kind.alias("change_kind"),
            position_in(expected).alias("expected_position"),
            position_in(actual).alias("found_position"),
        )
        .filter(F.col("change_kind").isNotNull())
    )


def check_upload_completeness(
    notices: DataFrame, raw: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compare the row count declared in each upload's latest notice with the rows received, including rejects."""
    declared_counts = notices.groupBy("upload_id").agg(
        F.count("*").alias("notice_count"),
        F.max(F.struct("notified_at", "declared_rows"))["declared_rows"].alias(
            "declared_rows"
        ),
    )
    received = union_by_name(
        [
            raw.select("upload_id", F.lit(True).alias("is_record")),
            lines.select("upload_id", (~_is_header()).alias("is_record")),
        ]
    )
    received_counts = received.groupBy("upload_id").agg(
        F.count_if("is_record").alias("found_rows")
    )
    found_rows = F.col("found_rows")
    declared_rows = F.col("declared_rows")
    status = (
        F.when(F.col("notice_count").isNull(), "unannounced")
        .when(found_rows.isNull(), "not_arrived")
        .when(declared_rows.isNull(), "undeclared")
        .when(found_rows < declared_rows, "short")
        .when(found_rows > declared_rows, "surplus")
        .otherwise("complete")
    )
    return (
        declared_counts.join(received_counts, "upload_id", "full")
        .withColumn("status", status)
        .fillna(0, ["notice_count", "found_rows"])
    )
