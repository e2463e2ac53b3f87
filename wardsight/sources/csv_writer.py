"""CSV writer optimized for wide tables.

Spark's CSV writer decodes, inspects and encodes each value separately, which dominates the cost for wide tables.
This writer joins each row into a line first, and only processes individual fields when the line needs quoting.
"""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.sources.files import Folder

# Values may contain line breaks, so the files aren't splittable and must stay small.
ROWS_PER_FILE = 100_000

# The low bits of monotonically_increasing_id(), which hold the row index within a partition.
_TASK_ROW_INDEX_MASK = 2**33 - 1


def _quote_if_needed(field: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when((field == "") | field.rlike('[",\r\n]'), quoted).otherwise(field)


def _records(df: DataFrame) -> DataFrame:
    """Serialize rows as CSV records, prepending the header to the first row of each file."""
    line, fields = F.col("line"), F.col("fields")
    has_embedded_comma = F.substring_index(line, ",", len(df.columns)) != line
    has_line_break = line.contains("\n") | line.contains("\r")
    needs_quotes = (
        has_embedded_comma
        | has_line_break
        | line.contains('"')
        | F.array_contains(fields, "")
    )
    record = F.coalesce(
        F.array_join(F.transform("to_quote", _quote_if_needed), ",", ""), line
    )
    is_file_start = (
        F.monotonically_increasing_id().bitwiseAND(_TASK_ROW_INDEX_MASK) % ROWS_PER_FILE
        == 0
    )
    # Without the explode, Spark would assign row ids to a local relation before partitioning it across tasks.
    # Higher-order functions don't support whole-stage codegen, so quoting runs last and only on rows that need it.
    return (
        df.select(
            F.array(*(F.col(name).cast("string") for name in df.columns)).alias(
                "fields"
            )
        )
        .withColumn("line", F.explode(F.array(F.array_join(fields, ",", ""))))
        .select(
            line,
            F.when(needs_quotes, fields).alias("to_quote"),
            is_file_start.alias("starts_file"),
        )
        .select(
            F.concat_ws(
                "\n", F.when(F.col("starts_file"), ",".join(df.columns)), record
            ).alias("text")
        )
    )


def write_csv(
    df: DataFrame, folder: str, options: Mapping[str, str], append: bool = False
) -> None:
    """Write a DataFrame as CSV files with headers. The folder must not exist unless ``append`` is set.

    Nulls are written as empty fields, empty strings are quoted, and embedded quotes are doubled. Timestamps keep
    microsecond precision. ``options`` are passed to Spark's text writer. Files are staged until all are written.
    """
    target = Folder(df.sparkSession, folder)
    if target.exists() and not append:
        raise AnalysisException(f"Path {target.uri()} already exists.")
    with target.temporary_subfolder(hidden=True) as staging_path:
        _records(df).write.options(**options, maxRecordsPerFile=ROWS_PER_FILE).mode(
            "append"
        ).text(staging_path)
        staging_subfolder = staging_path.removeprefix(f"{target.location}/")
        for name in Folder(df.sparkSession, staging_path).files():
            target.move(f"{staging_subfolder}/{name}", name.replace(".txt", ".csv"))
