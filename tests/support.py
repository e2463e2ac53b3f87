"""Helpers for building small tables and comparing results. All test data is synthetic."""

import io
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardsight import schemas

Rows = DataFrame | Iterable[tuple]

LANDED_AT = datetime(2024, 3, 1)
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}/."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet_file(
    path: Path, rows: Iterable[Mapping | tuple], schema: StructType
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def make_visit(
    department: str | None = "Cardiology",
    stay: str | None = "3",
    outcome: str | None = "NO",
    **overrides,
) -> dict:
    """Build a visit record for the cleaned layer."""
    return (
        dict(zip(schemas.KPI_COLUMNS, (department, stay, "1", outcome), strict=True))
        | overrides
    )


def raw_row(encounter_id: int, **overrides) -> dict:
    """Build an encounter record for the raw layer."""
    return make_visit(
        **{"encounter_id": encounter_id, "upload_id": 1, "landed_at": LANDED_AT}
        | overrides
    )


def correction(
    correction_id: int,
    encounter_id: int,
    day: int,
    withdrawn: bool = False,
    **overrides,
) -> dict:
    """Build a correction record with `changed_at` set to the given day of January 2024."""
    timestamps = {"changed_at": datetime(2024, 1, day), "landed_at": LANDED_AT}
    return make_visit(
        correction_id=correction_id,
        encounter_id=encounter_id,
        withdrawn=withdrawn,
        **timestamps | overrides,
    )


def with_failing_partition(df: DataFrame) -> DataFrame:
    """Return the DataFrame with an extra partition that raises an error when evaluated."""
    failing_df = df.sparkSession.range(1, numPartitions=1).where(
        F.raise_error("Stopped on purpose.").isNull()
    )
    return df.unionByName(failing_df.to(df.schema.toNullable()))


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def read_parquet_rows(folder: Path) -> list[dict]:
    """Read a Parquet dataset into a list of dicts without using Spark."""
    return pq.read_table(folder).to_pylist()


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of each Parquet, CSV or text file under a directory."""
    files = (
        path
        for path in Path(folder).rglob("*")
        if path.suffix in (".parquet", ".csv", ".txt") and path.is_file()
    )
    return {str(path): path.stat().st_mtime_ns for path in files}


def corrupt_partitions(folder: Path, partition_glob: str) -> None:
    """Corrupt the Parquet files in the matching partitions so that any job reading them fails."""
    files = list(folder.glob(f"**/{partition_glob}/*.parquet"))
    assert files
    for file in files:
        file.write_text("made unreadable for the test")


def query_duckdb(
    data_dir: str, query: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query against the input tables in `data_dir` and return its dtypes and rows."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(query)
        types = [
            _SQL_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def _sort_key(row: tuple) -> list:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def assert_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""

    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
            if both_floats
            else a == b
        )

    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    expected_dtypes, expected_rows = query_duckdb(data_dir, query)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, expected_rows)
