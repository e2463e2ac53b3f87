"""The raw layer: every record exactly as delivered. Jobs treat it as read-only, and reads preserve all values."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wardsight import schemas
from wardsight.session import get_small_split_settings, temporary_settings
from wardsight.sources.csv_writer import write_csv
from wardsight.sources.files import Folder, file_modification_time
from wardsight.sources.tables import spread

# Embedded quotes are doubled, backslashes are literal, and leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Validate headers against the schema, and fail on malformed records instead of parsing them as nulls.
_CSV_READ_OPTIONS = _CSV_DIALECT | {
    "multiLine": "true",
    # Defaults to the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


class RawFormat(StrEnum):
    """Storage format of the raw records.

    Attributes:
        CSV: CSV files whose header lists the 50 source columns and the three delivery columns.
        EXPORT: an unmodified hospital CSV export. The 50 source columns are mapped by position, ignoring header
            names. ``landed_at`` is the file's modification time.
        PARQUET: Parquet files.
    """

    CSV = "csv"
    EXPORT = "export"
    PARQUET = "parquet"


@dataclass(frozen=True)
class RawLayer:
    """A folder of raw files in a single format, with ingested rows in a hidden subfolder.

    Both are read with the declared raw schema; missing columns are filled with nulls.
    """

    folder: str
    format: RawFormat = RawFormat.CSV

    @property
    def ingested_folder(self) -> str:
        """The path under which the ingest job writes one Parquet folder per delivery."""
        return f"{self.folder}/_ingested/deliveries"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all raw files and ingested deliveries as a batch DataFrame."""
        raw_df = self._own_files(spark.read)
        if Folder(spark, self.ingested_folder).exists():
            return raw_df.unionByName(
                _read_raw_parquet(spark.read, self.ingested_folder)
            )
        return raw_df

    def stream(self, make_reader: Callable[[], DataStreamReader]) -> DataFrame:
        """Stream all rows as their files arrive. Deliveries are matched by a glob because none may exist yet."""
        return self._own_files(make_reader()).unionByName(
            _read_raw_parquet(make_reader(), f"{self.ingested_folder}/*")
        )

    def _own_files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.format == RawFormat.PARQUET:
            return _read_raw_parquet(reader, self.folder)
        # An unquoted empty field is null and a quoted one is an empty string. The reader only distinguishes them
        # when nullValue is non-empty, so use a random sentinel that won't occur in the data.
        reader = reader.options(**_CSV_READ_OPTIONS, nullValue=uuid.uuid4().hex)
        if RawFormat(self.format) == RawFormat.CSV:
            return reader.csv(self.folder, schemas.RAW)
        export_df = reader.csv(self.folder, schemas.SOURCE, enforceSchema=True)
        return export_df.withColumn("landed_at", file_modification_time()).to(
            schemas.RAW
        )


def _read_raw_parquet(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    return reader.schema(schemas.RAW).parquet(location).select(schemas.RAW.names)


def export_raw_csv(
    raw: DataFrame,
    folder: str,
    compressed: bool = False,
    append: bool = False,
    level: str = "THREE",
) -> RawLayer:
    """Write raw rows as CSV. Raw files are never overwritten, so the folder must not exist unless ``append`` is set.

    The files aren't splittable anyway, so compression doesn't reduce parallelism. ``level`` is Hadoop's name
    for a gzip compression level.
    """
    options = (
        {"compression": "gzip", "zlib.compress.level": level} if compressed else {}
    )
    with temporary_settings(
        raw.sparkSession, get_small_split_settings(raw.sparkSession)
    ):
        write_csv(spread(raw.select(schemas.RAW.names)), folder, options, append)
    return RawLayer(folder)
