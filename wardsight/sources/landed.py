"""Read and write landed uploads as numbered text lines, before any schema is applied.

An upload is a CSV file named ``export_<upload id>.csv`` in the landing folder. A large upload may have headerless
continuation files named ``export_<upload id>.from_<first line number>.csv``. Spark's writers can't set output file
names, so a file may also be stored as the only part file in a ``file=<file name>`` partition folder.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardsight.operators.joins import broadcast_if_small
from wardsight.session import (
    get_parallelism,
    get_shuffle_partitions,
    temporary_settings,
)
from wardsight.sources.files import Folder, file_modification_time
from wardsight.sources.tables import spread
from wardsight.sources.workspace import staged

LINES_PER_FILE = 20_000
WHOLE_FILE_BYTES = 2**20

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_FILE_PATH = (
    r"/(?:file=)?export_(0|-?[1-9][0-9]*)(?:\.from_(-?[0-9]+))?\.csv(?:/part-[^/]*)?\z"
)

# Uploads are numerous and mostly small. Spark's default open cost of 4 MB would limit each task to 32 files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 32 * 2**10}


def repartition_lines(lines_df: DataFrame, number: str = "line_no") -> DataFrame:
    """Repartition a small scan of lines evenly across cores. Parsing a line costs far more than shuffling it."""
    return spread(
        lines_df, "upload_id", F.floor(F.col(number) / 256), splits_per_core=2
    )


def _read_landed_files(
    spark: SparkSession, folder: str, source: str, **options: str | None
) -> DataFrame:
    """Load landed files, avoiding Spark's default of one listing task per folder and partition type inference."""
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2
        * get_parallelism(spark),
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    }
    with temporary_settings(spark, discovery_settings):
        return spark.read.load(
            folder,
            source,
            **{name: value for name, value in options.items() if value is not None},
        )


def _file_metadata_columns() -> list[Column]:
    """Return the metadata columns shared by all lines in an input split. Only valid on a file scan."""
    path = F.col("_metadata.file_path")
    upload_id, first_line = (
        F.nullif(F.regexp_extract(path, _FILE_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    invalid_name_error = F.raise_error(
        F.concat(path, F.lit(" is not named export_<upload id>.csv."))
    )
    return [
        F.coalesce(upload_id, invalid_name_error).cast("long").alias("upload_id"),
        F.coalesce(first_line.cast("long"), F.lit(1)).alias("first_line"),
        F.col("_metadata.file_block_start").alias("split_start"),
        file_modification_time().alias("landed_at"),
    ]


def _split_files_into_lines(files_df: DataFrame, line_end: str | None) -> DataFrame:
    """Split binary files into lines as the text reader would. Decoding as ISO-8859-1 preserves invalid bytes."""

    def to_byte_pattern(text: str) -> str:
        return "".join(rf"\x{byte:02x}" for byte in text.encode())

    content = F.col("content")
    bom = _BYTE_ORDER_MARK.encode()
    without_bom = F.when(
        F.startswith(content, F.lit(bom)), F.substr(content, F.lit(len(bom) + 1))
    ).otherwise(content)
    lines = F.split(
        F.decode(without_bom, "ISO-8859-1"),
        to_byte_pattern(line_end) if line_end else r"\r\n?|\n",
        -1,
    )
    return (
        files_df.filter((F.length(content) > 0) & (content != bom))
        .select(*_file_metadata_columns(), lines.alias("pieces"))
        .withColumn("last", F.array_size("pieces") - 1)
        .select("*", F.posexplode("pieces").alias("serial", "piece"))
        .filter((F.col("serial") < F.col("last")) | (F.col("piece") != ""))
        .withColumn("line_text", F.encode("piece", "ISO-8859-1").cast("string"))
        .drop("pieces", "last", "piece")
    )


def _read_lines(spark: SparkSession, folder: str, line_end: str | None) -> DataFrame:
    """Read all lines. The text reader has high per-file overhead, so only large or compressed files use it."""
    is_uncompressed = F.col("_metadata.file_name").rlike(r"\.(?:csv|txt)\z")
    is_small_text_file = is_uncompressed & (
        F.col("_metadata.file_size") <= WHOLE_FILE_BYTES
    )
    files_df = _read_landed_files(spark, folder, "binaryFile")
    lines_df = _split_files_into_lines(files_df.filter(is_small_text_file), line_end)
    if files_df.filter(~is_small_text_file).isEmpty():
        return lines_df
    text_df = _read_landed_files(spark, folder, "text", lineSep=line_end).filter(
        ~is_small_text_file
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    return lines_df.unionByName(
        text_df.select(
            *_file_metadata_columns(), row_id, F.col("value").alias("line_text")
        )
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number each line by its position in its split, offset by the line count of the file's preceding splits."""
    file_keys = ["upload_id", "first_line"]
    split_keys = [*file_keys, "split_start"]
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy(file_keys).orderBy("split_start")
    ) - F.col("lines")
    offsets_df = (
        lines_df.groupBy(split_keys)
        .agg(F.count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .select(
            *split_keys,
            (F.col("first_line") + preceding_line_count - F.col("first_serial")).alias(
                "shift"
            ),
        )
    )
    return (
        repartition_lines(lines_df, "serial")
        .join(broadcast_if_small(offsets_df), split_keys)
        .select(
            "upload_id",
            (F.col("serial") + F.col("shift")).alias("line_no"),
            "line_text",
            "landed_at",
        )
    )


@contextmanager
def upload_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``upload_id``, ``line_no``, ``line_text`` and ``landed_at`` for a folder's uploads.

    By default LF, CR and CRLF are all line separators. Large files are read in splits to avoid a single-task
    bottleneck. The files are read once and staged until the context exits, because the row ids that order
    their lines are not stable across reads.
    """
    with staged(_read_lines(spark, folder, line_end), _SMALL_FILE_SETTINGS) as lines_df:
        yield _add_line_numbers(lines_df)


def _partition_lines_by_file(lines_df: DataFrame, lines_per_file: int) -> DataFrame:
    """Return each line's output ``file`` and ``text``, with each file's lines sorted within a single partition."""
    block_window = Window.partitionBy("upload_id", "block").orderBy("line_no")
    is_file_start = (
        ~F.lag("line_no").over(block_window).eqNullSafe(F.col("line_no") - 1)
    )
    first_line = F.col("first_line")
    line = F.col("line_text")
    continuation_suffix = F.when(
        first_line != 1, F.concat(F.lit(".from_"), first_line)
    ).otherwise("")
    # Readers strip one leading BOM, so double it when it is part of the data in a file's first line.
    has_bom = (F.col("line_no") == first_line) & line.startswith(_BYTE_ORDER_MARK)
    return (
        lines_df.withColumn("block", F.floor((F.col("line_no") - 1) / lines_per_file))
        .repartition(
            get_shuffle_partitions(lines_df.sparkSession), "upload_id", "block"
        )
        .withColumn("start", F.when(is_file_start, F.col("line_no")))
        .withColumn("first_line", F.max("start").over(block_window))
        .withColumn(
            "file",
            F.concat(F.lit("export_"), "upload_id", continuation_suffix, F.lit(".csv")),
        )
        .sortWithinPartitions("file", "line_no")
        .select(
            "file",
            F.when(has_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line))
            .otherwise(line)
            .alias("text"),
        )
    )


def _write_to_mount(lines_df: DataFrame, mount_path: str) -> None:
    """Write :func:`_partition_lines_by_file` output from each task. File writes are atomic, so retries are safe."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = Path(mount_path, f".{uuid.uuid4().hex}.draft")
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["text"].to_pylist())
        )
        for file_name, file_rows in groupby(rows, itemgetter(0)):
            with temp_path.open("wb") as file:
                file.writelines((text or b"") + b"\n" for _, text in file_rows)
            temp_path.replace(Path(mount_path, file_name))
        yield from ()

    binary_df = lines_df.withColumn("text", F.col("text").cast("binary"))
    binary_df.mapInArrow(write_partition, "file string").write.save(
        format="noop", mode="append"
    )


def export_uploads(
    lines_df: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write numbered lines as upload files in a new landing folder, with LF line endings.

    A new file starts every ``lines_per_file`` lines, which distributes a large upload across tasks, and at any
    gap in the line numbers. On a mounted file system the tasks write the files directly, because Spark's
    writer would spawn three processes per file just to set permissions.
    """
    target = Folder(lines_df.sparkSession, folder)
    partitioned_df = _partition_lines_by_file(lines_df, lines_per_file)
    if (mount_path := target.mounted_path()) and not target.exists():
        target.create()
        _write_to_mount(partitioned_df, mount_path)
    else:
        partitioned_df.write.option("maxRecordsPerFile", 0).partitionBy("file").text(
            folder, lineSep="\n"
        )
