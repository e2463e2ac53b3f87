"""Ingestion of landed CSV files into the raw layer."""

from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.operators.uploads import get_loaded_records, parse_lines, rejected_lines
from wardsight.session import WIDE_ROW_SETTINGS, run_in_parallel, temporary_settings
from wardsight.sources.files import Folder
from wardsight.sources.landed import upload_lines
from wardsight.sources.raw_layer import RawLayer
from wardsight.sources.tables import replace_folder


def ingest_uploads(
    spark: SparkSession,
    landing_folder: str,
    raw: RawLayer,
    quarantine_folder: str,
    line_end: str | None = None,
    not_before: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load valid lines from a landing folder into a raw layer of any format, and quarantine the rest.

    The files form one delivery, named after their folder. Its ``landed_at`` is the latest file modification time, or
    ``not_before`` if that is later. Each output is written to a ``delivery=<name>`` partition, and a rerun overwrites
    only that partition. The source files are never modified.

    Returns the loaded and rejected rows as stored. Each row records its source upload and line, so errors can be
    traced back to the file.
    """
    partition = f"delivery={PurePosixPath(Folder(spark, landing_folder).uri()).name}"
    with upload_lines(spark, landing_folder, line_end) as lines, temporary_settings(
        spark, WIDE_ROW_SETTINGS
    ):
        landed_at = F.greatest(
            lines.agg(F.max("landed_at")).scalar(), F.lit(not_before)
        )
        parsed = parse_lines(lines.withColumn("landed_at", landed_at))
        loaded, rejected = run_in_parallel(
            spark,
            lambda: replace_folder(
                get_loaded_records(parsed), f"{raw.ingested_folder}/{partition}"
            ),
            lambda: replace_folder(
                rejected_lines(parsed), f"{quarantine_folder}/{partition}"
            ),
        )
    return loaded, rejected
