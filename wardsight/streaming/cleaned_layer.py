"""Idempotent streaming ingestion into the cleaned layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType, TimestampNTZType

from wardsight import schemas
from wardsight.functions.values import record_digest
from wardsight.operators.joins import KeySet
from wardsight.schemas import CLEANED_COLUMNS, struct_of
from wardsight.sources.key_blocks import ENCOUNTER_BLOCKS, UPLOAD_BLOCKS
from wardsight.sources.keyed_table import KeyedTable
from wardsight.sources.workspace import materialize
from wardsight.streaming.batch_folders import BatchPartitionedTable, BlockedBatches
from wardsight.streaming.runner import batch_name, run_available_now

_DIGESTS_SCHEMA = struct_of(encounter_id=LongType(), digest=BinaryType())
_LOADED_SCHEMA = StructType([*schemas.CLEANED, schemas.RAW["upload_id"]])
_UPLOADS_SCHEMA = struct_of(
    upload_id=LongType(), notice_count=LongType(), first_notified_at=TimestampNTZType()
)


def append_new_records(stream: DataFrame, output_folder: str) -> BatchPartitionedTable:
    """Append the cleaned-layer columns of incoming raw rows, deduplicating within and across batches.

    A record may be resent at any time, so its digest is retained indefinitely. Duplicates share an encounter id, and
    digests are partitioned by encounter id block, so a batch is compared only with the digests in its own blocks.
    """
    spark = stream.sparkSession
    cleaned_table = BatchPartitionedTable(
        spark, f"{output_folder}/encounters", schemas.CLEANED
    )
    digests_table = BlockedBatches(
        spark, f"{output_folder}/_digests", _DIGESTS_SCHEMA, ENCOUNTER_BLOCKS
    )
    digest = record_digest(CLEANED_COLUMNS).alias("digest")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_digests_df = digests_table.near(batch_df, before=batch_id).select("digest")
        new_df = (
            batch_df.distinct()
            .select("*", digest)
            .join(seen_digests_df.hint("merge"), "digest", "anti")
        )
        digests_table.append(
            cleaned_table.append(new_df, batch_id).select("encounter_id", digest),
            batch_id,
        )

    run_available_now(stream.select(*CLEANED_COLUMNS), append_batch, output_folder)
    return cleaned_table


class NoticeLoader:
    """Loads an upload's raw rows into the cleaned layer when its first notice arrives."""

    def __init__(self, spark: SparkSession, output_folder: str):
        self.cleaned = BatchPartitionedTable(
            spark, f"{output_folder}/encounters", _LOADED_SCHEMA
        )
        self.uploads = KeyedTable(
            spark, f"{output_folder}/_uploads", _UPLOADS_SCHEMA, UPLOAD_BLOCKS
        )
        self._output_folder = output_folder

    def _updated_records(self, notices_df: DataFrame) -> DataFrame:
        """Merge notices with the stored upload records, setting ``is_new`` for uploads with no stored record."""
        incoming_df = notices_df.select(
            "upload_id",
            F.lit(1).alias("notice_count"),
            F.col("notified_at").alias("first_notified_at"),
            F.lit(True).alias("is_new"),
        )
        existing_df = self.uploads.read(KeySet(notices_df, "upload_id")).withColumn(
            "is_new", F.lit(False)
        )
        return (
            existing_df.unionByName(incoming_df)
            .groupBy("upload_id")
            .agg(
                F.sum("notice_count").alias("notice_count"),
                F.min("first_notified_at").alias("first_notified_at"),
                F.bool_and("is_new").alias("is_new"),
            )
        )

    def run(self, notices_stream: DataFrame, raw: DataFrame) -> None:
        """Process a stream of notices. Repeat notices for an upload only update its record in ``uploads``.

        ``raw`` may be a static or streaming DataFrame. Its rows are partitioned by upload id block once, so a
        batch reads only the blocks containing its uploads. Notices with a null upload id are ignored.
        """
        upload_rows_df = raw.filter(F.col("upload_id").isNotNull()).select(
            _LOADED_SCHEMA.names
        )
        staging_table = BlockedBatches.copy_of(
            upload_rows_df, f"{self._output_folder}/_raw_rows", UPLOAD_BLOCKS
        )

        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Upload records are committed last, so a batch replayed before the commit treats the same uploads as new.
            if self.uploads.has_commit(batch_name(batch_id)):
                return
            updates_df = materialize(self._updated_records(batch_df))
            new_upload_keys = KeySet(updates_df.filter("is_new"), "upload_id")
            self.cleaned.append(
                new_upload_keys.keep(staging_table.near(new_upload_keys.rows)), batch_id
            )
            self.uploads.upsert(updates_df, batch_name(batch_id))

        run_available_now(
            notices_stream.filter(F.col("upload_id").isNotNull()),
            load_batch,
            self._output_folder,
        )

    def report(self) -> DataFrame:
        """Return each notified upload's record with its actual row and encounter counts in the cleaned layer."""
        loaded_counts_df = (
            self.cleaned.read()
            .groupBy("upload_id")
            .agg(
                F.count("*").alias("loaded_rows"),
                F.count_distinct("encounter_id").alias("loaded_encounters"),
            )
        )
        joined_df = self.uploads.read().join(
            loaded_counts_df.hint("merge"), "upload_id", "left"
        )
        return joined_df.fillna(0, ["loaded_rows", "loaded_encounters"])
