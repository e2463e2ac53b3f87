"""Maintain the latest state of each corrected encounter, handling duplicate and out-of-order corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsight.operators.corrections import (
    CORRECTED_COLUMNS,
    CORRECTED_SCHEMA,
    get_latest_corrections,
)
from wardsight.operators.joins import KeySet
from wardsight.sources.key_blocks import ENCOUNTER_BLOCKS
from wardsight.sources.keyed_table import KeyedTable
from wardsight.sources.workspace import materialize
from wardsight.streaming.batch_folders import BlockedBatches
from wardsight.streaming.runner import batch_name, run_available_now

_STATE_SCHEMA = StructType(list(CORRECTED_SCHEMA)).add("correction_count", "long")
_SEEN_SCHEMA = StructType(
    [CORRECTED_SCHEMA["encounter_id"], CORRECTED_SCHEMA["correction_id"]]
)


def apply_corrections(stream: DataFrame, output_folder: str) -> KeyedTable:
    """Upsert each encounter's latest correction and its distinct correction count.

    A correction may be resent at any time, so its id is retained indefinitely, partitioned by encounter id block. A
    batch is deduplicated only against its own blocks. The join key is the correction id, which avoids skew from
    heavily corrected encounters. Withdrawn encounters remain in the table.
    """
    spark = stream.sparkSession
    table = KeyedTable(
        spark, f"{output_folder}/corrected", _STATE_SCHEMA, ENCOUNTER_BLOCKS
    )
    seen_ids_table = BlockedBatches(
        spark, f"{output_folder}/_seen", _SEEN_SCHEMA, ENCOUNTER_BLOCKS
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_ids_df = seen_ids_table.near(batch_df, before=batch_id).select(
            "correction_id"
        )
        new_df = materialize(
            batch_df.distinct().join(seen_ids_df.hint("merge"), "correction_id", "anti")
        )
        seen_ids_table.append(new_df.select(_SEEN_SCHEMA.names), batch_id)
        existing_df = table.read(KeySet(new_df, "encounter_id"))
        candidates_df = existing_df.unionByName(
            new_df.withColumn("correction_count", F.lit(1))
        )
        latest_df = get_latest_corrections(
            candidates_df, F.sum("correction_count").alias("correction_count")
        )
        table.upsert(latest_df, batch_name(batch_id))

    run_available_now(stream.select(*CORRECTED_COLUMNS), upsert_batch, output_folder)
    return table
