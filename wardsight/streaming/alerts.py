"""Data quality alerts for uploads with a high rate of missing values in a KPI column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from wardsight.functions.values import is_missing
from wardsight.schemas import KPI_COLUMNS, struct_of
from wardsight.sources.versioned_table import VersionedTable
from wardsight.streaming.runner import batch_name, computed_once, run_available_now

ALERT_SCHEMA = struct_of(
    upload_id=LongType(),
    column_name=StringType(),
    total_rows=LongType(),
    missing_rows=LongType(),
)


def watch_uploads(
    stream: DataFrame,
    output_folder: str,
    watched: Sequence[str] = KPI_COLUMNS,
    min_rows: int = 10,
    missing_pct: int = 90,
) -> VersionedTable:
    """Maintain the table of open missing-value alerts.

    An alert opens when an upload has at least ``min_rows`` rows and a ``watched`` column is missing in at least
    ``missing_pct`` percent of them. An upload may span several batches. It is re-evaluated on its cumulative counts
    each time, so an alert closes if later rows bring the rate below the threshold.
    """
    alerts_table = VersionedTable(
        stream.sparkSession, f"{output_folder}/open_alerts", ALERT_SCHEMA
    )

    @computed_once
    def update_alerts(upload_counts_df: DataFrame, batch_id: int) -> None:
        triggered_df = (
            upload_counts_df.filter(F.col("total_rows") >= min_rows)
            .unpivot(
                ["upload_id", "total_rows"],
                list(watched),
                "column_name",
                "missing_rows",
            )
            .filter(F.col("missing_rows") * 100 >= F.col("total_rows") * missing_pct)
        )
        unchanged_df = alerts_table.read().join(
            upload_counts_df.hint("merge"), "upload_id", "anti"
        )
        alerts_table.publish(
            unchanged_df.unionByName(triggered_df), batch_name(batch_id)
        )

    upload_counts_stream = stream.groupBy("upload_id").agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(is_missing(F.col(name))).alias(name) for name in watched),
    )
    run_available_now(
        upload_counts_stream, update_alerts, output_folder, "update", large_state=True
    )
    return alerts_table
