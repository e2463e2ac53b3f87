"""Incrementally refresh curated tables from a stream.

Only counts are kept as state between batches. Minimum sizes, rates and scores are applied to the totals afterwards.
There is no watermark, so late-arriving rows are always counted.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from wardsight.functions.periods import period_start
from wardsight.functions.values import admission_label, is_readmitted_within_30_days
from wardsight.jobs.curated import COHORT_COUNTS_TABLE
from wardsight.operators.cleaning import clean_visit_counts
from wardsight.operators.cohorts import (
    COHORT_COUNT_SCHEMA,
    aggregate_cohort_counts,
    build_risk_profile,
    sum_by_cohort,
)
from wardsight.operators.departments import (
    compute_department_metrics,
    with_efficiency_score,
)
from wardsight.operators.enrichment import DETAIL_COLUMNS
from wardsight.operators.joins import prefilter_by_batch_keys
from wardsight.schemas import CURATED_TABLES, DEPARTMENT_TABLE, RISK_TABLE, struct_of
from wardsight.settings import DEFAULTS, KpiSettings
from wardsight.sources.key_blocks import ENCOUNTER_BLOCKS
from wardsight.sources.versioned_table import VersionedTable
from wardsight.sources.workspace import materialize
from wardsight.streaming.batch_folders import BatchPartitionedTable, BlockedBatches
from wardsight.streaming.runner import (
    batch_name,
    computed_once,
    run_available_now,
    running,
)

# Called after each batch, including replayed ones, with the published tables keyed by name.
PublishCallback = Callable[[Mapping[str, VersionedTable]], None]

WEEKLY_SCHEMA = struct_of(
    week_start=DateType(),
    admission_type=StringType(),
    total_visits=LongType(),
    late_visits=LongType(),
    readmit_30_day_count=LongType(),
)


def refresh_departments(
    stream: DataFrame,
    output_folder: str,
    settings: KpiSettings = DEFAULTS,
    announce: PublishCallback | None = None,
) -> VersionedTable:
    """Publish the cumulative department table after each batch of raw or cleaned rows.

    Departments are free text, so their cardinality grows with the data. Each batch therefore emits only the changed
    departments that meet the minimum visit count; the others keep their published metrics. All are then rescored.
    """
    table = VersionedTable(
        stream.sparkSession,
        f"{output_folder}/{DEPARTMENT_TABLE}",
        CURATED_TABLES[DEPARTMENT_TABLE],
    )

    @computed_once
    def publish_batch(changed_df: DataFrame, batch_id: int) -> None:
        unchanged_df = (
            table.read()
            .select(changed_df.columns)
            .join(changed_df.hint("merge"), "medical_specialty", "anti")
        )
        metrics_df = materialize(unchanged_df.unionByName(changed_df))
        table.publish(
            with_efficiency_score(metrics_df, settings.stay_weight),
            batch_name(batch_id),
        )
        if announce:
            announce({DEPARTMENT_TABLE: table})

    metrics_stream = compute_department_metrics(
        clean_visit_counts(stream.withColumn("visits", F.lit(1))),
        settings.min_department_visits,
    )
    run_available_now(
        metrics_stream, publish_batch, output_folder, "update", large_state=True
    )
    return table


def refresh_risk_profile(
    stream: DataFrame,
    raw: DataFrame,
    output_folder: str,
    settings: KpiSettings = DEFAULTS,
    announce: PublishCallback | None = None,
) -> VersionedTable:
    """Enrich each batch of cleaned rows from the raw layer and publish the cumulative risk profile.

    ``raw`` may be a static or streaming DataFrame. Its enrichment columns are partitioned by encounter id block
    once, so a batch reads only the blocks containing its ids.
    """
    spark = stream.sparkSession
    details_df = raw.select("encounter_id", *DETAIL_COLUMNS)
    details_table = BlockedBatches.copy_of(
        details_df, f"{output_folder}/_raw_details", ENCOUNTER_BLOCKS
    )
    counts_table = VersionedTable(
        spark, f"{output_folder}/_cohort_tally", COHORT_COUNT_SCHEMA
    )
    risk_table = VersionedTable(
        spark, f"{output_folder}/{RISK_TABLE}", CURATED_TABLES[RISK_TABLE]
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = aggregate_cohort_counts(
            batch_df,
            prefilter_by_batch_keys(
                details_table.near(batch_df), batch_df, "encounter_id"
            ),
        )
        counts_table.publish(
            sum_by_cohort(counts_table.read().unionByName(batch_counts_df)),
            batch_name(batch_id),
        )
        risk_table.publish(
            build_risk_profile(counts_table.read(), settings.min_cohort_visits),
            batch_name(batch_id),
        )
        if announce:
            announce({RISK_TABLE: risk_table, COHORT_COUNTS_TABLE: counts_table})

    run_available_now(
        stream.select("encounter_id", "readmitted"), publish_batch, output_folder
    )
    return risk_table


def refresh_weekly_volume(
    stream: DataFrame,
    output_folder: str,
    settings: KpiSettings = DEFAULTS,
    late_after_days: int = 14,
) -> tuple[VersionedTable, BatchPartitionedTable]:
    """Maintain visit counts by discharge week and admission type, and quarantine raw rows with no discharge time.

    Returns the weekly table and the quarantine table. Streaming state holds one row per week and admission type.
    """
    spark = stream.sparkSession
    weekly_table = VersionedTable(
        spark, f"{output_folder}/weekly_volume", WEEKLY_SCHEMA
    )
    quarantine_table = BatchPartitionedTable(
        spark, f"{output_folder}/undated", stream.schema
    )
    is_late = F.col("landed_at") > F.col("discharged_at") + F.make_dt_interval(
        F.lit(late_after_days)
    )
    admission_type = admission_label(labels=settings.admission_labels)
    weekly_counts_stream = (
        stream.filter(F.col("discharged_at").isNotNull())
        .groupBy(
            period_start("discharged_at", "week").alias("week_start"),
            admission_type.alias("admission_type"),
        )
        .agg(
            F.count("*").alias("total_visits"),
            F.count_if(is_late).alias("late_visits"),
            F.count_if(is_readmitted_within_30_days()).alias("readmit_30_day_count"),
        )
    )

    @computed_once
    def publish_batch(totals_df: DataFrame, batch_id: int) -> None:
        weekly_table.publish(totals_df, batch_name(batch_id))

    with running(
        stream.filter(F.col("discharged_at").isNull()),
        quarantine_table.append,
        quarantine_table.location,
    ):
        run_available_now(
            weekly_counts_stream, publish_batch, output_folder, "complete"
        )
    return weekly_table, quarantine_table
