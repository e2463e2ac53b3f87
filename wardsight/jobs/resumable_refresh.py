"""A refresh of the curated tables that can resume after an interruption."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.functions.measures import total
from wardsight.jobs.curated import COHORT_COUNTS_TABLE
from wardsight.operators.admissions import build_bucketed_volume, count_visits_by_label
from wardsight.operators.cleaning import aggregate_visit_counts
from wardsight.operators.cohorts import (
    aggregate_cohort_counts,
    compute_readmission_rate_by,
    build_risk_profile,
)
from wardsight.operators.departments import department_scorecard, stay_by_department
from wardsight.operators.joins import union_by_name
from wardsight.schemas import (
    ADMISSION_TABLE,
    AGE_TABLE,
    CURATED_TABLES,
    DEPARTMENT_TABLE,
    RISK_TABLE,
    STAY_TABLE,
)
from wardsight.settings import DEFAULTS, KpiSettings
from wardsight.sources.journal import CommitLog
from wardsight.sources.versioned_table import VersionedTable
from wardsight.sources.workspace import materialize

TableBuilders = Mapping[str, Callable[[], DataFrame]]


def make_curated_builders(
    encounters: DataFrame, raw: DataFrame, settings: KpiSettings = DEFAULTS
) -> TableBuilders:
    """Return builders for the curated tables and cohort counts. Shared aggregates are computed lazily, once."""
    volumes = count_visits_by_label(encounters, settings.admission_labels)
    get_visit_counts = cache(lambda: materialize(aggregate_visit_counts(encounters)))
    get_cohort_counts = cache(
        lambda: materialize(aggregate_cohort_counts(encounters, raw))
    )
    return {
        STAY_TABLE: lambda: stay_by_department(get_visit_counts()),
        ADMISSION_TABLE: lambda: build_bucketed_volume(
            volumes, settings.min_label_visits
        ),
        DEPARTMENT_TABLE: lambda: department_scorecard(get_visit_counts(), settings),
        RISK_TABLE: lambda: build_risk_profile(
            get_cohort_counts(), settings.min_cohort_visits
        ),
        AGE_TABLE: lambda: compute_readmission_rate_by(get_cohort_counts(), "age"),
        COHORT_COUNTS_TABLE: get_cohort_counts,
    }


class ResumableRefresh:
    """A single refresh of the versioned curated tables, identified by ``refresh_id`` (for example, its date).

    A table is complete once its version for this refresh is published. Until then, readers see the previous version,
    and the next attempt uses the table's commit log to detect that it is still pending.
    """

    def __init__(self, spark: SparkSession, folder: str, refresh_id: str):
        self.refresh_id = refresh_id
        self.tables = {
            name: VersionedTable(spark, f"{folder}/{name}", schema)
            for name, schema in CURATED_TABLES.items()
        }
        self._attempts = CommitLog(spark, f"{folder}/_attempts/{refresh_id}")

    def pending(self) -> list[str]:
        """Return the names of the tables not yet published for this refresh."""
        return [
            name
            for name, table in self.tables.items()
            if self.refresh_id not in table.versions()
        ]

    def run(self, builders: TableBuilders) -> list[str]:
        """Make one attempt to write the pending tables, in order, and return their names."""
        pending = self.pending()
        if pending:
            self._attempts.append(pending=pending)
        for name in pending:
            self.tables[name].publish(
                builders[name](), self.refresh_id, attempt=len(self._attempts.records())
            )
        return pending

    def summary(self) -> DataFrame:
        """Return one row per table of a completed refresh, with its stored totals and the attempt that wrote it."""
        return union_by_name(
            self._summarise(name, table) for name, table in self.tables.items()
        )

    def _summarise(self, name: str, table: VersionedTable) -> DataFrame:
        df = table.read(self.refresh_id).withColumnRenamed(
            "total_patients", "total_visits"
        )
        readmit_count = (
            total("readmit_30_day_count")
            if "readmit_30_day_count" in df.columns
            else F.lit(None)
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.lit(table.publication(self.refresh_id)["attempt"]).alias(
                "written_in_attempt"
            ),
            F.count("*").alias("stored_rows"),
            total("total_visits").alias("covered_visits"),
            readmit_count.cast("long").alias("readmit_30_day_count"),
        )
