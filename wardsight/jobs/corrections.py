"""Merge correction batches into the stored encounters and incrementally update the department table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.operators.cleaning import (
    VISIT_COUNT_SCHEMA,
    compact_visit_counts,
    aggregate_visit_counts,
)
from wardsight.operators.corrections import (
    CORRECTED_SCHEMA,
    build_change_count_aggregates,
    get_effective_corrections,
    compute_visit_count_delta,
    to_corrected_schema,
)
from wardsight.operators.departments import department_scorecard
from wardsight.operators.joins import KeySet, LookupTable
from wardsight.schemas import CURATED_TABLES, DEPARTMENT_TABLE, KPI_COLUMNS
from wardsight.settings import DEFAULTS, KpiSettings
from wardsight.sources.key_blocks import ENCOUNTER_BLOCKS
from wardsight.sources.keyed_table import KeyedTable
from wardsight.sources.tables import replace_folder
from wardsight.sources.versioned_table import VersionedTable
from wardsight.sources.workspace import materialize


class CorrectedEncounters:
    """The KPI columns of the cleaned layer, stored in a keyed table that supports upserting corrections.

    Merges are idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, CORRECTED_SCHEMA, ENCOUNTER_BLOCKS)

    def load(self, encounters: DataFrame) -> None:
        """Run a full load from uncorrected encounters."""
        self.table.load(to_corrected_schema(encounters))

    def prepare(self, corrections: DataFrame) -> tuple[LookupTable, DataFrame]:
        """Return the batch's corrections, excluding no-ops, and the existing rows for its encounter IDs."""
        existing_df = materialize(
            self.table.read_unresolved(KeySet(corrections, "encounter_id"))
        )
        return (
            LookupTable(
                get_effective_corrections(corrections, existing_df),
                "encounter_id",
                **build_change_count_aggregates(),
            ),
            existing_df,
        )

    def apply(self, changes: LookupTable) -> dict:
        """Upsert the changes from :meth:`prepare` in one commit. Return inserted, updated and withdrawn ID counts."""
        if any(changes.facts.values()):
            self.table.upsert(changes.rows, **changes.facts)
        return changes.facts

    def merge(self, corrections: DataFrame) -> dict:
        """Apply a batch of corrections and return the change counts, which are also recorded in the commit log."""
        changes, _ = self.prepare(corrections)
        return self.apply(changes)

    def read(self) -> DataFrame:
        """Read all encounters that are not withdrawn. ``correction_id`` is null for rows that were never corrected."""
        return (
            self.table.read()
            .filter(~F.col("withdrawn"))
            .select("encounter_id", *KPI_COLUMNS, "correction_id")
        )


class IncrementalDepartments:
    """The department table, updated incrementally from the encounters changed by each correction batch.

    Each encounter commit has a snapshot of visit counts. The snapshot is written first and takes effect only once
    the commit exists, so the two stay consistent if a run is interrupted at any point.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: KpiSettings = DEFAULTS
    ):
        self.encounters = CorrectedEncounters(spark, f"{folder}/encounters")
        self.departments = VersionedTable(
            spark, f"{folder}/{DEPARTMENT_TABLE}", CURATED_TABLES[DEPARTMENT_TABLE]
        )
        self._spark = spark
        self._folder = folder
        self._settings = settings

    def _commit_name(self, ahead: int = 0) -> str:
        return f"{len(self.encounters.table.commits()) + ahead:010d}"

    def _tally(self) -> DataFrame:
        return self._spark.read.schema(VISIT_COUNT_SCHEMA).parquet(
            f"{self._folder}/tallies/{self._commit_name()}"
        )

    def _prepare_tally(self, visit_counts: DataFrame) -> None:
        replace_folder(
            compact_visit_counts(visit_counts),
            f"{self._folder}/tallies/{self._commit_name(ahead=1)}",
        )

    def _publish(self) -> None:
        self.departments.publish(
            department_scorecard(self._tally(), self._settings), self._commit_name()
        )

    def is_loaded(self) -> bool:
        """Check whether the initial load of encounters has been committed."""
        return bool(self.encounters.table.commits())

    def load(self, encounters: DataFrame) -> None:
        """Run a full load from uncorrected encounters. This is the only step that aggregates all of them."""
        self._prepare_tally(aggregate_visit_counts(encounters))
        self.encounters.load(encounters)
        self._publish()

    def refresh(self, corrections: DataFrame) -> dict:
        """Apply a batch of corrections and publish the department table. A replayed batch publishes nothing."""
        changes, existing_df = self.encounters.prepare(corrections)
        self._prepare_tally(
            self._tally().unionByName(compute_visit_count_delta(changes, existing_df))
        )
        counts = self.encounters.apply(changes)
        self._publish()
        return counts
