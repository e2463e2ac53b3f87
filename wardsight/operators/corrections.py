"""Resolve late-arriving corrections against stored encounters.

The correction with the latest ``changed_at`` takes precedence, with ties broken by the highest id; arrival order is
ignored. A withdrawn encounter is kept as a tombstone so that an older correction can't restore it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsight import schemas
from wardsight.operators.cleaning import clean_visit_counts
from wardsight.operators.joins import LookupTable
from wardsight.schemas import KPI_COLUMNS

CORRECTED_COLUMNS = (
    "encounter_id",
    *KPI_COLUMNS,
    "correction_id",
    "changed_at",
    "withdrawn",
)
CORRECTED_SCHEMA = StructType([schemas.CORRECTIONS[name] for name in CORRECTED_COLUMNS])


def to_corrected_schema(encounters: DataFrame) -> DataFrame:
    """Convert uncorrected encounters to ``CORRECTED_SCHEMA``."""
    return encounters.select(
        "encounter_id", *KPI_COLUMNS, F.lit(False).alias("withdrawn")
    ).to(CORRECTED_SCHEMA)


def _correction_struct() -> Column:
    """Return the correction as a struct that sorts by precedence, or null for an uncorrected row."""
    correction = F.struct("changed_at", "correction_id", "withdrawn", *KPI_COLUMNS)
    return F.when(F.col("correction_id").isNotNull(), correction)


def get_latest_corrections(corrections: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest correction for each encounter, plus any extra aggregates over all of its corrections."""
    latest = corrections.groupBy("encounter_id").agg(
        F.max(_correction_struct()).alias("winner"), *extra_aggs
    )
    return latest.select("*", "winner.*").drop("winner")


def get_effective_corrections(corrections: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each encounter's latest correction if it is newer than all of the encounter's stored rows.

    ``replaces`` is the id of the currently applied correction, if any, and ``was_present`` indicates whether the
    encounter was stored and not withdrawn. ``stored`` may include superseded rows.
    """
    is_stored = F.col("is_stored")
    applied = F.col("applied")
    return (
        corrections.select(*CORRECTED_COLUMNS, F.lit(False).alias("is_stored"))
        .unionByName(stored.withColumn("is_stored", F.lit(True)))
        .groupBy("encounter_id")
        .agg(
            F.max(_correction_struct()).alias("winner"),
            F.max(F.when(is_stored, _correction_struct())).alias("applied"),
            F.bool_or(is_stored).alias("is_stored"),
        )
        .filter(~applied["correction_id"].eqNullSafe(F.col("winner.correction_id")))
        .select(
            "encounter_id",
            "winner.*",
            applied["correction_id"].alias("replaces"),
            F.coalesce(~applied["withdrawn"], is_stored).alias("was_present"),
        )
    )


def build_change_count_aggregates() -> dict[str, Column]:
    """Build aggregates that count encounters by change type in the output of :func:`get_effective_corrections`."""
    withdrawn = F.col("withdrawn")
    was_present = F.col("was_present")
    return {
        "inserted": F.count_if(~withdrawn & ~was_present),
        "updated": F.count_if(~withdrawn & was_present),
        "withdrawn": F.count_if(withdrawn & was_present),
        "already_absent": F.count_if(withdrawn & ~was_present),
    }


def compute_visit_count_delta(effective: LookupTable, stored: DataFrame) -> DataFrame:
    """Compute the visit count delta for :func:`get_effective_corrections`: +1 per new visit, -1 per replaced visit."""
    replaced = effective.join(stored, "inner", ["replaces"]).filter(
        F.col("correction_id").eqNullSafe(F.col("replaces"))
    )
    additions, retractions = (
        df.filter(~F.col("withdrawn")).select(
            *KPI_COLUMNS, F.lit(delta).alias("visits")
        )
        for df, delta in [(effective.rows, 1), (replaced, -1)]
    )
    return clean_visit_counts(additions.unionByName(retractions))
