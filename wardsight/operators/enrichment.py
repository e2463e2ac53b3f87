"""Enrichment of the cleaned layer with the age and insulin columns from the raw layer.

The raw layer contains duplicate encounter ids, so it is deduplicated before every join to avoid fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.functions.values import is_readmitted, is_readmitted_within_30_days
from wardsight.operators.joins import lookup_join
from wardsight.settings import UNKNOWN

# Raw columns read during enrichment, in addition to the join key.
DETAIL_COLUMNS = ("landed_at", "age", "insulin")


def get_latest_records(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each encounter's latest record by ``landed_at``, plus its ``raw_rows`` count.

    Ties are broken by the greatest values in column order, so the result does not depend on row order.
    """
    return (
        raw.groupBy("encounter_id")
        .agg(
            F.count("*").alias("raw_rows"),
            F.max(F.struct("landed_at", *columns)).alias("last"),
        )
        .select("encounter_id", "raw_rows", *(f"last.{name}" for name in columns))
    )


def get_raw_details(raw: DataFrame) -> DataFrame:
    """Return the trimmed age and insulin of each encounter, deduplicated with :func:`get_latest_records`."""
    return get_latest_records(raw, "age", "insulin").withColumns(
        {"age": F.trim("age"), "insulin": F.trim("insulin")}
    )


def enrich(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Add ``age``, ``insulin`` and ``matched`` to each row. Unmatched rows get a null age and ``Unknown`` insulin."""
    return (
        lookup_join(rows, get_raw_details(raw), "encounter_id")
        .select(
            *rows.columns,
            "age",
            "insulin",
            F.col("raw_rows").isNotNull().alias("matched"),
        )
        .fillna({"insulin": UNKNOWN})
    )


def join_layers(encounters: DataFrame, raw: DataFrame, how: str = "left") -> DataFrame:
    """Join the cleaned layer's visit and readmission counts per encounter id to :func:`get_raw_details`.

    This is cheaper than :func:`enrich` for computing totals: each side is partially aggregated by id before its only
    shuffle, which the join reuses, so hot keys need no skew handling. ``how="full"`` also keeps ids that exist only
    in the raw layer.
    """
    visit_counts = encounters.groupBy("encounter_id").agg(
        F.count("*").alias("visits"),
        F.count_if(is_readmitted_within_30_days()).alias("readmit_30_day_count"),
        F.count_if(is_readmitted()).alias("any_readmit_count"),
    )
    return visit_counts.join(
        get_raw_details(raw).hint("merge"), "encounter_id", how
    ).fillna({"insulin": UNKNOWN})
