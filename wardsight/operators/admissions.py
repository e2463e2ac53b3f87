"""Visit counts by admission type and by label in the editable code mappings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.functions.measures import total
from wardsight.functions.values import (
    admission_label,
    is_readmitted_within_30_days,
    parse_integer,
)
from wardsight.operators.joins import broadcast_if_small
from wardsight.schemas import CODE_COLUMNS
from wardsight.settings import ADMISSION_LABELS, DEFAULTS, OTHER


def summarise_admission_codes(
    encounters: DataFrame, labels: Mapping[int, str] = ADMISSION_LABELS
) -> DataFrame:
    """Return each raw admission type value with its parsed code, label, visit count and lowest encounter id."""
    return (
        encounters.groupBy(F.col("admission_type_id").alias("raw_value"))
        .agg(
            F.count("*").alias("total_visits"),
            F.min("encounter_id").alias("first_encounter_id"),
        )
        .withColumns(
            {
                "parsed_code": parse_integer("raw_value"),
                "admission_type": admission_label("raw_value", labels),
            }
        )
    )


def count_visits_by_label(
    encounters: DataFrame, labels: Mapping[int, str] = ADMISSION_LABELS
) -> DataFrame:
    """Count visits per admission label. Unlabelled codes are grouped under null so the totals reconcile."""
    codes = summarise_admission_codes(encounters, labels)
    return codes.groupBy("admission_type").agg(
        total("total_visits").alias("total_visits")
    )


def bucket_rare_labels(
    volumes: DataFrame, label_col: str, min_visits: int, within: Sequence[str] = ()
) -> DataFrame:
    """Merge labels with fewer than ``min_visits`` into ``Other``. All non-key columns are summed."""
    count_cols = [
        name for name in volumes.columns if name != label_col and name not in within
    ]
    bucket = F.when(F.col("total_visits") >= min_visits, F.col(label_col)).otherwise(
        OTHER
    )
    return volumes.groupBy(*within, bucket.alias(label_col)).agg(
        *(total(name).alias(name) for name in count_cols)
    )


def build_bucketed_volume(
    volumes: DataFrame, min_visits: int = DEFAULTS.min_label_visits
) -> DataFrame:
    """Build the curated admission table by bucketing rare labels in the output of :func:`count_visits_by_label`."""
    bucketed = bucket_rare_labels(volumes, "admission_type", min_visits)
    return bucketed.withColumnRenamed("admission_type", "admission_type_bucketed")


def find_unlabelled_codes(
    encounters: DataFrame, labels: Mapping[int, str] = ADMISSION_LABELS
) -> DataFrame:
    """Return unlabelled raw admission type values with a reason: ``missing``, ``unreadable`` or ``unmapped``."""
    reason = (
        F.when(F.col("raw_value").isNull(), "missing")
        .when(F.col("parsed_code").isNull(), "unreadable")
        .otherwise("unmapped")
    )
    return (
        summarise_admission_codes(encounters, labels)
        .filter(F.col("admission_type").isNull())
        .select(
            "raw_value",
            "parsed_code",
            reason.alias("reason"),
            "total_visits",
            "first_encounter_id",
        )
    )


def count_visits_by_mapping(
    encounters: DataFrame,
    code_labels: DataFrame,
    min_visits: int = DEFAULTS.min_label_visits,
) -> DataFrame:
    """Count visits and 30-day readmissions per label, for every stored version of each code column's mapping.

    Encounters are pre-aggregated by code in a single pass, so only the counts are joined to the mappings.
    """
    mapping_keys = ["code_column", "mapping_version"]
    labels = code_labels.filter(F.col("code_column").isin(*CODE_COLUMNS))
    sum_exprs = [
        total(name).alias(name) for name in ("total_visits", "readmit_30_day_count")
    ]
    label_counts = (
        encounters.groupBy(*CODE_COLUMNS)
        .agg(
            F.count("*").alias("total_visits"),
            F.count_if(is_readmitted_within_30_days()).alias("readmit_30_day_count"),
        )
        .unpivot(
            ["total_visits", "readmit_30_day_count"],
            list(CODE_COLUMNS),
            "code_column",
            "code_text",
        )
        .groupBy(
            "code_column", parse_integer("code_text").cast("long").alias("code_value")
        )
        .agg(*sum_exprs)
        .join(broadcast_if_small(labels.select(mapping_keys).distinct()), "code_column")
        .join(broadcast_if_small(labels), [*mapping_keys, "code_value"], "left")
        .groupBy(*mapping_keys, "code_label")
        .agg(*sum_exprs)
    )
    return bucket_rare_labels(
        label_counts, "code_label", min_visits, within=mapping_keys
    )
