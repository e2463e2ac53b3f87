"""Cross-layer reconciliation: lookup join coverage and records that are missing or changed in the cleaned layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.functions.measures import total
from wardsight.operators.admissions import summarise_admission_codes
from wardsight.operators.enrichment import join_layers
from wardsight.schemas import CLEANED_COLUMNS


def _summarise_join_coverage(
    key_counts: DataFrame,
    lookup_name: str,
    join_key: str,
    count_column: str,
    match_count: Column,
) -> DataFrame:
    """Summarise join coverage from per-key row and match counts. ``match_count`` is null for unmatched keys."""
    return key_counts.agg(
        F.lit(lookup_name).alias("lookup_name"),
        total(count_column).alias("input_rows"),
        total(count_column, F.col(join_key).isNull()).alias("null_key_rows"),
        total(count_column, match_count.isNotNull()).alias("matched_rows"),
        total(count_column, F.col(join_key).isNotNull() & match_count.isNull()).alias(
            "unmatched_rows"
        ),
        total(F.col(count_column) * (match_count - 1)).alias("surplus_rows"),
    ).withColumn("matched_share", F.try_divide("matched_rows", "input_rows"))


def compute_admission_coverage(encounters: DataFrame) -> DataFrame:
    """Return a one-row summary of how many encounters match an admission label."""
    match_count = F.when(F.col("admission_type").isNotNull(), 1)
    return _summarise_join_coverage(
        summarise_admission_codes(encounters),
        "admission_type",
        "parsed_code",
        "total_visits",
        match_count,
    )


def compute_enrichment_coverage(encounters: DataFrame, raw: DataFrame) -> DataFrame:
    """Return a one-row summary of how many encounters match a raw record and how many rows join fan-out would add."""
    return _summarise_join_coverage(
        join_layers(encounters, raw),
        "raw_enrichment",
        "encounter_id",
        "visits",
        F.col("raw_rows"),
    )


def find_layer_differences(encounters: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the encounter ids whose distinct records differ between the layers, ignoring duplicate counts.

    The layers are unioned and grouped by record and then by id, which avoids join fan-out on duplicate keys.
    """

    def with_source_flag(layer: DataFrame, is_raw: bool) -> DataFrame:
        return layer.select(*CLEANED_COLUMNS, F.lit(is_raw).alias("is_raw"))

    status = (
        F.when(F.col("cleaned_rows") == 0, "raw_only")
        .when(F.col("raw_rows") == 0, "cleaned_only")
        .otherwise("different")
    )
    counts_by_id = (
        with_source_flag(raw, True)
        .unionByName(with_source_flag(encounters, False))
        .filter(F.col("encounter_id").isNotNull())
        .groupBy(*CLEANED_COLUMNS)
        .agg(
            F.count_if("is_raw").alias("raw_copies"),
            F.count_if(~F.col("is_raw")).alias("cleaned_copies"),
        )
        .groupBy("encounter_id")
        .agg(
            total("raw_copies").alias("raw_rows"),
            total("cleaned_copies").alias("cleaned_rows"),
            F.count_if(F.col("cleaned_copies") == 0).alias("raw_only_records"),
            F.count_if(F.col("raw_copies") == 0).alias("cleaned_only_records"),
        )
    )
    mismatches = counts_by_id.filter(
        F.col("raw_only_records") + F.col("cleaned_only_records") > 0
    )
    return mismatches.select(
        "encounter_id", status.alias("status"), *counts_by_id.columns[1:]
    )
