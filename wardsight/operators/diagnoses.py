"""Readmission rates by primary diagnosis, a high-cardinality column that is dropped from the cleaned layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.functions.measures import rate_pct
from wardsight.functions.values import is_readmitted_within_30_days
from wardsight.operators.admissions import bucket_rare_labels
from wardsight.operators.enrichment import get_latest_records
from wardsight.settings import DEFAULTS, UNKNOWN

# ICD-9 format: a V or E prefix for supplementary codes, a category of up to three digits and an optional subcategory.
_DIAGNOSIS_CODE_PATTERN = r"\A *([VEve]?)([0-9]{1,3})(?:\.[0-9]*)? *\z"


def diagnosis_category(col_name: str = "diag_1") -> Column:
    """Extract the ICD-9 category (the part before the decimal point), or ``Unknown`` if the code is invalid.

    Exports often drop leading zeros, so the number is zero-padded to three digits, or two for V codes.
    """
    prefix, digits = (
        F.upper(F.regexp_extract(col_name, _DIAGNOSIS_CODE_PATTERN, group))
        for group in (1, 2)
    )
    code_format = F.when(prefix == "V", "%s%02d").otherwise("%s%03d")
    return F.when(
        digits != "", F.printf(code_format, prefix, digits.try_cast("int"))
    ).otherwise(UNKNOWN)


def compute_readmission_by_category(
    raw: DataFrame, min_visits: int = DEFAULTS.min_cohort_visits
) -> DataFrame:
    """Compute the visit count and 30-day readmission rate per diagnosis category.

    Uses the latest record of each encounter. Rare categories are grouped into ``Other``.
    """
    category_counts = (
        get_latest_records(raw, "diag_1", "readmitted")
        .groupBy(diagnosis_category().alias("diagnosis"))
        .agg(
            F.count("*").alias("total_visits"),
            F.count_if(is_readmitted_within_30_days()).alias("readmit_30_day_count"),
        )
    )
    bucketed_counts = bucket_rare_labels(category_counts, "diagnosis", min_visits)
    return bucketed_counts.withColumn(
        "readmit_30_day_rate_pct", rate_pct("readmit_30_day_count", "total_visits")
    )
