"""Patient-level metrics. Encounter ids increase over time, so they are used to order a patient's stays.

The data can be heavily skewed towards one patient number. These functions therefore aggregate in stages, first by
stay and then by patient, and never collect all of a patient's rows in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.functions.measures import percentage
from wardsight.functions.periods import admission_day
from wardsight.functions.values import department, is_readmitted_within_30_days
from wardsight.operators.enrichment import enrich, get_latest_records
from wardsight.operators.joins import broadcast_if_small
from wardsight.operators.ordering import Sequences
from wardsight.settings import NOT_READMITTED, READMITTED_EARLY, READMITTED_LATE
from wardsight.sources.workspace import materialize, staged


def get_patient_stays(encounters: DataFrame) -> DataFrame:
    """Deduplicate encounters to one row per non-null patient number and encounter id.

    Each stay takes the minimum department name and is flagged if any of its rows records a 30-day readmission.
    """
    return (
        encounters.filter(
            F.col("patient_nbr").isNotNull() & F.col("encounter_id").isNotNull()
        )
        .groupBy("patient_nbr", "encounter_id")
        .agg(
            F.bool_or(is_readmitted_within_30_days()).alias("is_readmitted"),
            F.min(department()).alias("department"),
        )
    )


def count_stays_per_patient(encounters: DataFrame) -> DataFrame:
    """Return the distribution of stays per patient, with patient, stay and 30-day readmission counts."""
    return (
        get_patient_stays(encounters)
        .groupBy("patient_nbr")
        .agg(
            F.count("*").alias("stays_per_patient"),
            F.count_if("is_readmitted").alias("readmitted_stays"),
        )
        .groupBy("stays_per_patient")
        .agg(
            F.count("*").alias("patients"),
            F.sum("stays_per_patient").alias("total_stays"),
            F.sum("readmitted_stays").alias("readmitted_stays"),
        )
    )


def compute_first_stay_readmission(encounters: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the 30-day readmission rate by age using first stays only, so each patient is counted once."""
    first_id = F.min("encounter_id")
    first_readmitted_id = F.min(
        F.when(is_readmitted_within_30_days(), F.col("encounter_id"))
    )
    first_stays = materialize(
        encounters.filter(
            F.col("patient_nbr").isNotNull() & F.col("encounter_id").isNotNull()
        )
        .groupBy("patient_nbr")
        .agg(
            first_id.alias("encounter_id"),
            first_id.eqNullSafe(first_readmitted_id).alias("is_readmitted"),
        )
        .drop("patient_nbr")
    )
    return (
        enrich(first_stays, raw)
        .groupBy("age")
        .agg(
            F.count("*").alias("patients"),
            F.count_if("is_readmitted").alias("readmitted_patients"),
        )
        .withColumn(
            "readmit_30_day_rate_pct", percentage("readmitted_patients", "patients")
        )
    )


def find_patients_in_cohorts(
    encounters: DataFrame, raw: DataFrame, ranked_cohorts: DataFrame
) -> DataFrame:
    """Return the patients whose latest stay is in one of the ranked cohorts, with that cohort's rank and rate."""
    latest_stays = materialize(
        get_patient_stays(encounters)
        .groupBy("patient_nbr")
        .agg(
            F.max("encounter_id").alias("encounter_id"),
            F.count("*").alias("total_stays"),
        )
    )
    # Use a struct as the join key so that cohorts with a null age still match.
    cohort_key = F.struct("age", "insulin").alias("cohort")
    cohorts = ranked_cohorts.select(
        cohort_key,
        F.col("place").alias("cohort_place"),
        F.col("readmit_30_day_rate_pct").alias("cohort_rate_pct"),
    )
    return (
        enrich(latest_stays, raw)
        .select("*", cohort_key)
        .join(broadcast_if_small(cohorts), "cohort")
        .select(
            "patient_nbr",
            "encounter_id",
            "age",
            "insulin",
            "cohort_place",
            "cohort_rate_pct",
            "total_stays",
        )
    )


def compute_readmission_flows(encounters: DataFrame) -> DataFrame:
    """Count department-to-department transitions after stays flagged with a 30-day readmission.

    ``to_department`` is null if the patient has no subsequent stay.
    """
    sequences = Sequences.balanced_for(encounters, "patient_nbr", "encounter_id")
    flows = materialize(
        sequences.with_next(
            get_patient_stays(encounters), "department", "to_department"
        )
        .filter("is_readmitted")
        .groupBy(F.col("department").alias("from_department"), "to_department")
        .agg(F.count("*").alias("flagged_visits"))
    )
    outflows = flows.groupBy("from_department").agg(
        F.sum("flagged_visits").alias("outflow")
    )
    flow_share = F.col("flagged_visits") / F.col("outflow")
    joined = flows.join(broadcast_if_small(outflows), "from_department")
    return joined.select(*flows.columns, flow_share.alias("flow_share"))


def audit_outcomes(raw: DataFrame, window_days: int = 30) -> DataFrame:
    """Count stays by recorded outcome and by the outcome derived from the patient's next admission date.

    Outcomes are self-reported by the hospitals, and every readmission rate depends on them. ``overlap`` means the
    next admission precedes the discharge, which suggests a patient number shared by several people. No outcome can
    be derived if a date is missing (``undated``), or if there is no next stay yet and the discharge is less than
    ``window_days`` before the latest one in the data (``too_recent``). Stays with a null patient number are excluded.
    """
    stays = (
        get_latest_records(
            raw, "patient_nbr", "discharged_at", "time_in_hospital", "readmitted"
        )
        .withColumns(
            {
                "admitted_on": admission_day(),
                "discharged_on": F.col("discharged_at").cast("date"),
            }
        )
        .select(
            "patient_nbr", "encounter_id", "admitted_on", "discharged_on", "readmitted"
        )
    )
    gap_days = F.date_diff("next_stay.admitted_on", "discharged_on")
    with staged(stays) as staged_stays:
        days_since_discharge = F.date_diff(
            staged_stays.agg(F.max("discharged_on")).scalar(), "discharged_on"
        )
        is_last_stay = F.col("next_stay").isNull()
        observed_outcome = (
            F.when(is_last_stay & (days_since_discharge >= window_days), NOT_READMITTED)
            .when(is_last_stay & (days_since_discharge < window_days), "too_recent")
            .when(gap_days.isNull(), "undated")
            .when(gap_days < 0, "overlap")
            .when(gap_days <= window_days, READMITTED_EARLY)
            .otherwise(READMITTED_LATE)
        )
        # Wrap the admission date in a struct to distinguish a null date from having no next stay.
        valid_stays = staged_stays.filter(F.col("patient_nbr").isNotNull()).withColumn(
            "stay", F.struct("admitted_on")
        )
        return materialize(
            Sequences.balanced_for(valid_stays, "patient_nbr", "encounter_id")
            .with_next(valid_stays, "stay", "next_stay")
            .withColumn("observed_outcome", observed_outcome)
            .groupBy(F.col("readmitted").alias("recorded_outcome"), "observed_outcome")
            .agg(
                F.count("*").alias("stay_count"), F.avg(gap_days).alias("avg_gap_days")
            )
        )
