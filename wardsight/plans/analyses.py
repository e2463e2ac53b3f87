"""Detailed analyses of patients, length of stay and the uncertainty of the published rates."""

from pyspark.sql import DataFrame, SparkSession

from wardsight.jobs.publishing import publish_worklist
from wardsight.operators import (
    case_mix,
    cohorts,
    departments,
    hospitals,
    patients,
    stays,
)
from wardsight.operators.cleaning import aggregate_visit_counts
from wardsight.plans import sql_parts as sql
from wardsight.plans.reports import TOP_INSULIN_RISK_COHORTS_SQL
from wardsight.sources.tables import read_input, read_layers
from wardsight.sources.workspace import work_folder

_PATIENT_STAYS = f"""(
    SELECT patient_nbr, encounter_id, age, insulin, min(department) AS department, {sql.EARLY_READMITS} > 0 AS came_back
    FROM {sql.ENRICHED} WHERE patient_nbr IS NOT NULL AND encounter_id IS NOT NULL
    GROUP BY patient_nbr, encounter_id, age, insulin
)"""


def encounters_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of stays per patient, with readmission counts."""
    return patients.count_stays_per_patient(read_input(spark, data_dir, "encounters"))


ENCOUNTERS_PER_PATIENT_SQL = f"""
SELECT stays_per_patient, count(DISTINCT patient_nbr) AS patients, count(*) AS total_stays,
       count(*) FILTER (came_back) AS readmitted_stays
FROM (SELECT *, count(*) OVER (PARTITION BY patient_nbr) AS stays_per_patient FROM {_PATIENT_STAYS})
GROUP BY stays_per_patient
"""


def first_encounter_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate by age, using only each patient's first stay."""
    return patients.compute_first_stay_readmission(*read_layers(spark, data_dir))


FIRST_ENCOUNTER_READMISSION_SQL = f"""
SELECT age, count(*) AS patients, count(*) FILTER (came_back) AS readmitted_patients,
       readmitted_patients / patients * 100 AS readmit_30_day_rate_pct
FROM (FROM {_PATIENT_STAYS} QUALIFY row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) = 1)
GROUP BY age
"""


def follow_up_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the worklist of patients whose latest stay is in one of the highest-risk cohorts."""
    return publish_worklist(
        *read_layers(spark, data_dir), work_folder(spark, "worklist")
    )


FOLLOW_UP_WORKLIST_SQL = f"""
SELECT patient_nbr, encounter_id, s.age, s.insulin, place AS cohort_place, readmit_30_day_rate_pct AS cohort_rate_pct,
       total_stays
FROM (
    SELECT *, count(*) OVER (PARTITION BY patient_nbr) AS total_stays FROM {_PATIENT_STAYS}
    QUALIFY row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id DESC) = 1
) s
JOIN ({TOP_INSULIN_RISK_COHORTS_SQL}) c ON s.age IS NOT DISTINCT FROM c.age AND s.insulin = c.insulin
"""


def department_return_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 30-day readmissions by discharging department and the department of the patient's next stay."""
    return patients.compute_readmission_flows(read_input(spark, data_dir, "encounters"))


DEPARTMENT_RETURN_FLOWS_SQL = f"""
SELECT department AS from_department, to_department, count(*) AS flagged_visits,
       count(*) / sum(count(*)) OVER (PARTITION BY department) AS flow_share
FROM (
    SELECT *, lead(department) OVER (PARTITION BY patient_nbr ORDER BY encounter_id) AS to_department
    FROM {_PATIENT_STAYS}
)
WHERE came_back GROUP BY department, to_department
"""


def case_mix_adjusted_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected 30-day readmissions per department, adjusting for age and insulin status."""
    return case_mix.compute_standardised_readmissions(
        case_mix.aggregate_readmission_cells(*read_layers(spark, data_dir))
    )


CASE_MIX_ADJUSTED_READMISSIONS_SQL = f"""
SELECT department AS medical_specialty, count(*) AS total_visits, {sql.EARLY_READMITS} AS observed_count,
       sum(cohort_share) AS expected_count, observed_count / nullif(expected_count, 0) AS observed_to_expected,
       observed_to_expected * min(overall_share) * 100 AS adjusted_rate_pct
FROM (
    SELECT *, avg(came_back) OVER (PARTITION BY age, insulin) AS cohort_share, avg(came_back) OVER () AS overall_share
    FROM (SELECT *, CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END AS came_back FROM {sql.ENRICHED})
)
WHERE department <> 'Unknown' GROUP BY department HAVING count(*) >= 200
"""


def department_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rate confidence intervals and flag departments that differ significantly from the benchmark."""
    visit_counts = aggregate_visit_counts(read_input(spark, data_dir, "encounters"))
    return departments.compute_rate_intervals(
        departments.compute_department_metrics(visit_counts)
    )


DEPARTMENT_RATE_INTERVALS_SQL = f"""
SELECT medical_specialty, n AS total_visits, k AS readmit_30_day_count,
       CASE WHEN k = 0 THEN 0 ELSE 100 * (k + z * z / 2 - reach) / (n + z * z) END AS lower_pct,
       100 * (k + z * z / 2 + reach) / (n + z * z) AS upper_pct,
       CASE WHEN lower_pct > 7.9e0 THEN 'above' WHEN upper_pct < 7.9e0 THEN 'below' ELSE 'unclear' END AS verdict
FROM (
    SELECT medical_specialty, total_visits AS n, readmit_30_day_count AS k, 1.96e0 AS z,
           z * sqrt(k * (n - k) / n + z * z / 4) AS reach
    FROM {sql.department_metrics()}
)
"""


def insulin_change_risk_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission risk ratio of an insulin dose change versus no insulin, per age band."""
    return cohorts.compute_dose_change_risk(
        cohorts.aggregate_cohort_counts(*read_layers(spark, data_dir))
    )


INSULIN_CHANGE_RISK_BY_AGE_SQL = f"""
SELECT age, count(*) FILTER (insulin <> 'No') AS changed_visits,
       count(*) FILTER (insulin <> 'No' AND readmitted = '<30') AS changed_readmits,
       count(*) FILTER (insulin = 'No') AS untreated_visits,
       count(*) FILTER (insulin = 'No' AND readmitted = '<30') AS untreated_readmits,
       (changed_readmits / changed_visits) / nullif(untreated_readmits / untreated_visits, 0) AS risk_ratio
FROM {sql.ENRICHED} WHERE insulin IN ('Up', 'Down', 'No')
GROUP BY age HAVING changed_visits >= 30 AND untreated_visits >= 30
"""


def stay_distribution_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact length-of-stay quantiles, bed days and long-stay outlier counts per department."""
    return stays.compute_stay_distribution(
        aggregate_visit_counts(read_input(spark, data_dir, "encounters"))
    )


STAY_DISTRIBUTION_BY_DEPARTMENT_SQL = f"""
SELECT * EXCLUDE (stays),
       len(list_filter(stays, lambda stay: stay > p75_days + 1.5e0 * (p75_days - p25_days))) AS long_stay_count
FROM (
    SELECT department AS medical_specialty, list(stay ORDER BY stay) AS stays, count(*) AS stay_count,
           sum(stay) AS bed_days,
           stays[(stay_count + 3) // 4] AS p25_days, stays[(stay_count + 1) // 2] AS median_days,
           stays[(3 * stay_count + 3) // 4] AS p75_days, stays[(9 * stay_count + 9) // 10] AS p90_days
    FROM {sql.visits()} WHERE stay IS NOT NULL GROUP BY department
)
"""


def trimmed_stay_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trimmed mean length of stay for each eligible department."""
    return stays.compute_trimmed_mean_stays(
        aggregate_visit_counts(read_input(spark, data_dir, "encounters"))
    )


def readmission_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's length of stay and 30-day readmissions with those expected from its case mix."""
    upload_hospitals, hospital_names = (
        read_input(spark, data_dir, name) for name in ("upload_hospitals", "hospitals")
    )
    return hospitals.compute_standardised_hospital_metrics(
        *read_layers(spark, data_dir), upload_hospitals, hospital_names
    )


READMISSION_BY_HOSPITAL_SQL = f"""
SELECT hospital_id, hospital_name, count(*) AS total_visits, avg(stay) AS avg_los_days,
       avg(usual_stay) FILTER (stay IS NOT NULL) AS expected_los_days, {sql.EARLY_READMITS} AS observed_count,
       sum(usual_share) AS expected_count, observed_count / nullif(expected_count, 0) AS observed_to_expected,
       observed_to_expected * any_value(overall_pct) AS adjusted_rate_pct
FROM (
    SELECT *, avg(stay) OVER cohort AS usual_stay,
           {sql.EARLY_READMITS} OVER cohort / count(*) OVER cohort AS usual_share,
           {sql.EARLY_READMITS} OVER () / count(*) OVER () * 100 AS overall_pct
    FROM {sql.ENRICHED} WINDOW cohort AS (PARTITION BY department, age, insulin)
)
LEFT JOIN {sql.latest_records("upload_id")} USING (encounter_id)
LEFT JOIN (SELECT DISTINCT * FROM upload_hospitals) USING (upload_id)
LEFT JOIN hospitals USING (hospital_id)
GROUP BY hospital_id, hospital_name
"""
