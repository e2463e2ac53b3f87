"""Analyses that require the date, diagnosis and medicine columns of the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators import diagnoses, medicines, patients, timeline
from wardsight.plans import sql_parts as sql
from wardsight.schemas import MEDICINE_COLUMNS
from wardsight.sources.tables import read_input

_STAY = sql.parse_number("time_in_hospital")
_CALENDAR_DAYS = "CAST(discharged_at AS DATE) - DATE '0001-01-01'"
_NIGHTS = f"CASE WHEN {_STAY} BETWEEN 0 AND {_CALENDAR_DAYS} THEN CAST(ceil({_STAY}) AS INTEGER) END"
_DISCHARGE_MONTH = "CAST(date_trunc('month', discharged_at) AS DATE)"


def monthly_readmission_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly 30-day readmission rates per department and flag those outside its control limits."""
    return timeline.build_monthly_control_chart(
        read_input(spark, data_dir, "raw_encounters")
    )


MONTHLY_READMISSION_SIGNALS_SQL = f"""
SELECT department AS medical_specialty, {_DISCHARGE_MONTH} AS discharge_month, count(*) AS total_visits,
       {sql.EARLY_READMITS} AS readmit_30_day_count,
       readmit_30_day_count / total_visits * 100 AS readmit_30_day_rate_pct, usual * 100 AS usual_rate_pct,
       (readmit_30_day_count - total_visits * usual) / nullif(sqrt(total_visits * usual * (1 - usual)), 0) AS z_score,
       CASE WHEN total_visits * least(usual, 1 - usual) < 5 THEN 'too_few'
            WHEN z_score > 3 THEN 'high' WHEN z_score < -3 THEN 'low' ELSE 'stable' END AS signal
FROM (
    SELECT *, {sql.DEPARTMENT} AS department, {sql.EARLY_READMITS} OVER own / count(*) OVER own AS usual
    FROM {sql.latest_records("discharged_at", "medical_specialty", "readmitted")} WHERE discharged_at IS NOT NULL
    WINDOW own AS (PARTITION BY department) QUALIFY department <> 'Unknown' AND count(*) OVER own >= 200
)
GROUP BY department, discharge_month, usual
"""


def peak_occupancy_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total bed nights and peak nightly occupancy per department."""
    return timeline.compute_peak_occupancy(
        read_input(spark, data_dir, "raw_encounters")
    )


PEAK_OCCUPANCY_BY_DEPARTMENT_SQL = f"""
WITH stays AS (
    SELECT {sql.DEPARTMENT} AS department, CAST(discharged_at AS DATE) AS discharged_on, {_NIGHTS} AS nights
    FROM {sql.latest_records("discharged_at", "medical_specialty", "time_in_hospital")}
), peaks AS (
    SELECT department, discharged_on - CAST(back AS INTEGER) - 1 AS night, count(*) AS beds
    FROM (SELECT *, unnest(range(nights)) AS back FROM stays) GROUP BY department, night
    QUALIFY row_number() OVER (PARTITION BY department ORDER BY beds DESC, night) = 1
)
SELECT department AS medical_specialty, count(nights) AS stay_count,
       CAST(coalesce(sum(nights), 0) AS BIGINT) AS bed_nights, coalesce(beds, 0) AS peak_beds, night AS peak_night,
       count(*) - count(nights) AS undated_stays
FROM stays LEFT JOIN peaks USING (department) WHERE nights IS DISTINCT FROM 0 GROUP BY department, beds, night
"""


def upload_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discharge-to-landing delays by month, to show when a month's data is complete."""
    return timeline.compute_landing_delays(
        read_input(spark, data_dir, "raw_encounters")
    )


UPLOAD_DELAY_BY_MONTH_SQL = f"""
SELECT {_DISCHARGE_MONTH} AS discharge_month, count(*) AS encounters,
       count(*) FILTER (delay <= 7) / count(*) AS share_within_7_days,
       count(*) FILTER (delay <= 14) / count(*) AS share_within_14_days,
       count(*) FILTER (delay <= 30) / count(*) AS share_within_30_days,
       CAST(max(delay) AS INTEGER) AS longest_delay_days
FROM (
    SELECT *, CAST(landed_at AS DATE) - CAST(discharged_at AS DATE) AS delay
    FROM raw_encounters WHERE discharged_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY landed_at, discharged_at) = 1
)
GROUP BY discharge_month
"""


def readmission_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate per primary diagnosis category."""
    return diagnoses.compute_readmission_by_category(
        read_input(spark, data_dir, "raw_encounters")
    )


READMISSION_BY_DIAGNOSIS_SQL = rf"""
SELECT CASE WHEN size < 30 THEN 'Other' ELSE category END AS diagnosis, count(*) AS total_visits,
       {sql.EARLY_READMITS} AS readmit_30_day_count,
       {sql.rate(sql.EARLY_READMITS, "count(*)")} AS readmit_30_day_rate_pct
FROM (
    SELECT readmitted, upper(trim(diag_1, ' ')) AS code,
           TRY_CAST(ltrim(split_part(code, '.', 1), 'VE') AS INTEGER) AS number,
           CASE WHEN NOT coalesce(regexp_full_match(code, '[VE]?\d\d?\d?(\.\d*)?'), false) THEN 'Unknown'
                ELSE printf(CASE code[1] WHEN 'V' THEN 'V%02d' WHEN 'E' THEN 'E%03d' ELSE '%03d' END, number)
           END AS category,
           count(*) OVER (PARTITION BY category) AS size
    FROM {sql.latest_records("diag_1", "readmitted")}
)
GROUP BY diagnosis
"""


def readmission_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded readmission outcomes with those derived from the dates of each patient's next stay."""
    return patients.audit_outcomes(read_input(spark, data_dir, "raw_encounters"))


READMISSION_OUTCOME_AUDIT_SQL = f"""
WITH stays AS (
    SELECT *, CAST(discharged_at AS DATE) AS discharged_on, discharged_on - {_NIGHTS} AS admitted_on,
           max(discharged_on) OVER () - discharged_on AS days_since
    FROM {sql.latest_records("patient_nbr", "discharged_at", "time_in_hospital", "readmitted")}
)
SELECT readmitted AS recorded_outcome,
       CASE WHEN gap < 0 THEN 'overlap' WHEN gap <= 30 THEN '<30' WHEN gap > 30 THEN '>30'
            WHEN has_next OR days_since IS NULL THEN 'undated' WHEN days_since < 30 THEN 'too_recent' ELSE 'NO'
       END AS observed_outcome,
       count(*) AS stay_count, avg(gap) AS avg_gap_days
FROM (
    SELECT *, lead(admitted_on) OVER own - discharged_on AS gap, lead(true, 1, false) OVER own AS has_next
    FROM stays WHERE patient_nbr IS NOT NULL WINDOW own AS (PARTITION BY patient_nbr ORDER BY encounter_id)
)
GROUP BY ALL
"""


def medicine_combination_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day readmission rates for frequent medicine combinations, with and without a dose change."""
    return medicines.compute_combination_risks(
        read_input(spark, data_dir, "raw_encounters")
    )


MEDICINE_COMBINATION_RISKS_SQL = f"""
WITH RECURSIVE given AS MATERIALIZED (
    SELECT visit, readmitted, medicine, trim(dose, ' ') <> 'Steady' AS changed
    FROM (SELECT *, row_number() OVER () AS visit FROM raw_encounters)
    UNPIVOT (dose FOR medicine IN ({", ".join(MEDICINE_COLUMNS)})) WHERE trim(dose, ' ') IN ('Steady', 'Up', 'Down')
), held AS (
    SELECT *, medicine AS medicines FROM given
    UNION ALL
    SELECT visit, held.readmitted, given.medicine, held.changed OR given.changed, medicines || '+' || given.medicine
    FROM held JOIN given USING (visit) WHERE given.medicine > held.medicine
)
SELECT medicines, count(*) AS total_visits, count(*) FILTER (changed) AS changed_visits,
       avg(percent) AS readmit_30_day_rate_pct, avg(percent) FILTER (changed) AS changed_rate_pct,
       avg(percent) FILTER (NOT changed) AS steady_rate_pct
FROM (SELECT *, CASE WHEN readmitted = '<30' THEN 100 ELSE 0 END AS percent FROM held)
GROUP BY medicines HAVING total_visits >= 100
"""
