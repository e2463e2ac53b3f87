"""Exact and approximate data profiling of the raw layer."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.functions.values import is_readmitted_within_30_days, stay_days
from wardsight.jobs import drift
from wardsight.jobs.cleaned_layer import prune_columns_by_profile
from wardsight.operators import profiling, sketches
from wardsight.plans import sql_parts as sql
from wardsight.schemas import CLEANED_COLUMNS, COUNT_COLUMNS, ID_COLUMNS, SOURCE_COLUMNS
from wardsight.sources.tables import read_input, replace_folder
from wardsight.sources.workspace import work_folder

HIGH_CARDINALITY_COLUMNS = (
    *ID_COLUMNS,
    "medical_specialty",
    "diag_1",
    "diag_2",
    "diag_3",
)

_VALUES = f"""(
    SELECT column_name, value_text
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_encounters)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN ({", ".join(SOURCE_COLUMNS)}))
)"""


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_encounters")


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, placeholders, blanks and distinct values in each source column."""
    return profiling.column_profile(_read_raw(spark, data_dir))


PROFILE_MISSING_VALUES_SQL = f"""
SELECT c.column_name, count(v.column_name) AS total_rows, count(v.column_name) - count(value_text) AS null_count,
       count(*) FILTER (value_text = '?') AS placeholder_count,
       count(*) FILTER (trim(value_text, ' ') = '') AS blank_count, count(DISTINCT value_text) AS distinct_count,
       (null_count + placeholder_count + blank_count) / nullif(total_rows, 0) AS missing_share
FROM (SELECT unnest({list(SOURCE_COLUMNS)}) AS column_name) c LEFT JOIN {_VALUES} v ON c.column_name = v.column_name
GROUP BY c.column_name
"""


def select_columns_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows without mostly missing, high-cardinality or constant columns, and report which were dropped."""
    return prune_columns_by_profile(
        _read_raw(spark, data_dir), work_folder(spark, "selected-columns")
    )


SELECT_COLUMNS_BY_PROFILE_SQL = f"""
SELECT column_name, missing_share, distinct_count,
       CASE WHEN column_name IN {CLEANED_COLUMNS} THEN 'required'
            WHEN missing_share >= 0.4e0 THEN 'mostly_missing'
            WHEN distinct_count > 100 THEN 'high_cardinality'
            WHEN distinct_count <= 1 THEN 'constant'
            ELSE 'optional' END AS decision,
       decision IN ('required', 'optional') AS kept
FROM ({PROFILE_MISSING_VALUES_SQL})
"""


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values in each source column."""
    return profiling.top_values(_read_raw(spark, data_dir))


PROFILE_TOP_VALUES_SQL = f"""
SELECT column_name,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) AS INTEGER) AS place,
       value_text, count(*) AS value_count, count(*) / (SELECT count(*) FROM raw_encounters) AS value_share
FROM {_VALUES} WHERE value_text IS NOT NULL GROUP BY column_name, value_text QUALIFY place <= 5
"""


def profile_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile unparseable values, negative values and ranges in the length-of-stay, code and count columns."""
    return profiling.numeric_ranges(_read_raw(spark, data_dir))


PROFILE_NUMERIC_RANGES_SQL = sql.union_all(f"""
    SELECT '{name}' AS column_name, count(amount) AS value_count, count({name}) - count(amount) AS unreadable_count,
           count(*) FILTER (amount < 0) AS negative_count, min(amount) AS min_value, max(amount) AS max_value,
           avg(amount) AS mean_value, stddev_samp(amount) AS stddev_value
    FROM (SELECT {name}, {sql.parse_number(f"CAST({name} AS VARCHAR)")} AS amount FROM raw_encounters)
    """ for name in profiling.NUMERIC_COLUMNS)


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the count columns, length of stay and 30-day readmission."""
    count_columns = {name: F.col(name) for name in COUNT_COLUMNS}
    measures = count_columns | {
        "time_in_hospital": stay_days(),
        "readmit_30_day": is_readmitted_within_30_days(),
    }
    return profiling.compute_correlations(_read_raw(spark, data_dir), measures)


PROFILE_CORRELATIONS_SQL = f"""
WITH measured AS (
    SELECT {", ".join(COUNT_COLUMNS)}, {sql.parse_number("time_in_hospital")} AS time_in_hospital,
           CASE WHEN readmitted = '<30' THEN 1 ELSE 0 END AS readmit_30_day
    FROM raw_encounters
)
""" + sql.union_all(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM measured WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """
    for a, b in combinations(
        sorted([*COUNT_COLUMNS, "time_in_hospital", "readmit_30_day"]), 2
    )
)


def duplicate_encounter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate encounter IDs in the raw layer, distinguishing exact duplicates from conflicting records."""
    return profiling.repeated_encounters(_read_raw(spark, data_dir))


DUPLICATE_ENCOUNTER_IDS_SQL = f"""
SELECT encounter_id, count(*) AS row_count, count(DISTINCT row({", ".join(SOURCE_COLUMNS)})) AS variant_count,
       count(DISTINCT upload_id) AS upload_count, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM raw_encounters GROUP BY encounter_id HAVING count(*) > 1
"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each source column."""
    return sketches.estimate_distinct_counts(_read_raw(spark, data_dir), SOURCE_COLUMNS)


def approx_numeric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of length of stay and the count columns, for range checks that are robust to outliers."""
    return sketches.estimate_percentiles(
        _read_raw(spark, data_dir), ("time_in_hospital", *COUNT_COLUMNS)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in each high-cardinality column."""
    string_values = _read_raw(spark, data_dir).select(
        [F.col(name).cast("string") for name in HIGH_CARDINALITY_COLUMNS]
    )
    frequent_values = sketches.find_frequent_values(string_values, min_share=0.01)
    return frequent_values.filter(F.col("value").isNotNull()).withColumnRenamed(
        "value", "value_text"
    )


def approx_patients_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per department and overall from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_patient_sketches(
        _read_raw(spark, data_dir)
    )
    return sketches.estimate_distinct_patients(
        replace_folder(
            monthly_sketches, work_folder(spark, "patient-sketches"), "landed_month"
        )
    )


def raw_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift per raw column between each month's deliveries and all earlier ones."""
    return drift.update_drift_report(
        read_input(spark, data_dir, "raw_encounters"), work_folder(spark, "drift")
    )


RAW_VALUE_DRIFT_SQL = f"""
WITH counts AS MATERIALIZED (
    SELECT month, column_name, field, count(*) AS size
    FROM (
        SELECT CAST(date_trunc('month', landed_at) AS DATE) AS month,
               {", ".join(f"CAST({name} AS VARCHAR) AS {name}" for name in drift.MONITORED_COLUMNS)}
        FROM raw_encounters
    ) UNPIVOT INCLUDE NULLS (field FOR column_name IN ({", ".join(drift.MONITORED_COLUMNS)}))
    GROUP BY ALL
), sides AS (
    SELECT landed_month, column_name, CAST(sum(if(month = landed_month, size, 0)) AS BIGINT) AS now,
           CAST(sum(if(month < landed_month, size, 0)) AS BIGINT) AS earlier
    FROM (SELECT DISTINCT month AS landed_month FROM counts) JOIN counts ON month <= landed_month
    GROUP BY landed_month, column_name, field
)
SELECT landed_month, column_name, total_rows, earlier_rows, count(*) FILTER (earlier = 0) AS new_values,
       CAST(sum(if(earlier = 0, now, 0)) AS BIGINT) AS new_value_rows,
       sum(abs(now / total_rows - earlier / nullif(earlier_rows, 0))) / 2 AS drift
FROM (
    SELECT *, CAST(sum(now) OVER own AS BIGINT) AS total_rows, CAST(sum(earlier) OVER own AS BIGINT) AS earlier_rows
    FROM sides WINDOW own AS (PARTITION BY landed_month, column_name)
)
GROUP BY landed_month, column_name, total_rows, earlier_rows
"""
