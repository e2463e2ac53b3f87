"""Reconciliation of the curated tables against their source encounters."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.functions.measures import total
from wardsight.functions.values import department
from wardsight.operators.cohorts import aggregate_cohort_counts
from wardsight.operators.joins import union_by_name
from wardsight.schemas import DEPARTMENT_TABLE, RISK_TABLE
from wardsight.settings import DEFAULTS, UNKNOWN, KpiSettings
from wardsight.sources.tables import create_local_dataframe

_GROUP_COLUMNS = ("medical_specialty", "admission_type_bucketed", "age", "insulin")
_PERCENT_COLUMNS = (
    "readmit_30_day_rate_pct",
    "any_readmit_rate_pct",
    "efficiency_score",
)


def union_curated_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the curated tables, adding ``table_name`` and standardising the group size column to ``total_visits``."""
    return union_by_name(
        table.withColumnRenamed("total_patients", "total_visits").select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, table in tables.items()
    )


def _has_invalid_measure() -> Column:
    readmits_30_day = F.col("readmit_30_day_count")
    all_readmits = F.col("any_readmit_count")
    visits = F.col("total_visits")
    out_of_range = [~F.col(name).between(0, 100) for name in _PERCENT_COLUMNS]
    return reduce(
        or_,
        [
            *out_of_range,
            readmits_30_day > all_readmits,
            all_readmits > visits,
            readmits_30_day > visits,
        ],
    )


def _count_excluded_visits(
    encounters: DataFrame, raw: DataFrame, settings: KpiSettings
) -> DataFrame:
    """Recompute visit counts from the source data for the groups that each table excludes by rule."""
    departments = encounters.groupBy(department().alias("name")).agg(
        F.count("*").alias("visits")
    )
    excluded_groups = {
        DEPARTMENT_TABLE: departments.filter(
            (F.col("name") == UNKNOWN)
            | (F.col("visits") < settings.min_department_visits)
        ),
        RISK_TABLE: aggregate_cohort_counts(encounters, raw).filter(
            F.col("visits") < settings.min_cohort_visits
        ),
    }
    return union_by_name(
        groups.select(
            F.lit(name).alias("table_name"), F.col("visits").alias("excluded_visits")
        )
        for name, groups in excluded_groups.items()
    )


def validate_tables(
    tables: Mapping[str, DataFrame],
    encounters: DataFrame,
    raw: DataFrame,
    settings: KpiSettings = DEFAULTS,
) -> DataFrame:
    """Validate the five curated tables and return one result row per table.

    ``passed`` is true if every input row is either covered by the table or excluded by rule, and the table has no
    duplicate group keys or invalid measures.
    """
    group_stats = (
        union_curated_tables(tables)
        .groupBy("table_name", *_GROUP_COLUMNS)
        .agg(
            F.count("*").alias("stored_rows"),
            F.sum("total_visits").alias("covered_visits"),
            F.when(F.count("*") > 1, F.count("*"))
            .otherwise(F.count_if(_has_invalid_measure()))
            .alias("bad_rows"),
        )
    )
    table_names_df = create_local_dataframe(
        encounters.sparkSession,
        ({"table_name": name} for name in tables),
        "table_name string",
    )
    counts_match = F.col("covered_visits") + F.col("excluded_visits") == F.col(
        "input_rows"
    )
    return (
        union_by_name(
            [
                table_names_df,
                group_stats,
                _count_excluded_visits(encounters, raw, settings),
            ]
        )
        .groupBy("table_name")
        .agg(
            *(
                total(name).alias(name)
                for name in (
                    "stored_rows",
                    "covered_visits",
                    "excluded_visits",
                    "bad_rows",
                )
            )
        )
        .withColumn("input_rows", encounters.agg(F.count("*")).scalar())
        .select(
            "table_name",
            "stored_rows",
            "covered_visits",
            "excluded_visits",
            "input_rows",
            "bad_rows",
        )
        .withColumn("passed", (F.col("bad_rows") == 0) & counts_match)
    )
