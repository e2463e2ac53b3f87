"""Queries based on statistical models, machine learning and bootstrap resampling."""

from pyspark.sql import DataFrame, SparkSession

from wardsight.jobs import modelling
from wardsight.models import adjustment, field_ranking, resampling
from wardsight.operators.case_mix import (
    count_visits_by_case_mix,
    aggregate_readmission_cells,
)
from wardsight.operators.cleaning import aggregate_visit_counts
from wardsight.sources.tables import read_input, read_layers
from wardsight.sources.workspace import work_folder


def efficiency_score_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap interval for each department's efficiency score."""
    return resampling.bootstrap_score_intervals(
        aggregate_visit_counts(read_input(spark, data_dir, "encounters"))
    )


def case_mix_adjusted_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean length of stay per department, adjusted for age and admission type."""
    return adjustment.compute_adjusted_stays(
        count_visits_by_case_mix(*read_layers(spark, data_dir))
    )


def readmission_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 30-day readmission odds ratios for department, age and insulin, each adjusted for the other two."""
    return adjustment.compute_odds_ratios(
        aggregate_readmission_cells(*read_layers(spark, data_dir))
    )


def readmission_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 30-day readmission risk for each encounter."""
    return modelling.run_risk_job(
        *read_layers(spark, data_dir), work_folder(spark, "risk-model")
    )


def expected_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted length of stay for each encounter."""
    return modelling.run_stay_job(
        *read_layers(spark, data_dir), work_folder(spark, "stay-model")
    )


def utilisation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of five segments by hospital resource utilisation."""
    encounters = read_input(spark, data_dir, "encounters")
    segmented = modelling.run_segmentation_job(
        encounters, work_folder(spark, "segments")
    )
    return segmented.select(
        "patient_nbr", "total_visits", "readmit_30_day_count", "segment"
    )


def readmission_field_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all raw fields, including dropped ones, by importance for predicting 30-day readmission."""
    return field_ranking.rank_fields(read_input(spark, data_dir, "raw_encounters"))
