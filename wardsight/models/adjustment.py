"""Case-mix-adjusted department effects."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.models.factor_model import fit_factors
from wardsight.models.families import LOGISTIC, MULTIPLICATIVE
from wardsight.operators.departments import compute_department_metrics
from wardsight.settings import BENCHMARK_DEPARTMENT, DEFAULTS, NO_INSULIN
from wardsight.sources.workspace import materialize

BASELINE_LEVELS = {
    "medical_specialty": BENCHMARK_DEPARTMENT,
    "age": "[50-60)",
    "insulin": NO_INSULIN,
}


def compute_odds_ratios(
    cells: DataFrame,
    baselines: Mapping[str, str] = BASELINE_LEVELS,
    penalty: float = 1.0,
) -> DataFrame:
    """Compute adjusted 30-day readmission odds ratios for each department, age and insulin level against its baseline.

    ``cells`` is the output of :func:`~wardsight.operators.case_mix.aggregate_readmission_cells`. The penalty shrinks
    rare levels toward a ratio of 1 and ensures a unique solution, even for levels with a 0% or 100% readmission rate.
    """
    outcomes = cells.withColumnRenamed("readmits", "outcome")
    return fit_factors(
        outcomes, ("medical_specialty", "age", "insulin"), LOGISTIC, penalty, baselines
    ).select(
        "factor",
        F.col("level").alias("level_value"),
        F.col("visits").alias("total_visits"),
        F.exp("coefficient").alias("odds_ratio"),
    )


def compute_adjusted_stays(
    case_mix_counts: DataFrame, min_visits: int = DEFAULTS.min_department_visits
) -> DataFrame:
    """Compute the observed and case-mix-adjusted mean length of stay for each eligible department.

    ``case_mix_counts`` is the output of :func:`~wardsight.operators.case_mix.count_visits_by_case_mix`. Only positive
    stays are included. Length of stay is modelled as the product of department, age and admission type factors.
    """
    case_mix_counts = materialize(case_mix_counts)
    cells = (
        case_mix_counts.filter(F.col("stay_days") > 0)
        .groupBy("medical_specialty", "age", "admission_type")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum(F.col("stay_days") * F.col("visits")).alias("outcome"),
        )
        .join(
            compute_department_metrics(case_mix_counts, min_visits).hint("merge"),
            "medical_specialty",
            "semi",
        )
    )
    levels = fit_factors(
        cells, ("medical_specialty", "age", "admission_type"), MULTIPLICATIVE
    )
    departments = materialize(levels.filter(F.col("factor") == "medical_specialty"))
    # Fitted days equal observed days per department, so dividing by its factor isolates the case-mix contribution.
    department_factor = F.exp("coefficient")
    mean_case_mix_los = departments.agg(
        F.sum(F.col("outcome") / department_factor) / F.sum("visits")
    ).scalar()
    return departments.select(
        F.col("level").alias("medical_specialty"),
        F.col("visits").alias("stay_count"),
        (F.col("outcome") / F.col("visits")).alias("observed_los_days"),
        (department_factor * mean_case_mix_los).alias("adjusted_los_days"),
    )
