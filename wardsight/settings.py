"""Thresholds, weights and labels that define the KPIs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Missing-value marker in the source exports, and the report labels for missing and rare values.
PLACEHOLDER = "?"
UNKNOWN = "Unknown"
OTHER = "Other"

# Readmission outcomes: readmitted within 30 days, readmitted later, not readmitted.
READMITTED_EARLY = "<30"
READMITTED_LATE = ">30"
NOT_READMITTED = "NO"

# Insulin statuses: the dose was changed during the stay, or no insulin was given.
CHANGED_INSULIN = ("Up", "Down")
NO_INSULIN = "No"

# Display labels for the admission type codes.
ADMISSION_LABELS = {
    1: "Emergency",
    2: "Urgent",
    3: "Elective",
    4: "Newborn",
    5: "Trauma Center",
    6: "Not Available",
    7: "Not Mapped",
    8: "Unknown",
}

# Efficiency band labels, from highest to lowest.
EFFICIENCY_BANDS = ("High Efficiency", "Medium Efficiency", "Low Efficiency")

# The benchmark department, and the departments included in the standard comparison report.
BENCHMARK_DEPARTMENT = "Cardiology"
COMPARED_DEPARTMENTS = (
    "Cardiology",
    "ObstetricsandGynecology",
    "Nephrology",
    "InternalMedicine",
    "Family/GeneralPractice",
    "Emergency/Trauma",
)


@dataclass(frozen=True)
class KpiSettings:
    """Configuration for the curated tables and the reports built on them.

    Attributes:
        min_department_visits: minimum visits for a department to be scored.
        min_report_visits: minimum visits for a scored department to appear in reports.
        min_cohort_visits: minimum visits for an age and insulin cohort to appear in the risk profile.
        min_label_visits: minimum visits per label; rarer labels are grouped into ``Other``.
        benchmark_rate_pct: the 30-day readmission rate above which readmissions count as excess.
        stay_weight: weight of mean length of stay in the efficiency score; the 30-day rate gets the remainder.
        high_cut: minimum score for the high efficiency band.
        medium_cut: minimum score for the medium efficiency band.
        benchmark_department: the department whose current metrics others are compared against.
        admission_labels: mapping from admission type code to display label.
    """

    min_department_visits: int = 200
    min_report_visits: int = 500
    min_cohort_visits: int = 30
    min_label_visits: int = 500
    benchmark_rate_pct: float = 7.9
    stay_weight: float = 0.5
    high_cut: float = 80.0
    medium_cut: float = 50.0
    benchmark_department: str = BENCHMARK_DEPARTMENT
    admission_labels: Mapping[int, str] = field(default_factory=ADMISSION_LABELS.copy)

    def __post_init__(self):
        if not 0 <= self.stay_weight <= 1:
            raise ValueError(
                f"stay_weight must lie between 0 and 1, not at {self.stay_weight}."
            )


DEFAULTS = KpiSettings()
