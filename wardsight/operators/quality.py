"""Data quality checks for the cleaned layer: configurable table-level thresholds and row-level validation."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.functions.values import (
    admission_label,
    is_string_column,
    numeric_column,
    stay_days,
)
from wardsight.operators.joins import KeySet, union_by_name
from wardsight.operators.profiling import column_profile, find_duplicate_keys
from wardsight.operators.reconciliation import compute_enrichment_coverage
from wardsight.schemas import COUNT_COLUMNS
from wardsight.settings import (
    ADMISSION_LABELS,
    NOT_READMITTED,
    PLACEHOLDER,
    READMITTED_EARLY,
    READMITTED_LATE,
)
from wardsight.sources.tables import create_local_dataframe
from wardsight.sources.workspace import materialize

_CHECK_KEYS = ["column_name", "fault_kind"]
_VIOLATION_KINDS = ["nulls", "placeholders", "negatives", "repeats", "unmatched"]


def _row_violation_condition(
    encounters: DataFrame, column: str, kind: str, labels: Mapping[int, str]
) -> Column | None:
    """Return the violation predicate for a row-level check, or None for any other check."""
    match kind:
        case "nulls":
            return F.col(column).isNull()
        case "placeholders":
            return (
                F.col(column) == PLACEHOLDER
                if is_string_column(encounters, column)
                else F.lit(False)
            )
        case "negatives":
            return numeric_column(encounters, column) < 0
        case "unmatched" if column == "admission_type_id":
            return admission_label(labels=labels).isNull()
    return None


def _count_violations(
    encounters: DataFrame,
    raw: DataFrame,
    checks: list[tuple[str, str]],
    labels: Mapping[int, str],
) -> Iterator[DataFrame]:
    """Yield DataFrames with the ``fault_count`` of each supported check, using at most three passes in total."""

    def result_columns(column: Column, kind: str, count: Column) -> list[Column]:
        return [
            column.alias("column_name"),
            F.lit(kind).alias("fault_kind"),
            count.alias("fault_count"),
        ]

    yield create_local_dataframe(
        encounters.sparkSession,
        [],
        "column_name string, fault_kind string, fault_count bigint",
    )

    row_checks = [
        F.struct(*result_columns(F.lit(column), kind, F.count_if(condition)))
        for column, kind in checks
        if (condition := _row_violation_condition(encounters, column, kind, labels))
        is not None
    ]
    if row_checks:
        yield encounters.agg(F.array(*row_checks).alias("results")).select(
            F.inline("results")
        )

    if unique_columns := [column for column, kind in checks if kind == "repeats"]:
        duplicate_count = (
            F.col("total_rows") - F.col("null_count") - F.col("distinct_count")
        )
        yield column_profile(encounters, unique_columns).select(
            result_columns(F.col("column_name"), "repeats", duplicate_count)
        )

    if ("encounter_id", "unmatched") in checks:
        unmatched_count = F.col("input_rows") - F.col("matched_rows")
        yield compute_enrichment_coverage(encounters, raw).select(
            result_columns(F.lit("encounter_id"), "unmatched", unmatched_count)
        )


def check_rules(
    rules: DataFrame,
    encounters: DataFrame,
    raw: DataFrame,
    labels: Mapping[int, str] = ADMISSION_LABELS,
) -> DataFrame:
    """Return each rule's violation count and ``status``: ``pass``, ``warn``, ``fail``, or ``invalid`` if unsupported.

    Only blocking rules can fail. ``gate_open`` is true if no rule failed.
    """
    # The collect is bounded: there is at most one check per column and kind, regardless of the number of rules.
    recognised_rules = rules.filter(
        F.col("column_name").isin(encounters.columns)
        & F.col("fault_kind").isin(_VIOLATION_KINDS)
    )
    violation_counts = union_by_name(
        _count_violations(
            encounters,
            raw,
            sorted(recognised_rules.select(_CHECK_KEYS).distinct().collect()),
            labels,
        )
    )
    total_rows = encounters.agg(F.greatest(F.count("*"), F.lit(1))).scalar()
    status = (
        F.when(F.col("fault_count").isNull(), "invalid")
        .when(F.col("fault_share") <= F.col("max_share"), "pass")
        .when(F.col("blocking"), "fail")
        .otherwise("warn")
    )
    results = materialize(
        rules.join(F.broadcast(violation_counts), _CHECK_KEYS, "left")
        .withColumn("fault_share", F.col("fault_count") / total_rows)
        .select("rule_name", "fault_count", "fault_share", status.alias("status"))
    )
    return results.withColumn(
        "gate_open", results.agg(F.bool_and(F.col("status") != "fail")).scalar()
    )


def with_violation_reasons(
    encounters: DataFrame, labels: Mapping[int, str] = ADMISSION_LABELS
) -> DataFrame:
    """Add a ``reasons`` column with each row's comma-separated violations, or null if the row is valid."""
    valid_outcomes = (READMITTED_EARLY, READMITTED_LATE, NOT_READMITTED)
    violation_conditions = {
        "no_id": F.col("encounter_id").isNull(),
        "repeated_id": F.col("is_repeated"),
        "bad_stay": F.coalesce(stay_days() < 0, F.lit(True)),
        "bad_admission": admission_label(labels=labels).isNull(),
        "bad_outcome": F.col("readmitted").isNull()
        | ~F.col("readmitted").isin(*valid_outcomes),
        "negative_count": F.least(*COUNT_COLUMNS) < 0,
    }
    reasons = F.concat_ws(
        ",",
        *(
            F.when(condition, reason)
            for reason, condition in violation_conditions.items()
        ),
    )
    return (
        KeySet(find_duplicate_keys(encounters), "encounter_id")
        .flag(encounters, "is_repeated")
        .select(*encounters.columns, reasons.alias("reasons"))
        .withColumn("reasons", F.nullif("reasons", F.lit("")))
    )
