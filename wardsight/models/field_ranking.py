"""Rank raw fields by how well they predict 30-day readmission.

Each field is scored by the cross-validated log loss of its per-value readmission rates, with folds split by patient.
An id or free-text field would look perfect in-sample, but shows no gain on held-out patients. All metrics are derived
from counts per field, value and fold, which are computed in a single pass.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.functions.literals import string_array
from wardsight.functions.measures import percentage
from wardsight.functions.values import (
    numeric_column,
    is_readmitted_within_30_days,
    parse_integer,
)
from wardsight.operators.ordering import with_global_row_number
from wardsight.schemas import (
    CLEANED_COLUMNS,
    CODE_COLUMNS,
    COUNT_COLUMNS,
    SOURCE_COLUMNS,
)

CANDIDATE_FIELDS = tuple(name for name in SOURCE_COLUMNS if name != "readmitted")

_FOLDS = 3
# Two columns per fold: a value's visit counts without and with a readmission.
_FOLD_COUNT_COLUMNS = [f"count_{index}" for index in range(2 * _FOLDS)]
# Pseudo-counts for smoothing a value's rate towards the overall rate. Each field uses the one with the lowest loss.
_PRIOR_VISITS = (20, 200, 2000)
_MIN_VISITS_TO_REPORT = 100


def _discretize_field(raw: DataFrame, name: str) -> Column:
    """Convert a field to a category. Counts and stays above 10 go into bins of width 5, labelled by lower bound."""
    if name in CODE_COLUMNS:
        return parse_integer(name).cast("string")
    if name in ("time_in_hospital", *COUNT_COLUMNS):
        value = numeric_column(raw, name).try_cast("long")
        return F.when(value > 10, value - value % 5).otherwise(value).cast("string")
    return F.trim(F.col(name).cast("string"))


def _log_loss(visits: Column, readmits: Column, risk: Column) -> Column:
    return -(readmits * F.log2(risk) + (visits - readmits) * F.log2(1 - risk))


def _held_out_loss(overall_risk: Column, prior_visits: int) -> Column:
    """Compute the log loss on a value's visits, predicting each fold from the other folds."""

    def fold_loss(visits: Column, readmits: Column) -> Column:
        risk = (F.col("readmits") - readmits + prior_visits * overall_risk) / (
            F.col("visits") - visits + prior_visits
        )
        return _log_loss(visits, readmits, risk)

    return sum(
        fold_loss(n_neg + n_pos, n_pos)
        for n_neg, n_pos in batched(map(F.col, _FOLD_COUNT_COLUMNS), 2)
    )


def _count_patterns(labelled: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the ``values`` per field ``position`` and pattern of ``_FOLD_COUNT_COLUMNS``.

    Values with enough visits to report get their own row, identified by ``value``. An id field has one value per
    row but only a few count patterns, so losses are computed per pattern.
    """
    # Encode fold and outcome as a single integer to keep the per-value aggregation cheap.
    fold = F.pmod(F.xxhash64(F.coalesce("patient_nbr", "encounter_id")), F.lit(_FOLDS))
    code = (2 * fold + is_readmitted_within_30_days().cast("int")).alias("code")
    visits = sum(map(F.col, _FOLD_COUNT_COLUMNS))
    readmits = sum(map(F.col, _FOLD_COUNT_COLUMNS[1::2]))
    return (
        labelled.select(
            code,
            F.array(*(_discretize_field(labelled, name) for name in fields)).alias(
                "levels"
            ),
        )
        .select("code", F.posexplode_outer("levels").alias("position", "level"))
        .groupBy("position", "level")
        .agg(
            *(
                F.sum((F.col("code") == index).cast("long")).alias(name)
                for index, name in enumerate(_FOLD_COUNT_COLUMNS)
            )
        )
        .groupBy(
            "position",
            *_FOLD_COUNT_COLUMNS,
            F.when(visits >= _MIN_VISITS_TO_REPORT, F.col("level")).alias("value"),
        )
        .agg(F.count("*").alias("values"), F.count("level").alias("non_null_values"))
        .withColumns({"visits": visits, "readmits": readmits})
    )


def rank_fields(raw: DataFrame, fields: Sequence[str] = CANDIDATE_FIELDS) -> DataFrame:
    """Return one row per field, ranked by descending information gain. Rows with a null outcome are excluded.

    ``gain_bits`` is the reduction in log loss per visit, and ``explained_share`` is that reduction as a fraction of
    the baseline loss; values near 0 mean no predictive power. ``riskiest_value`` has the highest rate among values
    with enough visits to report, and ``in_cleaned_layer`` shows whether the cleaned layer includes the field.
    """

    def sum_over_values(column: Column) -> Column:
        return F.sum(column * F.col("values"))

    labelled = raw.filter(F.col("readmitted").isNotNull())
    overall_risk = F.lit(
        labelled.agg(
            (F.count_if(is_readmitted_within_30_days()) + 0.5) / (F.count("*") + 1)
        ).first()[0]
    )
    rate_and_value = F.struct(
        percentage("readmits", "visits").alias("rate_pct"), "value"
    )
    held_out_losses = (
        sum_over_values(_held_out_loss(overall_risk, prior)) for prior in _PRIOR_VISITS
    )
    field_metrics = (
        _count_patterns(labelled, fields)
        .groupBy(F.get(string_array(fields), "position").alias("column_name"))
        .agg(
            sum_over_values(F.col("visits")).alias("visits"),
            F.sum("non_null_values").alias("distinct_values"),
            sum_over_values(
                _log_loss(F.col("visits"), F.col("readmits"), overall_risk)
            ).alias("blind_loss"),
            F.least(*held_out_losses).alias("informed_loss"),
            F.max(
                F.when(F.col("visits") >= _MIN_VISITS_TO_REPORT, rate_and_value)
            ).alias("riskiest"),
        )
    )
    loss_reduction = F.col("blind_loss") - F.col("informed_loss")
    ranking = field_metrics.select(
        "column_name",
        F.round(loss_reduction / F.col("visits"), 9).alias("gain_bits"),
        F.round(loss_reduction / F.col("blind_loss"), 9).alias("explained_share"),
        "distinct_values",
        F.col("riskiest.value").alias("riskiest_value"),
        F.col("riskiest.rate_pct").alias("riskiest_rate_pct"),
        F.col("column_name").isin(*CLEANED_COLUMNS).alias("in_cleaned_layer"),
    )
    return with_global_row_number(ranking, F.desc("gain_bits"), F.asc("column_name"))
