"""Encounter-level predictions of 30-day readmission risk and length of stay.

Both are :mod:`~wardsight.models.additive` models. Their features exclude ids and the model's own target.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsight.functions.measures import clamp, logistic, total
from wardsight.functions.values import department, stay_days, parse_integer
from wardsight.models.additive import FeatureSpec, fit_weights, with_score
from wardsight.operators.enrichment import enrich
from wardsight.schemas import CODE_COLUMNS, COUNT_COLUMNS, ID_COLUMNS
from wardsight.settings import READMITTED_EARLY

SHORTEST_STAY, LONGEST_STAY = 1.0, 14.0
HOLDOUT_MODULUS = 5

STAY_FEATURES = FeatureSpec(
    COUNT_COLUMNS, categories=("medical_specialty", *CODE_COLUMNS, "age", "insulin")
)
RISK_FEATURES = FeatureSpec((*COUNT_COLUMNS, "stay_days"), STAY_FEATURES.categories)

_RISK_BINS = 10_000


def build_model_inputs(encounters: DataFrame, raw: DataFrame) -> DataFrame:
    """Build the features and targets for each encounter. The holdout split is by patient, not by visit."""
    cleaned = encounters.select(
        *ID_COLUMNS,
        department().alias("medical_specialty"),
        *(parse_integer(name).alias(name) for name in CODE_COLUMNS),
        *COUNT_COLUMNS,
        stay_days().alias("stay_days"),
        (F.col("readmitted") == READMITTED_EARLY).alias("readmitted_30"),
    )
    is_held_out = (F.col("patient_nbr") % HOLDOUT_MODULUS).eqNullSafe(0)
    return enrich(cleaned, raw).drop("matched").withColumn("held_out", is_held_out)


def train_risk_model(inputs: DataFrame) -> DataFrame:
    """Fit weights for the log odds of a 30-day readmission, excluding held-out and unlabelled rows."""
    training_data = inputs.filter(
        ~F.col("held_out") & F.col("readmitted_30").isNotNull()
    )
    labelled = training_data.withColumn("label", F.col("readmitted_30").cast("double"))
    return fit_weights(
        labelled, RISK_FEATURES, LogisticRegression(family="binomial", tol=1e-4)
    )


def predict_risk(weights: DataFrame, inputs: DataFrame) -> DataFrame:
    """Predict each encounter's probability of readmission within 30 days."""
    scored = with_score(inputs, weights, RISK_FEATURES)
    return scored.select(
        *ID_COLUMNS, "readmitted_30", "held_out", logistic(F.col("score")).alias("risk")
    )


def evaluate_risk_model(scores: DataFrame) -> DataFrame:
    """Return one row of calibration and discrimination metrics for the holdout set.

    ROC AUC is computed from counts in a fixed number of bins to avoid sorting the scores.
    """
    risk = F.col("risk")
    label = F.col("readmitted_30").cast("double")
    bins = (
        scores.filter(F.col("held_out") & label.isNotNull())
        .groupBy(F.floor(risk * _RISK_BINS).alias("bin"))
        .agg(
            F.count("*").alias("visits"),
            F.sum(label).alias("readmits"),
            F.sum(1 - label).alias("others"),
            F.sum(risk).alias("risks"),
            F.sum((risk - label) ** 2).alias("squared_errors"),
        )
        .withColumn(
            "outranked",
            F.sum("others").over(Window.orderBy("bin")) - F.col("others") / 2,
        )
    )
    roc_auc = F.try_divide(
        F.sum(F.col("readmits") * F.col("outranked")),
        F.sum("readmits") * F.sum("others"),
    )
    return bins.agg(
        total("visits").alias("held_out_rows"),
        (F.sum("readmits") / F.sum("visits")).alias("readmitted_share"),
        (F.sum("risks") / F.sum("visits")).alias("mean_risk"),
        (F.sum("squared_errors") / F.sum("visits")).alias("brier_score"),
        roc_auc.alias("area_under_roc"),
    )


def _has_valid_stay() -> Column:
    return F.col("stay_days").between(SHORTEST_STAY, LONGEST_STAY)


def train_stay_model(inputs: DataFrame) -> DataFrame:
    """Fit weights for length of stay in days, excluding held-out rows and invalid stays."""
    labelled = inputs.filter(~F.col("held_out") & _has_valid_stay()).withColumn(
        "label", F.col("stay_days")
    )
    return fit_weights(
        labelled, STAY_FEATURES, GeneralizedLinearRegression(family="gaussian")
    )


def predict_stay(weights: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return the actual and predicted length of stay for each encounter."""
    expected = clamp("score", SHORTEST_STAY, LONGEST_STAY).alias("expected_days")
    return with_score(inputs, weights, STAY_FEATURES).select(
        *ID_COLUMNS, "stay_days", "held_out", expected
    )


def evaluate_stay_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the MSE, MAE and R-squared for valid stays in the holdout set."""
    error = F.col("expected_days") - F.col("stay_days")
    return predictions.filter(F.col("held_out") & _has_valid_stay()).agg(
        F.count("*").alias("held_out_rows"),
        F.avg(error * error).alias("mean_squared_error"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        (1 - F.try_divide(F.avg(error * error), F.var_pop("stay_days"))).alias(
            "explained_share"
        ),
    )
