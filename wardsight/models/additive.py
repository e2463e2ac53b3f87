"""Additive models that score a row as an intercept plus a contribution per numeric feature and category level.

A model is a table of weights with one row per level seen in training, so an analyst can explain any visit's score.
Levels are joined at scoring time and never collected to the driver. To keep the feature vector small, each categorical
feature is first target-encoded as the marginal effect of the row's level. A Spark ML regression then fits coefficients
for the encoded and numeric features.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from wardsight.functions.literals import literal_map, string_array
from wardsight.models.families import INTERCEPT
from wardsight.operators.joins import LookupTable, union_by_name
from wardsight.schemas import struct_of
from wardsight.session import run_in_parallel
from wardsight.sources.tables import create_local_dataframe
from wardsight.sources.workspace import materialize

NULL_LEVEL = "(none)"
WEIGHTS_SCHEMA = struct_of(
    term=StringType(),
    level=StringType(),
    examples=LongType(),
    weight=DoubleType(),
    linear_up_to=DoubleType(),
)

# Numeric features are linear up to this quantile of their training values and log-scaled above it.
_LINEAR_QUANTILE = 0.95
# The ridge penalty is fixed rather than per example, so it stabilizes small training sets and barely affects large ones.
_PENALTY = 10.0


@dataclass(frozen=True)
class FeatureSpec:
    """A model's numeric (``numbers``) and categorical (``categories``) feature columns."""

    numbers: Sequence[str]
    categories: Sequence[str]


def _build_numeric_terms(linear_up_to: Mapping[str, float]) -> dict[str, Column]:
    """Build a value term and a missing-value indicator for each numeric feature.

    Values above the threshold are log-scaled to dampen outliers. Null, negative and non-finite values count as missing.
    """
    terms = {}
    for name, threshold in linear_up_to.items():
        value = F.greatest(F.col(name).cast("double"), F.lit(0.0))
        is_valid = (F.col(name) >= 0) & (value < float("inf"))
        scaled = F.when(value <= threshold, value).otherwise(
            threshold + F.log1p(value - threshold)
        )
        terms |= {
            name: F.when(is_valid, scaled).otherwise(0.0),
            f"{name}_missing": F.when(is_valid, 0.0).otherwise(1.0),
        }
    return terms


def _category_level(category: str) -> Column:
    return F.coalesce(F.col(category).cast("string"), F.lit(NULL_LEVEL))


def _encode_categories(
    df: DataFrame, levels: DataFrame, categories: Sequence[str], value: Column
) -> DataFrame:
    """Replace each categorical column with ``value`` looked up in ``levels``, or null for an unseen level."""
    levels_by_category = (
        levels.filter(F.col("term") == name).select("level", value.alias(name))
        for name in categories
    )
    lookup_tables = run_in_parallel(
        df.sparkSession,
        *(partial(LookupTable, table, "level") for table in levels_by_category),
    )
    for name, table in zip(categories, lookup_tables, strict=True):
        df = table.join(df.withColumn("level", _category_level(name)).drop(name)).drop(
            "level"
        )
    return df


def _aggregate_by_level(examples: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute the count (``examples``), residual sum (``surplus``) and ``prior`` for each ``term`` and ``level``.

    ``prior`` is the term's smoothing pseudo-count: effects are estimated as if each level had that many extra examples
    with the mean outcome. It is the ratio of within-level to between-level variance, so rare levels are shrunk less
    when levels really differ. It is null when levels differ no more than expected by chance.
    """
    n_examples = F.col("examples").cast("double")
    residual = F.col("surplus")
    level_stats = materialize(
        examples.select(
            "surplus",
            F.posexplode(F.array(*map(_category_level, categories))).alias(
                "position", "level"
            ),
        )
        .groupBy(F.get(string_array(categories), "position").alias("term"), "level")
        .agg(
            F.count("*").alias("examples"),
            F.sum(residual**2).alias("squares"),
            F.sum(residual).alias("surplus"),
        )
    )
    between_sum_squares = F.sum(residual**2 / n_examples)
    within_variance = F.try_divide(
        F.sum("squares") - between_sum_squares, F.sum(n_examples) - F.count("*")
    )
    between_variance = F.try_divide(
        between_sum_squares - (F.count("*") - 1) * within_variance,
        F.sum(n_examples) - F.sum(n_examples**2) / F.sum(n_examples),
    )
    prior = F.when(
        between_variance > 1e-12,
        F.greatest(F.try_divide(within_variance, between_variance), F.lit(1e-6)),
    )
    return level_stats.join(
        F.broadcast(level_stats.groupBy("term").agg(prior.alias("prior"))), "term"
    )


def _smoothed_effect(residual_sum: Column, n_examples: Column, prior: Column) -> Column:
    return F.zeroifnull(residual_sum / (n_examples + prior))


def fit_weights(
    examples: DataFrame, features: FeatureSpec, regression: Estimator
) -> DataFrame:
    """Fit a linear or logistic regression on ``label`` and return the ``weight`` of each ``term`` and ``level``.

    An empty training set produces an empty weights table, which scores every row as 0.
    """
    quantile_exprs = (
        F.percentile_approx(F.when(F.col(name) >= 0, F.col(name)), _LINEAR_QUANTILE)
        for name in features.numbers
    )
    n_examples, label_mean, *thresholds = examples.agg(
        F.count("*"), F.avg("label"), *quantile_exprs
    ).first()
    if n_examples == 0:
        return create_local_dataframe(examples.sparkSession, [], WEIGHTS_SCHEMA)
    linear_up_to = {
        name: float(threshold or 0)
        for name, threshold in zip(features.numbers, thresholds, strict=True)
    }
    numeric_terms = _build_numeric_terms(linear_up_to)

    examples = examples.withColumn("surplus", F.col("label") - label_mean)
    level_stats = _aggregate_by_level(examples, features.categories)
    # Use leave-one-out encoding to avoid target leakage, which would make rare levels look like perfect predictors.
    categorical_terms = {
        name: _smoothed_effect(
            stats["surplus"] - F.col("surplus"), stats["examples"] - 1, stats["prior"]
        )
        for name, stats in zip(features.categories, map(F.col, features.categories))
    }
    terms = numeric_terms | categorical_terms
    encoded = _encode_categories(
        examples,
        level_stats,
        features.categories,
        F.struct("surplus", "examples", "prior"),
    )
    training_data = encoded.select(
        array_to_vector(F.array(*terms.values())).alias("features"), "label"
    )
    fitted_model = regression.fit(
        training_data, {regression.regParam: _PENALTY / n_examples}
    )

    coefficients = {INTERCEPT: fitted_model.intercept} | dict(
        zip(terms, fitted_model.coefficients.toArray(), strict=True)
    )
    scalar_weights = (
        {
            "term": term,
            "examples": n_examples,
            "weight": coefficients[term],
            "linear_up_to": linear_up_to.get(term),
        }
        for term in (INTERCEPT, *numeric_terms)
    )
    effect = _smoothed_effect(F.col("surplus"), F.col("examples"), F.col("prior"))
    weight = (
        effect * literal_map(coefficients, StringType(), DoubleType())[F.col("term")]
    )
    level_weights = level_stats.select(
        "term", "level", "examples", weight.alias("weight")
    )
    return union_by_name(
        [
            create_local_dataframe(
                examples.sparkSession, scalar_weights, WEIGHTS_SCHEMA
            ),
            level_weights,
        ]
    )


def with_score(df: DataFrame, model: DataFrame, features: FeatureSpec) -> DataFrame:
    """Add a ``score`` column using the weights from :func:`fit_weights`, and drop the categorical feature columns."""
    scalar_weights = {
        row.term: row for row in model.filter(F.col("level").isNull()).collect()
    }
    numeric_terms = _build_numeric_terms(
        {
            name: scalar_weights[name].linear_up_to
            for name in features.numbers
            if name in scalar_weights
        }
    )
    contributions = [
        numeric_terms.get(term, F.lit(1.0)) * scalar_weights[term].weight
        for term in sorted(scalar_weights)
    ]
    encoded = _encode_categories(df, model, features.categories, F.col("weight"))
    score = sum([*contributions, *map(F.zeroifnull, features.categories)])
    return encoded.withColumn("score", score).drop(*features.categories)
