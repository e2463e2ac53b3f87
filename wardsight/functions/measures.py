"""KPI formulas.

Published metrics are rounded, and downstream metrics are derived from the rounded values. The order of operations
is therefore part of each definition: rearranging a formula changes results that fall on a rounding tie.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsight.settings import EFFICIENCY_BANDS


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 instead of null if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate non-null values into a weighted mean. Always use this to combine precomputed means."""
    return F.try_divide(
        F.sum(F.col(value_col) * F.col(weight_col)),
        total(weight_col, F.col(value_col).isNotNull()),
    )


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def rate_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a rate in its published format: a percentage rounded to one decimal place."""
    return F.round(percentage(numerator, denominator), 1)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def score_bounds(stay: Column | str, rate: Column | str) -> Column:
    """Aggregate the min and max of mean stay and 30-day readmission rate, used to scale efficiency scores."""
    return F.struct(
        F.struct(F.min(stay).alias("low"), F.max(stay).alias("high")).alias("stay"),
        F.struct(F.min(rate).alias("low"), F.max(rate).alias("high")).alias("rate"),
    )


def min_max_scale(value: Column, bounds: Column) -> Column:
    """Scale a value so that ``bounds.low`` maps to 0 and ``bounds.high`` to 1. Return null if the bounds are equal."""
    return F.try_divide(value - bounds["low"], bounds["high"] - bounds["low"])


def compute_efficiency_score(
    stay: Column, rate: Column, bounds: Column, stay_weight: Column | float
) -> Column:
    """Compute the unrounded score, from 0 (longest stay, highest rate) to 100 (shortest stay, lowest rate)."""
    penalty = min_max_scale(stay, bounds["stay"]) * stay_weight + min_max_scale(
        rate, bounds["rate"]
    ) * (1 - stay_weight)
    return (1 - penalty) * 100


def efficiency_band(
    score: Column, high_threshold: Column | float, medium_threshold: Column | float
) -> Column:
    """Map a score to its efficiency band. Null scores fall in the lowest band."""
    high, medium, low = EFFICIENCY_BANDS
    return (
        F.when(score >= high_threshold, high)
        .when(score >= medium_threshold, medium)
        .otherwise(low)
    )


def excess_readmissions(
    rate: Column, benchmark: Column | float, visits: Column
) -> Column:
    """Return the rounded number of readmissions in excess of the benchmark rate, or 0 at or below it."""
    return F.when(
        rate > benchmark, F.round((rate - benchmark) / 100 * visits)
    ).otherwise(0.0)


def wilson_interval(events: Column, trials: Column, z: float) -> tuple[Column, Column]:
    """Return the Wilson score interval in percent, with an exact lower bound at 0% and upper bound at 100%."""
    proportion = events / trials
    centre = proportion + z * z / 2 / trials
    margin = z * F.sqrt((proportion * (1 - proportion) + z * z / 4 / trials) / trials)
    scale = 100 / (1 + z * z / trials)
    return (
        F.when(events == 0, 0.0).otherwise((centre - margin) * scale),
        F.when(events == trials, 100.0).otherwise((centre + margin) * scale),
    )
