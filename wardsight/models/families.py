"""GLM families for the factor model: logistic for binary outcomes, multiplicative for non-negative quantities."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsight.functions.measures import logistic

INTERCEPT = "intercept"


@dataclass(frozen=True)
class Family:
    """A distribution with its canonical link.

    Attributes:
        link: maps a mean to the linear predictor.
        mean: maps the linear predictor to the expected outcome (the inverse link).
        variance: maps the linear predictor to the variance of the outcome.
    """

    link: Callable[[Column], Column]
    mean: Callable[[Column], Column]
    variance: Callable[[Column], Column]


LOGISTIC = Family(
    link=lambda p: F.log(p / (1 - p)),
    mean=logistic,
    variance=lambda eta: 1 / (2 + 2 * F.cosh(eta)),
)

# Poisson with a log link: fitted totals equal observed totals for every level of every factor.
MULTIPLICATIVE = Family(link=F.log, mean=F.exp, variance=F.exp)
