"""Calendar periods for timezone-naive UTC timestamps. Casting to date avoids depending on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsight.functions.values import stay_days


def period_start(timestamp_col: str, period: str) -> Column:
    """Truncate a timestamp to the first day of its ``week`` (Monday), ``month`` or ``quarter``."""
    return F.trunc(F.col(timestamp_col).cast("date"), period)


def next_quarter_start(timestamp_col: str) -> Column:
    """Return the first day of the quarter following the timestamp."""
    return F.add_months(period_start(timestamp_col, "quarter"), 3)


def admission_day() -> Column:
    """Derive a raw row's admission date from its discharge date and length of stay, rounding partial days up.

    Return null if the discharge time is missing, or the stay is unparseable, negative or starts before 0001-01-01.
    """
    stay = stay_days()
    discharge_date = F.col("discharged_at").cast("date")
    nights = F.when(
        stay.between(0, F.date_diff(discharge_date, F.expr("DATE '0001-01-01'"))),
        F.ceil(stay).cast("int"),
    )
    return F.date_sub(discharge_date, nights)
