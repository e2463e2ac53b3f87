"""Patient segmentation by hospital resource utilisation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.functions.measures import percentage
from wardsight.functions.values import is_readmitted_within_30_days
from wardsight.schemas import COUNT_COLUMNS


def build_patient_profiles(encounters: DataFrame) -> DataFrame:
    """Aggregate visits, 30-day readmissions and the mean of each count column per patient.

    Rows with a null patient id are excluded. Null and negative counts are treated as 0.
    """
    return (
        encounters.filter(F.col("patient_nbr").isNotNull())
        .groupBy("patient_nbr")
        .agg(
            F.count("*").alias("total_visits"),
            F.count_if(is_readmitted_within_30_days()).alias("readmit_30_day_count"),
            *(F.avg(F.greatest(name, F.lit(0))).alias(name) for name in COUNT_COLUMNS),
        )
    )


def _mean_and_stddev(name: str) -> Column:
    """Aggregate a column to a struct of its mean and standard deviation, or null if it is constant."""
    return F.when(
        F.min(name) < F.max(name),
        F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("deviation")),
    )


def with_segment(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` column using k-means on the standardised counts. Outcomes are not used as features."""
    patient_count, *column_stats = profiles.agg(
        F.count("*"), *map(_mean_and_stddev, COUNT_COLUMNS)
    ).first()
    if patient_count == 0 or not any(column_stats):
        return profiles.withColumn("segment", F.lit(0))
    standardised = (
        (F.col(name) - stats.mean) / stats.deviation
        for name, stats in zip(COUNT_COLUMNS, column_stats)
        if stats
    )
    features = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, mean profile and 30-day readmission rate."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("patients"),
        F.sum("total_visits").alias("total_visits"),
        *(F.avg(name).alias(f"mean_{name}") for name in COUNT_COLUMNS),
        percentage(F.sum("readmit_30_day_count"), F.sum("total_visits")).alias(
            "readmit_30_day_rate_pct"
        ),
    )
