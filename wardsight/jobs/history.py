"""Point-in-time snapshots of a curated table, and diffs between consecutive versions."""

from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.functions.measures import efficiency_band
from wardsight.functions.periods import next_quarter_start
from wardsight.operators.cleaning import aggregate_visit_counts
from wardsight.session import run_in_parallel
from wardsight.settings import DEFAULTS, KpiSettings
from wardsight.sources.tables import collect_distinct_periods, create_local_dataframe
from wardsight.sources.versioned_table import VersionedTable
from wardsight.sources.workspace import materialize


def publish_quarterly_versions(
    raw: DataFrame,
    table: VersionedTable,
    build_table: Callable[[DataFrame], DataFrame],
    until: date = date.max,
) -> None:
    """Publish a quarter-end snapshot of the table for each quarter in which rows landed.

    Each version is named after the first day of the next quarter, and ``build_table`` computes it from aggregated
    visit counts. The raw layer is read once for all versions. Existing versions are never overwritten, so scheduled
    runs pass today's date as ``until`` to exclude the incomplete current quarter.
    """
    counts = materialize(
        aggregate_visit_counts(
            raw.withColumn("as_of", next_quarter_start("landed_at")), "as_of"
        )
    )

    def publish_version(as_of: date) -> None:
        table.publish(
            build_table(counts.filter(F.col("as_of") <= as_of)), as_of.isoformat()
        )

    snapshot_dates = (
        as_of
        for as_of in collect_distinct_periods(counts, F.col("as_of"))
        if as_of <= until
    )
    run_in_parallel(
        raw.sparkSession, *(partial(publish_version, as_of) for as_of in snapshot_dates)
    )


def read_version_history(table: VersionedTable) -> DataFrame:
    """Read all dated versions of the table, adding ``as_of`` and ``is_current`` columns."""
    is_current = F.col("version").eqNullSafe(F.lit(table.current_version()))
    return table.read_all().select(
        F.col("version").cast("date").alias("as_of"),
        *table.schema.names,
        is_current.alias("is_current"),
    )


def diff_versions(table: VersionedTable, settings: KpiSettings = DEFAULTS) -> DataFrame:
    """Compare each department's metrics with the previous version, for every stored version after the first."""

    def score_band(score_column: str) -> Column:
        return efficiency_band(
            F.col(score_column), settings.high_cut, settings.medium_cut
        )

    def select_metrics(suffix: str, as_of_alias: str) -> DataFrame:
        return read_version_history(table).select(
            F.col("as_of").alias(as_of_alias),
            "medical_specialty",
            F.col("total_visits").alias(f"visits_{suffix}"),
            F.col("readmit_30_day_rate_pct").alias(f"rate_{suffix}"),
            F.col("efficiency_score").alias(f"score_{suffix}"),
        )

    # Take the version order from the commit log, since empty versions don't appear in the data.
    version_dates = map(date.fromisoformat, table.versions())
    version_pairs = create_local_dataframe(
        table.spark,
        (
            {"previous_as_of": previous, "as_of": current}
            for previous, current in pairwise(version_dates)
        ),
        "as_of date, previous_as_of date",
    )
    is_new = F.col("visits_before").isNull()
    return (
        select_metrics("after", "as_of")
        .join(F.broadcast(version_pairs), "as_of")
        .join(
            select_metrics("before", "previous_as_of").hint("merge"),
            ["previous_as_of", "medical_specialty"],
            "left",
        )
        .select(
            "as_of",
            "medical_specialty",
            "previous_as_of",
            is_new.alias("is_new"),
            (F.col("visits_after") - F.col("visits_before")).alias("added_visits"),
            "rate_before",
            "rate_after",
            "score_before",
            "score_after",
            (~is_new & (score_band("score_before") != score_band("score_after"))).alias(
                "band_changed"
            ),
        )
    )
