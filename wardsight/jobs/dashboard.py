"""End-to-end pipeline from landed files to the dashboard feeds."""

from pyspark.sql import Column, DataFrame

from wardsight.jobs.full_refresh import run_full_refresh
from wardsight.jobs.ingest import ingest_uploads
from wardsight.jobs.publishing import to_feed_points, publish_feeds
from wardsight.lake import Lake
from wardsight.operators.reports import rank_by_excess_readmissions
from wardsight.schemas import DEPARTMENT_TABLE


def run_dashboard_job(
    lake: Lake,
    landing_folder: str,
    line_end: str | None = None,
    not_before: Column | None = None,
) -> DataFrame:
    """Ingest a delivery, run a full refresh, publish the feeds and return their data points.

    Publishes the six standard feeds plus ``excess_readmissions``, built from the report of the same name. Invalid
    lines are quarantined in ``rejected/`` without failing the job. Rerunning on the same folder loads no duplicates.
    ``line_end`` and ``not_before`` are passed to :func:`~wardsight.jobs.ingest.ingest_uploads`.
    """
    ingest_uploads(
        lake.spark,
        landing_folder,
        lake.raw,
        lake.folder("rejected"),
        line_end,
        not_before,
    )
    run_full_refresh(
        lake.spark, lake.raw, lake.layers, lake.settings, lake.quality_rules()
    )
    excess_report = rank_by_excess_readmissions(
        lake.curated(DEPARTMENT_TABLE), lake.settings
    )
    extra_feeds = {
        "excess_readmissions": to_feed_points(
            excess_report, "medical_specialty", "excess_readmissions"
        )
    }
    return publish_feeds(
        lake.spark, lake.layers.curated_folder, lake.folder("feeds"), **extra_feeds
    )
