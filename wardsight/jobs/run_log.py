"""Persistent log of the outcome of each stage in a job run."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from wardsight.sources.files import Folder
from wardsight.sources.journal import CommitLog


def _log_folder(output_folder: str) -> str:
    return f"{output_folder}/_runs"


class RunLog:
    """The log of a single run, stored in a hidden folder alongside the run's output."""

    def __init__(self, spark: SparkSession, output_folder: str, job_name: str):
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self._identity = {"job_name": job_name, "run_id": self.run_id}
        self._journal = CommitLog(spark, f"{_log_folder(output_folder)}/{self.run_id}")

    @contextmanager
    def stage(self, name: str) -> Iterator[dict]:
        """Log a block's outcome, duration and any metrics added to the yielded dict. Exceptions are re-raised."""
        metrics, outcome = {}, {"outcome": "succeeded"}
        start_time = time.monotonic()
        try:
            yield metrics
        except BaseException as error:
            outcome = {"outcome": "failed", "error": f"{type(error).__name__}: {error}"}
            raise
        finally:
            duration = round(time.monotonic() - start_time, 3)
            self._journal.append(
                **self._identity,
                stage=name,
                seconds=duration,
                figures=metrics,
                **outcome,
            )


def read_logged_stages(spark: SparkSession, output_folder: str) -> list[dict]:
    """Return the stage records of all runs that wrote to ``output_folder``, oldest run first."""
    folder = _log_folder(output_folder)
    run_ids = Folder(spark, folder).subfolders()
    return [
        record
        for run_id in run_ids
        for record in CommitLog(spark, f"{folder}/{run_id}").records()
    ]
