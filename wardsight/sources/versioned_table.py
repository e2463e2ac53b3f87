"""A table stored as full snapshots, with version history and rollback."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardsight.sources.journal import CommitLog
from wardsight.sources.tables import create_local_dataframe


class RollbackRefused(Exception):
    """Raised when there is no earlier version to roll back to."""


class VersionedTable:
    """A table with one Parquet folder per version, tracked in a commit log.

    A version is committed only after all of its files are written, and readers resolve versions from the log, so
    they never see a partial write. Versions are ordered by name: use ISO dates or zero-padded numbers. The current
    version is the latest one that has not been rolled back.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.location = location
        self.schema = schema
        self._journal = CommitLog(spark, f"{location}/_journal")

    def audit_log(self) -> list[dict]:
        """Return all publish and rollback records, oldest first."""
        return self._journal.records()

    def _records(self, action: str) -> dict[str, dict]:
        return {
            record["version"]: record
            for record in self.audit_log()
            if record["action"] == action
        }

    def publication(self, version: str) -> dict:
        """Return the commit log record written when the version was published."""
        return self._records("publish")[version]

    def versions(self) -> list[str]:
        """Return all published versions, including empty and rolled-back ones, oldest first."""
        return sorted(self._records("publish"))

    def _standing_versions(self) -> list[str]:
        return sorted(
            self._records("publish").keys() - self._records("rollback").keys()
        )

    def current_version(self) -> str | None:
        """Return the latest active version, or None if nothing has been published."""
        return max(self._standing_versions(), default=None)

    def folder(self, version: str) -> str:
        """Return the path to the version's Parquet files."""
        return f"{self.location}/{self.publication(version)['folder']}"

    def publish(self, df: DataFrame, version: str, **metadata) -> bool:
        """Write ``df`` as a version and return whether it is new. Republishing an existing version is a no-op."""
        if version in self.versions():
            return False
        # Each attempt writes to its own folder, so zombie tasks from a failed attempt can't corrupt the retry.
        folder = f"version={version}/write={uuid.uuid4().hex}"
        df.to(self.schema).write.parquet(f"{self.location}/{folder}")
        self._journal.append(
            action="publish", version=version, folder=folder, **metadata
        )
        return True

    def rollback(self, reason: str) -> str:
        """Roll back the current version and return the restored version. Data files are not modified."""
        active_versions = self._standing_versions()
        if len(active_versions) < 2:
            self._journal.append(
                action="rollback_refused", version=self.current_version(), reason=reason
            )
            raise RollbackRefused(f"{self.location} has no earlier version.")
        self._journal.append(
            action="rollback",
            version=active_versions[-1],
            restored=active_versions[-2],
            reason=reason,
        )
        return active_versions[-2]

    def read(self, version: str | None = None) -> DataFrame:
        """Read a version, defaulting to the current one, or to an empty DataFrame if nothing has been published."""
        version = version or self.current_version()
        if version is None:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder(version))

    def read_all(self) -> DataFrame:
        """Read all versions in a single scan, adding a ``version`` column."""
        schema = StructType(list(self.schema)).add("version", "string")
        if not self.versions():
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema.add("write", "string")).option(
            "basePath", self.location
        )
        return reader.parquet(*map(self.folder, self.versions())).drop("write")
