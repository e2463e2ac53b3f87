"""Track which folder holds the current version of each curated table."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from wardsight.sources.files import Folder
from wardsight.sources.journal import CommitLog
from wardsight.sources.versioned_table import RollbackRefused


class CurrentVersions:
    """Version pointers for a layer's tables, persisted in a commit log. One commit can switch several tables.

    A table with no log entry defaults to the layer's subfolder of the same name.
    """

    def __init__(self, spark: SparkSession, layer_folder: str):
        self._spark = spark
        self._layer = Folder(spark, layer_folder)
        self._journal = CommitLog(spark, f"{layer_folder}/_current")

    def audit_log(self) -> list[dict]:
        """Return all version changes, oldest first."""
        return self._journal.records()

    def _standing(self) -> dict[str, list[str]]:
        """Return each table's published folders, excluding rolled-back ones, with the current version last."""
        versions = {}
        for record in self.audit_log():
            for name, folder in record["folders"].items():
                other_versions = [
                    version for version in versions.get(name, []) if version != folder
                ]
                versions[name] = (
                    other_versions
                    if record["change"] == "rollback"
                    else [*other_versions, folder]
                )
        return versions

    def folders(self) -> dict[str, str]:
        """Return the current folder of every table."""
        default_folders = {
            name: self._layer.uri(name) for name in self._layer.subfolders()
        }
        return default_folders | {
            name: folders[-1] for name, folders in self._standing().items()
        }

    def folder(self, name: str) -> str:
        """Return the current folder of a table."""
        return self._standing().get(name, [self._layer.uri(name)])[-1]

    def switch(self, folders: Mapping[str, str], change_type: str) -> None:
        """Atomically make fully written folders the current table versions, and log the ``change_type``."""
        locations = {
            name: Folder(self._spark, folder).uri() for name, folder in folders.items()
        }
        self._journal.append(change=change_type, folders=locations)

    def add(self, folders: Mapping[str, str], change_type: str) -> None:
        """Like :meth:`switch`, but skip previously published folders so that a replay can't undo later changes."""
        seen = {
            folder
            for record in self.audit_log()
            for folder in record["folders"].values()
        }
        if new := {
            name: folder
            for name, folder in folders.items()
            if Folder(self._spark, folder).uri() not in seen
        }:
            self.switch(new, change_type)

    def withdraw(self, name: str, reason: str) -> None:
        """Roll a table back to its previous version without modifying any data files."""
        versions = self._standing().get(name, [])
        if len(versions) < 2:
            raise RollbackRefused(f"{name} has no earlier version.")
        self._journal.append(
            change="rollback",
            folders={name: versions[-1]},
            restored=versions[-2],
            reason=reason,
        )
