"""Merge-on-read storage for large tables, supporting upserts without a full rewrite."""

import uuid
from collections import defaultdict
from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsight.operators.joins import KeySet
from wardsight.sources.journal import CommitLog
from wardsight.sources.key_blocks import KeyBlocks, read_partitions


class KeyedTable:
    """A merge-on-read table with a base folder and change folders per key block, tracked in a commit log.

    An upserted row supersedes all earlier rows with the same key. Each upsert writes only its own rows and commits
    atomically with a single log record. Blocks with more than ``max_change_folders`` change folders are then
    compacted into a new base. Key lookups and upserts access only the blocks that contain those keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        blocks: KeyBlocks,
        max_change_folders: int = 16,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.key = blocks.key
        self._blocks = blocks
        self._max_change_folders = max_change_folders
        self._journal = CommitLog(spark, f"{location}/_journal")

    def commits(self) -> list[dict]:
        """Return all load and upsert commits, oldest first."""
        return [
            record for record in self._journal.records() if record["action"] != "fold"
        ]

    def has_commit(self, name: str) -> bool:
        """Check whether an upsert with this name has been committed."""
        return any(commit.get("name") == name for commit in self.commits())

    def _layout(self) -> tuple[dict[int, str], dict[int, list[str]]]:
        """Replay the commit log to find each block's base folder and change folders."""
        base, changes = {}, defaultdict(list)
        for record in self._journal.records():
            if record["action"] == "load":
                base, changes = {}, defaultdict(list)
            for block in record["blocks"]:
                folder = f"{record['folder']}/block={block}"
                if record["action"] == "upsert":
                    changes[block].append(folder)
                else:
                    base[block], changes[block] = folder, []
        return base, changes

    def _folders(
        self, blocks: Container[int] | None = None
    ) -> tuple[list[str], list[str]]:
        """Return the base folders and change folders of the given blocks, or of all blocks by default."""
        base, changes = self._layout()
        selected_blocks = [b for b in changes if blocks is None or b in blocks]
        return [base[b] for b in selected_blocks if b in base], [
            name for b in selected_blocks for name in changes[b]
        ]

    def _commit(self, action: str, rows: DataFrame, **metadata) -> None:
        folder = f"commit={len(self._journal.records())}/write={uuid.uuid4().hex}"
        blocks = self._blocks.write(rows.to(self.schema), f"{self.location}/{folder}")
        self._journal.append(action=action, folder=folder, blocks=blocks, **metadata)

    def load(self, rows: DataFrame, **metadata) -> None:
        """Overwrite the table with ``rows``. Duplicate and null keys are allowed."""
        self._commit("load", rows, **metadata)

    def upsert(
        self, updates_df: DataFrame, name: str | None = None, **metadata
    ) -> None:
        """Upsert rows, whose keys must be unique and non-null. Skip the write if ``name`` is already committed."""
        if name is None or not self.has_commit(name):
            self._commit("upsert", updates_df, name=name, **metadata)
        _, changes = self._layout()
        if to_compact := {
            block
            for block, folders in changes.items()
            if len(folders) > self._max_change_folders
        }:
            self._commit("fold", self._resolve(*self._folders(to_compact)))

    def read(self, keys: KeySet | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtering to ``keys`` before any shuffle."""
        return self._resolve(
            *self._folders(self._blocks.touched(keys.rows) if keys else None), keys
        )

    def read_unresolved(self, keys: KeySet) -> DataFrame:
        """Read all stored row versions for ``keys`` in one scan. The caller must handle superseded rows."""
        base_folders, change_folders = self._folders(self._blocks.touched(keys.rows))
        return self._scan(base_folders + change_folders, keys).select(self.schema.names)

    def _scan(self, folders: list[str], keys: KeySet | None) -> DataFrame:
        df = read_partitions(
            self.spark,
            self.location,
            folders,
            StructType(list(self.schema)).add("commit", "long"),
        )
        return df if keys is None else keys.keep(df)

    def _resolve(
        self,
        base_folders: list[str],
        change_folders: list[str],
        keys: KeySet | None = None,
    ) -> DataFrame:
        cols = self.schema.names
        if not change_folders:
            return self._scan(base_folders, keys).select(cols)
        changes_df = self._scan(change_folders, keys)
        latest_df = (
            changes_df.groupBy(self.key)
            .agg(F.max_by(F.struct(*cols), "commit").alias("row"))
            .select("row.*")
        )
        if not base_folders:
            return latest_df
        return (
            KeySet(changes_df, self.key)
            .remove(self._scan(base_folders, keys).select(cols))
            .unionByName(latest_df)
        )
