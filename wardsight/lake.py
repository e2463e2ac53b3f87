"""Folder layout of the data lake and access to its tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators.cleaning import cast_to_declared_types
from wardsight.schemas import CLEANED_TABLE, CURATED_TABLES, INPUT_TABLES
from wardsight.settings import DEFAULTS, KpiSettings
from wardsight.sources.catalog import Layers, qualified_name, register_folder
from wardsight.sources.current_versions import CurrentVersions
from wardsight.sources.files import Folder
from wardsight.sources.raw_layer import RawLayer
from wardsight.sources.versioned_table import VersionedTable
from wardsight.streaming.runner import read_parquet_stream, read_raw_stream


@dataclass(frozen=True)
class Lake:
    """Storage locations and settings shared by the commands.

    Attributes:
        root: the base folder for all inputs and outputs whose location isn't set by ``raw`` or ``layers``.
        own_cleaned_table: a catalog table to read instead of the cleaned layer, such as one written by another tool.
    """

    spark: SparkSession
    root: str
    raw: RawLayer
    layers: Layers
    settings: KpiSettings = DEFAULTS
    own_cleaned_table: str | None = None

    def folder(self, *parts: str) -> str:
        """Return the path of a folder under the root."""
        return "/".join([self.root, *parts])

    def cleaned_table(self) -> str:
        """Return the name of the source table for the KPIs."""
        if self.own_cleaned_table:
            return self.own_cleaned_table
        # Without a metastore the catalog is session-scoped, so the table may need to be registered again.
        namespace = self.layers.cleaned_namespace
        if not self.spark.catalog.tableExists(qualified_name(namespace, CLEANED_TABLE)):
            register_folder(
                self.spark,
                f"{self.layers.cleaned_folder}/{CLEANED_TABLE}",
                namespace,
                CLEANED_TABLE,
            )
        return qualified_name(namespace, CLEANED_TABLE)

    def encounters(self) -> DataFrame:
        """Read :meth:`cleaned_table` and cast its columns to the declared types."""
        return cast_to_declared_types(self.spark.table(self.cleaned_table()))

    def raw_rows(self) -> DataFrame:
        """Read the raw layer as a batch DataFrame."""
        return self.raw.read(self.spark)

    def raw_stream(self) -> DataFrame:
        """Read the raw layer as a streaming DataFrame."""
        return read_raw_stream(self.spark, self.raw)

    def input_rows(self, name: str) -> DataFrame:
        """Read an auxiliary input table, such as the quality rules, from the Parquet folder ``inputs/<name>``."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            self.folder("inputs", name), recursiveFileLookup=True
        )

    def input_stream(self, name: str) -> DataFrame:
        """Read the same table as :meth:`input_rows` as a streaming DataFrame."""
        return read_parquet_stream(
            self.spark, self.folder("inputs", name), INPUT_TABLES[name]
        )

    def quality_rules(self) -> DataFrame | None:
        """Read the rules in ``inputs/quality_rules``, or return ``None`` if the folder doesn't exist."""
        has_rules = Folder(self.spark, self.folder("inputs")).exists("quality_rules")
        return self.input_rows("quality_rules") if has_rules else None

    def curated(self, name: str) -> DataFrame:
        """Register the current version of a curated table and read it from the catalog."""
        self.layers.register_current(self.spark, [name])
        return self.spark.table(self.layers.curated_table(name))

    def current_versions(self) -> CurrentVersions:
        """Return the current-version pointers of the curated tables and their change history."""
        return CurrentVersions(self.spark, self.layers.curated_folder)

    def serve(self, operation: str, tables: Mapping[str, VersionedTable]) -> None:
        """Expose the latest published version of each table under its curated table name."""
        versions = {name: table.current_version() for name, table in tables.items()}
        folders = {
            name: tables[name].folder(version)
            for name, version in versions.items()
            if version
        }
        self.layers.serve(self.spark, folders, operation)

    def versioned(self, name: str) -> VersionedTable:
        """Return the versioned table that holds the dated snapshots of a curated table."""
        return VersionedTable(
            self.spark, self.folder("versioned", name), CURATED_TABLES[name]
        )
