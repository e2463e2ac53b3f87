"""Register Parquet folders as catalog tables so that SQL users and jobs can query them by name."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wardsight.schemas import CURATED_TABLES
from wardsight.session import run_in_parallel
from wardsight.sources.current_versions import CurrentVersions
from wardsight.sources.files import Folder


@dataclass(frozen=True)
class Registration:
    """A registered table and its schema changes relative to the previous catalog entry."""

    namespace: str
    name: str
    added: tuple[str, ...]
    removed: tuple[str, ...]
    retyped: tuple[str, ...]

    @property
    def table(self) -> str:
        """The qualified table name."""
        return qualified_name(self.namespace, self.name)


def quoted(identifier: str) -> str:
    """Quote a SQL identifier, escaping any embedded backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def qualified_name(namespace: str, name: str) -> str:
    """Return the quoted, namespace-qualified table name."""
    return f"{quoted(namespace)}.{quoted(name)}"


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it doesn't exist, at ``location`` or by default in the session's warehouse.

    Dropping a namespace deletes its location, so ``location`` must never be a folder that holds data.
    """
    statement = f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(
            f"{statement} LOCATION :location",
            args={"location": Folder(spark, location).uri()},
        )


def _partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Infer the partition columns from nested Hive-style ``column=value`` folders."""
    for subfolder in Folder(spark, folder).subfolders():
        if "=" in subfolder:
            return [
                subfolder.partition("=")[0],
                *_partition_columns(spark, f"{folder}/{subfolder}"),
            ]
    return []


def _get_external_table_metadata(spark: SparkSession, table: str) -> dict:
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").collect()[0][0]
    )
    if metadata["type"] != "EXTERNAL":
        raise ValueError(f"{table} exists and is not an external table.")
    return metadata


def register_folder(
    spark: SparkSession,
    folder: str,
    namespace: str,
    name: str,
    schema: StructType | None = None,
) -> Registration:
    """Register a Parquet folder and its partitions as a table. ``schema`` defaults to the files' merged schema.

    An existing table is recreated only if its schema or partition locations have changed. Otherwise it is updated
    in place, so it stays available to readers. The table is external: registering copies no data and recreating
    it deletes none. A managed table or view with the same name is rejected, because dropping it would be
    destructive.
    """
    table = qualified_name(namespace, name)
    location = Folder(spark, folder).uri()
    schema = schema or spark.read.option("mergeSchema", "true").parquet(location).schema
    old_types, new_types = {}, {
        field.name: field.dataType.simpleString() for field in schema
    }
    partition_cols = ", ".join(map(quoted, _partition_columns(spark, folder)))

    create_namespace(spark, namespace)
    if spark.catalog.tableExists(table):
        metadata, old_types = _get_external_table_metadata(spark, table), dict(
            spark.table(table).dtypes
        )
        location_changed = Folder(spark, metadata["location"]).uri() != location
        if old_types != new_types or (
            location_changed and (partition_cols or metadata.get("partition_columns"))
        ):
            spark.sql(f"DROP TABLE {table}")
        elif location_changed:
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION :location",
                args={"location": location},
            )

    ddl = f"({schema.toDDL()}) USING parquet" + (
        f" PARTITIONED BY ({partition_cols})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} {ddl} LOCATION :location",
        args={"location": location},
    )
    spark.sql(
        f"REPAIR TABLE {table} SYNC PARTITIONS"
        if partition_cols
        else f"REFRESH TABLE {table}"
    )

    return Registration(
        namespace,
        name,
        added=tuple(column for column in new_types if column not in old_types),
        removed=tuple(column for column in old_types if column not in new_types),
        retyped=tuple(
            column
            for column in new_types
            if old_types.get(column, new_types[column]) != new_types[column]
        ),
    )


def register_layer(
    spark: SparkSession, layer_folder: str, namespace: str
) -> list[Registration]:
    """Register the current version of every table in a layer."""
    create_namespace(spark, namespace)
    folders = CurrentVersions(spark, layer_folder).folders()
    table_names = sorted(name for name in folders if not name.startswith("_"))
    tasks = (
        partial(register_folder, spark, folders[name], namespace, name)
        for name in table_names
    )
    return run_in_parallel(spark, *tasks)


@dataclass(frozen=True)
class Layers:
    """Storage locations and catalog namespaces of the cleaned and curated layers."""

    cleaned_folder: str
    curated_folder: str
    cleaned_namespace: str = "cleaned"
    curated_namespace: str = "curated"

    def curated_table(self, name: str) -> str:
        """Return the qualified name of a curated table."""
        return qualified_name(self.curated_namespace, name)

    def register(self, spark: SparkSession) -> dict[str, list[Registration]]:
        """Register every table in both layers with its current schema."""
        return {
            "cleaned": register_layer(
                spark, self.cleaned_folder, self.cleaned_namespace
            ),
            "curated": register_layer(
                spark, self.curated_folder, self.curated_namespace
            ),
        }

    def register_current(
        self, spark: SparkSession, table_names: Iterable[str] = tuple(CURATED_TABLES)
    ) -> None:
        """Register the current versions of curated tables. Uses their declared schemas, so no data files are read."""
        namespace = self.curated_namespace
        folders = CurrentVersions(spark, self.curated_folder).folders()
        create_namespace(spark, namespace)
        tasks = (
            partial(
                register_folder,
                spark,
                folders[name],
                namespace,
                name,
                CURATED_TABLES[name],
            )
            for name in table_names
            if name in folders and name in CURATED_TABLES
        )
        run_in_parallel(spark, *tasks)

    def serve(
        self, spark: SparkSession, folders: Mapping[str, str], change_type: str
    ) -> None:
        """Publish new, fully written folders as the current versions of curated tables and update the catalog."""
        CurrentVersions(spark, self.curated_folder).add(folders, change_type)
        self.register_current(spark, folders)
