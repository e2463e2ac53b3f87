"""Partition Parquet tables by id range, so that batch lookups read only the matching partitions."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsight.sources.files import Folder
from wardsight.sources.tables import create_local_dataframe, replace_folder


@dataclass(frozen=True)
class KeyBlocks:
    """Range partitioning into blocks of ``width`` consecutive ids. Ids increase over time, so batches span few blocks.

    Block numbers are taken modulo ``count``, which caps the number of partitions. Null ids go to block -1.
    """

    key: str
    width: int
    count: int = 4096

    def _block(self) -> Column:
        return F.coalesce(
            F.expr(f"pmod(`{self.key}` div {self.width}, {self.count})"), F.lit(-1)
        )

    def touched(self, df: DataFrame) -> set[int]:
        """Return the distinct block numbers of the keys in ``df``."""
        return {block for (block,) in df.select(self._block()).distinct().collect()}

    def write(self, df: DataFrame, folder: str) -> list[int]:
        """Overwrite a folder, partitioned by block, and return its blocks. Large blocks are split across tasks."""
        replace_folder(
            df.withColumn("block", self._block()).hint("rebalance", "block"),
            folder,
            "block",
        )
        return [
            int(name.removeprefix("block="))
            for name in Folder(df.sparkSession, folder).subfolders()
        ]


ENCOUNTER_BLOCKS = KeyBlocks("encounter_id", width=2**24)
UPLOAD_BLOCKS = KeyBlocks("upload_id", width=2**15)


def read_partitions(
    spark: SparkSession, location: str, partitions: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the given partitions of a table without listing the others."""
    paths = [f"{location}/{partition}" for partition in partitions]
    if not paths:
        return create_local_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", location)
        .parquet(*paths)
        .select(schema.names)
    )
