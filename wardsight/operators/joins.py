"""Skew-aware joins and size-checked broadcasts.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Here the lookup side
is almost always an aggregate, so hot keys are handled explicitly. Spark's automatic broadcast relies on compressed
file sizes, which greatly underestimate these tables, so the join strategy is always set with a hint.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from wardsight.functions.measures import total
from wardsight.sources.workspace import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_FILTER_KEYS = 500_000
HOT_KEY_MIN_ROWS = 10_000
MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key at the hot key threshold.
_HOT_KEY_SIGHTINGS = 100


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the most frequent keys, possibly including null, with roughly ``HOT_KEY_MIN_ROWS`` rows or more.

    Counts are estimated from a sample of the key column. They affect only the execution strategy, never the
    results. Any key not returned is either infrequent or accounts for less than 1 / ``MAX_HOT_KEYS`` of the rows.
    """
    fraction = min(_HOT_KEY_SIGHTINGS / HOT_KEY_MIN_ROWS, 1.0)
    sample_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_key_counts = sample_counts.filter(
        F.col("count") >= HOT_KEY_MIN_ROWS * fraction
    ).orderBy(F.desc("count"))
    return [row[key] for row in hot_key_counts.head(MAX_HOT_KEYS)]


def _join_with_salted_nulls(
    rows: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a single sort-merge join, salting null keys with the partition id. Null keys still never match."""
    salt = F.spark_partition_id().try_cast(rows.schema[key].dataType)
    salted = rows.withColumn("_route", F.coalesce(key, salt))
    lookup = table.withColumnRenamed(key, "_partner").hint("merge")
    joined = salted.join(
        lookup, (F.col("_route") == F.col("_partner")) & F.col(key).isNotNull(), how
    )
    return joined.select(key, *joined.drop(key, "_route", "_partner").columns)


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join materialized rows to a lookup table of any size with unique keys; ``how`` is left, inner, semi or anti.

    Rows with a hot key avoid a shuffle through a broadcast join against at most ``MAX_HOT_KEYS`` lookup rows. All
    other rows use a sort-merge join. In a large table even a tiny fraction of null keys counts as hot, so when null
    is the only hot key it is salted within the sort-merge join to avoid a second scan.
    """
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys:
        return rows.join(table.hint("merge"), key, how)
    if hot_keys == [None] and isinstance(
        rows.schema[key].dataType, NumericType | StringType
    ):
        return _join_with_salted_nulls(rows, table, key, how)
    is_hot = F.col(key).isin([value for value in hot_keys if value is not None])
    is_null_or_hot = F.col(key).isNull() | is_hot
    broadcast_joined = rows.filter(is_null_or_hot).join(
        F.broadcast(table.filter(is_hot)), key, how
    )
    return (
        rows.filter(~is_null_or_hot)
        .join(table.hint("merge"), key, how)
        .unionByName(broadcast_joined)
    )


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the rows whose key may appear in the batch, without shuffling the table.

    Ids increase over time, so filtering on the batch's key range lets the scan skip most files. A batch of at most
    ``MAX_FILTER_KEYS`` rows is also applied as a broadcast semi join, which leaves only the exact matches.
    """
    key_count, min_key, max_key = batch.agg(
        F.count(key), F.min(key), F.max(key)
    ).first()
    pruned = table.filter(F.col(key).between(min_key, max_key))
    return (
        pruned.join(F.broadcast(batch.select(key).dropna()), key, "semi")
        if key_count <= MAX_FILTER_KEYS
        else pruned
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate an upper bound on the broadcast size of a value, in bytes."""
    match data_type:
        case StringType() | BinaryType():
            return 16 + F.zeroifnull(F.octet_length(value))
        case ArrayType(elementType=NumericType()):
            return 24 + 8 * F.zeroifnull(F.array_size(value))
        case StructType():
            return 16 + sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case AtomicType():
            return 8
    raise TypeError(
        f"The size of a {data_type.simpleString()} column can't be measured."
    )


def _estimate_table_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates an upper bound on the table's broadcast size, in bytes."""
    return total(F.lit(_estimate_value_bytes(F.struct(*table.columns), table.schema)))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize the table and hint a broadcast join if it fits in ``MAX_BROADCAST_BYTES``, otherwise sort-merge."""
    materialized, metrics = materialize_with_metrics(
        table, size=_estimate_table_bytes(table)
    )
    return (
        F.broadcast(materialized)
        if metrics["size"] <= MAX_BROADCAST_BYTES
        else materialized.hint("merge")
    )


class LookupTable:
    """A materialized lookup table with unique keys that picks its join strategy from its estimated size.

    A small table is broadcast to avoid shuffling the large side. A large table is joined with :func:`lookup_join`.

    Attributes:
        rows: the materialized DataFrame.
        facts: the values of the aggregate metrics passed as keyword arguments.
        is_small: whether the table fits in ``MAX_BROADCAST_BYTES``.
    """

    def __init__(self, table: DataFrame, key: str, **metrics: Column):
        self.key = key
        self.rows, self.facts = materialize_with_metrics(
            table, table_bytes=_estimate_table_bytes(table), **metrics
        )
        self.is_small = self.facts.pop("table_bytes") <= MAX_BROADCAST_BYTES

    def join(
        self, rows: DataFrame, how: str = "left", columns: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Join ``rows`` to the lookup table, optionally selecting only the given lookup ``columns``."""
        table = self.rows.select(self.key, *columns) if columns else self.rows
        return (
            rows.join(F.broadcast(table), self.key, how)
            if self.is_small
            else lookup_join(rows, table, self.key, how)
        )


class KeySet(LookupTable):
    """The distinct non-null values of a key column, used to filter large tables."""

    def __init__(self, rows: DataFrame, key: str):
        keys = rows.select(key).filter(F.col(key).isNotNull()).distinct()
        super().__init__(keys, key, lowest=F.min(key), highest=F.max(key))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. Ids increase over time, so a range filter can skip older files."""
        pruned = rows.filter(
            F.col(self.key).between(self.facts["lowest"], self.facts["highest"])
        )
        # Spark pushes semi joins below projections. That saves work in a broadcast join but would widen a shuffle.
        return self.join(pruned, "semi" if self.is_small else "inner").select(
            rows.columns
        )

    def remove(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        return self.join(rows, "anti").select(rows.columns)

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's key is in the set."""
        flagged = self.join(rows, "left", [F.lit(True).alias(name)])
        return flagged.select(*rows.columns, F.col(name).isNotNull().alias(name))
