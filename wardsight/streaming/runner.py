"""Helpers for reading file streams and running streaming queries with the ``availableNow`` trigger.

Every streaming job processes the available data and then stops, so an upload notification or a scheduler can start it.
Its checkpoint is stored in its output folder, and the next run on that folder resumes from it.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wardsight.session import (
    get_parallelism,
    is_local_mode,
    get_shuffle_partitions,
    temporary_settings,
)
from wardsight.sources.raw_layer import RawLayer

BatchHandler = Callable[[DataFrame, int], None]

FILES_PER_BATCH = 10_000

# State that grows with the data is kept in RocksDB, off the executors' heaps.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest, which could drop late files moved into place.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Recursively read the Parquet files under a folder as a stream with an explicit schema."""
    return (
        _create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(folder)
    )


def read_raw_stream(
    spark: SparkSession, raw: RawLayer, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Recursively read the files in a raw layer as a stream with the declared raw schema."""
    return raw.stream(lambda: _create_file_stream_reader(spark, files_per_batch))


def batch_name(batch_id: int) -> str:
    """Return the zero-padded batch id, so that output names sort in batch order."""
    return f"{batch_id:010d}"


def computed_once(handle: BatchHandler) -> BatchHandler:
    """Wrap a handler so that each batch is fully computed and cached before the handler runs.

    Use this for handlers that read their batch several times or not at all: a stateful batch must be computed in full.
    """

    @wraps(handle)
    def handle_cached(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().write.format("noop").mode("append").save()
            handle(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return handle_cached


def _state_settings(spark: SparkSession, large_state: bool) -> dict:
    """Return the shuffle partition and state store settings for a streaming query.

    Each state partition costs a commit per batch, so only large state on a cluster gets more partitions than cores.
    The count is fixed by the query's first run, so configure that run with the shuffle partitions the state will need.
    """
    num_partitions = get_shuffle_partitions(spark)
    if is_local_mode(spark) or not large_state:
        num_partitions = min(num_partitions, get_parallelism(spark))
    return {"spark.sql.shuffle.partitions": num_partitions} | (
        _LARGE_STATE_SETTINGS if large_state else {}
    )


@contextmanager
def running(
    stream: DataFrame,
    handle: BatchHandler,
    output_folder: str,
    mode: str = "append",
    large_state: bool = False,
) -> Iterator[None]:
    """Like :func:`run_available_now`, but run concurrently with the ``with`` block and await termination on exit."""
    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .trigger(availableNow=True)
    )
    # A query copies the session's settings when it starts, so they can be restored immediately.
    with temporary_settings(spark, _state_settings(spark, large_state)):
        query = writer.start(checkpointLocation=f"{output_folder}/_checkpoint")
    try:
        yield
        query.awaitTermination()
    finally:
        query.stop()


def run_available_now(
    stream: DataFrame,
    handle: BatchHandler,
    output_folder: str,
    mode: str = "append",
    large_state: bool = False,
) -> None:
    """Process all available data, passing each micro-batch to ``handle``. A batch may be replayed after a failure.

    Set ``large_state`` for streams whose state grows with the data.
    """
    with running(stream, handle, output_folder, mode, large_state):
        pass
