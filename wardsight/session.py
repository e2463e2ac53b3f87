"""SparkSession helpers and recommended settings. The jobs also run on any other session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs repeat the same plans for every batch and version, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression costs more than planning the wide queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For wide projections. Whole-stage codegen fuses them into one huge method that is JIT-compiled late or never,
# doubling the runtime. Aggregations benefit from whole-stage codegen, so this is not set session-wide.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": 2000}

_MAX_PARALLEL_ACTIONS = 8

# Maps (session, setting name) to the original value followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str = "wardsight", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and shared folder come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_small_split_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that shrink input splits for compute-heavy scans.

    With only about one task per core, a single straggler would delay the whole stage.
    """
    return {"spark.sql.files.minPartitionNum": 4 * get_parallelism(spark)}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_in_parallel(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently, so that small stages don't leave the cluster idle.

    Returns their results in order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _temporary_setting(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    with _overrides_lock:
        values = _overrides.setdefault((spark, name), [spark.conf.get(name, None)])
        values.append(value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            del values[values.index(value, 1)]
            if len(values) == 1:
                del _overrides[spark, name]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the originals even if contexts overlap across threads."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_temporary_setting(spark, name, value))
        yield
