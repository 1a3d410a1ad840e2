"""Session helpers: shared scratch space, checkpointing and task parallelism."""

import math
import queue
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
OBSERVATION_TIMEOUT_SECONDS = 60

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    _FORCE_SKEW_JOIN_CONF: "true",
    # Geometry costs far more CPU per shuffled byte than Spark assumes when it coalesces small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse the same operators across far more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With artifact isolation, an executor compiling a stage requests every referenced class from the driver.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution (AQE) regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(app_name: str = "lotline") -> SparkSession:
    """Get or create a Spark session with ``RECOMMENDED_SETTINGS``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def configure_skew_join(spark: SparkSession) -> None:
    """Force skew join optimisation unless already configured, for sessions built without ``RECOMMENDED_SETTINGS``."""
    if spark.conf.get(_FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_CONF, "true")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. When rows contain files, each Python worker would buffer several large batches.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder is used.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lotline-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/lotline/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so the result survives executor loss."""
    shared_folder(df.sparkSession)
    return without_size_estimate(df).checkpoint()


def without_size_estimate(df: DataFrame) -> DataFrame:
    """Return ``df`` without a size estimate, so it is not auto-broadcast before AQE has measured it.

    Spark estimates output size from input size, so it would broadcast a million elements read from
    a list of ten files. A union with an empty RDD, which has no estimate, prevents that.
    """
    spark = df.sparkSession
    return df.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), df.schema))


def checkpoint_with_metrics(
    df: DataFrame, drop: Iterable[str] = (), **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics in the same pass. Metrics may be None if ``df`` is empty.

    The columns in ``drop`` are available to the aggregates but are not checkpointed. Use the metrics for control
    flow and not for results, as a retried task may be counted twice.
    """
    observation = Observation()
    metric_exprs = [value.alias(name) for name, value in aggregates.items()]
    checkpointed = checkpoint(df.observe(observation, *metric_exprs).drop(*drop))
    # Observed metrics arrive over the listener bus, which may drop events when it is overloaded.
    metrics_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return checkpointed, dict.fromkeys(aggregates) | metrics_queue.get(
            timeout=OBSERVATION_TIMEOUT_SECONDS
        )
    except queue.Empty:
        return checkpointed, df.agg(*metric_exprs).first().asDict()


def checkpoint_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count the rows that match ``condition`` in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(
        df, rows=F.count_if(F.expr(condition))
    )
    return checkpointed, metrics["rows"] or 0


def task_count(spark: SparkSession) -> int:
    """Return the task count for work whose cost is not reflected in its shuffle size, such as reading files."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def task_count_for_rows(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a task count that gives each task at most ``rows_per_task`` rows.

    Smaller inputs use up to one task per core, as long as each task gets at least a tenth of ``rows_per_task``.
    """
    min_tasks = min(10 * rows // rows_per_task, spark.sparkContext.defaultParallelism)
    return max(math.ceil(rows / rows_per_task), min_tasks, 1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that their stages share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
