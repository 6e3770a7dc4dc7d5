"""Session configuration, shared working directories and utilities for running Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance, memory, disk usage and display; results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROWS_PER_ITERATION_TASK = 50_000


def session_builder(app_name: str = "matinee") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller or ``spark-submit`` sets the master."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage in this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan or micro-batch that has no more partitions than the cluster has cores.

    Parsing costs far more than this shuffle, and too few row groups or log partitions would leave cores idle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if rows.rdd.getNumPartitions() <= num_cores
        else rows
    )


def iteration_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Create a session tuned for iterative algorithms over about ``row_count`` rows.

    Adaptive query execution would replan after every shuffle and hide a checkpoint's partitioning. With a
    fixed partition count, each iteration is one job and loop-invariant data is shuffled only once.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.matinee.") or spark.conf.isModifiable(key):
            session.conf.set(key, value)
    num_partitions = min(parallelism(spark), 2 + row_count // _ROWS_PER_ITERATION_TASK)
    session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Let identical stages reuse compiled code across iterations.
    session.conf.set("spark.sql.codegen.useIdInClassName", "false")
    return session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="matinee-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/matinee-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back, by default in the same session.

    Use for large results with several downstream consumers: the data survives executor loss, and readers
    get column pruning and accurate size statistics for join planning.
    """
    path = new_work_dir(rows.sparkSession, "step")
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate an aggregate's lineage with a reliable checkpoint, which starts faster than a table write."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
