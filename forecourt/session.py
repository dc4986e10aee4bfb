"""Helpers for the Spark session, shared storage and checkpoints that survive executor loss."""

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from uuid import uuid4

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType


def local_session(
    cores: int | str = "*", conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local SparkSession for tests and experiments."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.driver.memory": "8g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("forecourt").master(f"local[{cores}]")
    return builder.config(map=defaults | (conf_overrides or {})).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a session on a single machine falls back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="forecourt-")
        )
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared directory, deleted on application exit."""
    return f"{_scratch_folder(spark.sparkContext, shared_folder(spark))}/{uuid4().hex}"


@cache
def _scratch_folder(context: SparkContext, shared: str) -> str:
    scratch_dir = f"{shared}/forecourt/scratch-{uuid4().hex}"
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    file_system = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory to avoid recomputing a result that is reused."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_table(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet so that the optimizer has accurate size statistics.

    A checkpoint inherits its source plan's size estimate, and joins multiply estimates. After a
    few joins a small result is vastly overestimated, and in a loop the estimate grows so large
    that computing it would stall query planning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and evaluate the aggregates in `metrics` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = materialise(rows.observe(observation, *metric_columns))
    return checkpointed_df, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs can use idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
