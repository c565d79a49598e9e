"""Lineage truncation via reliable checkpoints, so that iterative jobs survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reachpoint.session import overridden

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RESULT_SETTING = "spark.reachpoint.resultDir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_SIZE_ESTIMATE = 2**1024

# Maps each live checkpoint to its row count, or None if it has not been counted yet.
_checkpoints: WeakKeyDictionary[DataFrame, int | None] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _create_temp_folder("checkpoints"))
    return sc.getCheckpointDir()


def new_result_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique output path for one run, unaffected by checkpoint cleanup.

    The path is under `spark.reachpoint.resultDir`. If that is unset, it falls back to the warehouse
    directory on a cluster and to a temporary directory in local mode.
    """
    root = spark.conf.get(RESULT_SETTING, None)
    if not root and _is_local(spark):
        root = _create_temp_folder("results")
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/reachpoint-results"
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint and return it, unless it already is one."""
    if rows not in _checkpoints:
        get_shared_folder(rows.sparkSession)
        rows = _reset_oversized_estimate(rows.checkpoint())
        _checkpoints[rows] = None
    return rows


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and return the result with its row count."""
    rows = materialize(rows)
    if _checkpoints[rows] is None:
        _checkpoints[rows] = rows.count()
    return rows, _checkpoints[rows]


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection.

    Use for shuffle-heavy steps that end in a checkpoint, after which the files are never read.
    """
    with overridden(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block; lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


@cache
def _create_temp_folder(purpose: str) -> str:
    """Create a local temporary directory that is deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix=f"reachpoint-{purpose}-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _reset_oversized_estimate(checkpoint_df: DataFrame) -> DataFrame:
    """Reset the plan's size estimate if it has grown to hundreds of digits.

    A checkpoint inherits its plan's estimate, and a join multiplies those of its inputs. In a loop,
    the digit count would double every iteration until planning takes minutes and gigabytes.
    """
    execution = checkpoint_df._jdf.queryExecution()
    spark = checkpoint_df.sparkSession
    if execution.analyzed().stats().sizeInBytes() < _MAX_SIZE_ESTIMATE:
        return checkpoint_df
    schema = execution.analyzed().schema()
    is_streaming = False
    jdf = spark._jsparkSession.internalCreateDataFrame(
        execution.toRdd(), schema, is_streaming
    )
    return DataFrame(jdf, spark)
