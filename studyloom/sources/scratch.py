"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from studyloom.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or at application exit if unscoped.
    """
    scope_path = _scope.get()
    if scope_path:
        return f"{scope_path}/{uuid.uuid4().hex}"
    return Folder(spark, _get_checkpoint_dir(spark)).make_temporary_folder()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit so long-running jobs don't accumulate them."""
    with Folder(spark, _get_checkpoint_dir(spark)).temporary_folder() as location:
        token = _scope.set(location)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates lineage and prevents recomputation of nondeterministic values. Unlike an RDD
    checkpoint, the table supports column pruning and gives accurate sizes for join planning.
    """
    return _write(df, scratch_folder(df.sparkSession), codec)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Call ``build_df``, materialize its result and delete its intermediate tables."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return _write(build_df(), folder)


def is_known_small(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _write(df: DataFrame, folder: str, codec: str | None = None) -> DataFrame:
    location = f"{folder}/rows"
    df.write.parquet(location, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="studyloom-"))
    return sc.getCheckpointDir()
