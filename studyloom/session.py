"""Spark session configuration required for correct results and skew handling."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Each default applies only if the deployment has not set it explicitly.
DEFAULT_SETTINGS = {
    # Rows with a hot key compress well, so skewed partitions look smaller than they are.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Split skewed partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` without overriding values explicitly set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Called by every reader.

    The time zone is always set, because days, weeks and months are defined in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    apply_default_settings(spark, DEFAULT_SETTINGS)
    # The default of 200 shuffle partitions is too high locally (streams keep a state store per
    # partition) and can be too low on a cluster (AQE coalesces partitions but does not add more).
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    num_partitions = cores if sc.master.startswith("local") else max(3 * cores, 200)
    apply_default_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)})
    return spark


def get_compression_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec or zstd; Spark's default cannot compress random keys."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("studyloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Capturing Python call sites adds several JVM calls per expression.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A single refresh compiles more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # The legacy INT96 default has no usable Parquet statistics for predicate pushdown.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before returning or raising. Each action inherits the caller's
    job group and context variables.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
