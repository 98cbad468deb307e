"""Distributed aggregation of one fixed-length vector per task, such as model weights."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.steps import checkpoint
from studyloom.sources.scratch import scratch_scope

SLICE_SCHEMA = "start long, values binary"

_SLICE_LENGTH = 1 << 14
_TASKS_PER_PARTIAL_SUM = 256


def to_slices(vector: np.ndarray, start: int = 0) -> pa.RecordBatch:
    """Serialize a task's vector as a record batch with one row per slice."""
    offsets = range(0, len(vector), _SLICE_LENGTH)
    values = [
        vector[offset : offset + _SLICE_LENGTH].astype("<f8").tobytes()
        for offset in offsets
    ]
    return pa.record_batch(
        {"start": [start + offset for offset in offsets], "values": values}
    )


def to_weighted_slices(vector: np.ndarray, weight: float) -> pa.RecordBatch:
    """Serialize a task's contribution to a weighted mean: the scaled vector, then its weight."""
    return to_slices(np.append(vector.astype(np.float64) * weight, weight))


def sum_vectors(slices: DataFrame, length: int) -> np.ndarray:
    """Sum the vectors by slice in a two-level tree aggregation, collecting only the total."""
    subtotals = (
        slices.withColumn(
            "tasks", F.floor(F.spark_partition_id() / _TASKS_PER_PARTIAL_SUM)
        )
        .groupBy("start", "tasks")
        .applyInArrow(_sum_slices, SLICE_SCHEMA)
    )
    # Checkpoint the total to free shuffle files, which would otherwise accumulate across calls.
    with scratch_scope(slices.sparkSession):
        sums = checkpoint(
            subtotals.groupBy("start").applyInArrow(_sum_slices, SLICE_SCHEMA)
        ).collect()
    total = np.zeros(length)
    for start, values in sums:
        total[start : start + _SLICE_LENGTH] = np.frombuffer(values, "<f8")
    return total


def mean_vector(slices: DataFrame, default: np.ndarray) -> np.ndarray:
    """Return the weighted mean of ``to_weighted_slices`` output.

    Falls back to ``default`` if the input is empty or the total weight is zero.
    """
    total = sum_vectors(slices, len(default) + 1)
    return (total[:-1] / total[-1]).astype(default.dtype) if total[-1] else default


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    start, total = 0, 0
    for batch in batches:
        start = batch["start"][0].as_py()
        total += sum(
            np.frombuffer(values.as_buffer(), "<f8") for values in batch["values"]
        )
    yield to_slices(total, start)
