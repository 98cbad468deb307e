"""Map-side pre-aggregation for streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_locally(stream: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, ahead of ``dropDuplicates``.

    Streaming ``dropDuplicates`` has no map-side aggregation and shuffles every duplicate of a row
    to the same task. After this step, each distinct row is shuffled at most once per Arrow batch.
    """

    # Nested so it is serialized by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)
