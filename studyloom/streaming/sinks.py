"""Exactly-once publishing of micro-batches to a warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from studyloom.session import apply_default_settings
from studyloom.sources.scratch import scratch_scope
from studyloom.sources.warehouse import Draft, Warehouse

# Without a watermark, state grows with the number of keys. These settings keep it off-heap and
# make each micro-batch checkpoint only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def publish_batches(
    stream: DataFrame,
    target: str,
    table: str,
    write_batch: Callable[[Draft, DataFrame], None],
    schema: StructType | None = None,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes the writes of each ``write_batch`` call as one warehouse version.

    Each version records the batch ID, so a micro-batch replayed after a restart is detected and
    skipped. The checkpoint is stored in the warehouse, since neither is usable without the other.
    ``table`` is created up front with ``schema``, which defaults to the stream's schema.
    """
    load_key = f"stream:{table}"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with scratch_scope(spark), Warehouse(spark, target).publish() as draft:
            if batch_id > draft.loads.get(load_key, -1):
                write_batch(draft, batch)
                draft.loads[load_key] = batch_id
            else:
                # Stateful operators commit their state only once their output is fully consumed.
                batch.write.format("noop").mode("append").save()

    apply_default_settings(stream.sparkSession, STATE_SETTINGS)
    with Warehouse(stream.sparkSession, target).publish() as draft:
        draft.create(table, schema or stream.schema)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{target}/_checkpoints/{table}")
        .trigger(**trigger)
        .start()
    )


def append_stream(
    stream: DataFrame, target: str, table: str, every: str | None = None
) -> StreamingQuery:
    """Append every row of a stream to a table exactly once."""
    return publish_batches(
        stream,
        target,
        table,
        lambda draft, batch: draft.append(table, batch),
        every=every,
    )


def upsert_stream(
    aggregated_df: DataFrame,
    target: str,
    table: str,
    key_columns: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, writing only the groups each micro-batch changed."""
    return publish_batches(
        aggregated_df,
        target,
        table,
        lambda draft, batch: draft.upsert(table, batch, key_columns),
        output_mode="update",
        every=every,
    )
