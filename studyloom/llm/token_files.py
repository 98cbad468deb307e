"""Read and write a tokenized corpus as ORC files sorted by ascending document id.

``<path>/tokens`` has one row per document. ORC stores the token ids as run-length-encoded integer
streams, in stripes that tasks read in parallel. The row index and a Bloom filter on ``doc_id`` let
readers skip stripes and row groups that cannot contain a requested document. ``<path>/parts`` holds
each file's global token offset; it is written last, so it also serves as the completion marker.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.tokenizing import Encoder
from studyloom.llm.words import blocks, offsets, limit_arrow_batch_size
from studyloom.operators.ordering import running_total

_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_TOKENS_SCHEMA = f"{_ENCODED_SCHEMA}, part int"
_PARTS_SCHEMA = "part int, part_start long"
# Larger than the default block size, because every block rehashes the encoder's cached pieces.
_BLOCK_BYTES = 1 << 22


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe size, row index stride and Bloom filter false positive rate."""

    stripe_bytes: int = 32 << 20
    index_rows: int = 1000
    false_positive_rate: float = 0.01

    def options(self) -> dict[str, str]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.index_rows),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_rows),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.false_positive_rate),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each row's full text, append the EOS token ``end_id`` and write to a new ``path``.

    Null text is treated as empty and yields only the EOS token. Every row is written: null ids sort
    first, and rows sharing an id, such as epochs of a data mix, follow in a deterministic order.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    state_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        if "encoder" not in state_bc.value:
            state_bc.value["encoder"] = Encoder(state_bc.value["definition"], end_id)
        encoder = state_bc.value["encoder"]
        next_offset = 0
        for block in blocks(batches, block_bytes=_BLOCK_BYTES):
            ids = encoder.encode(block["text"])
            sizes = pc.list_value_length(ids).cast(pa.int64())
            *starts, next_offset = next_offset + offsets(sizes.to_numpy())
            columns = {
                "doc_id": block["doc_id"],
                "offset": starts,
                "n_tokens": sizes,
                "ids": ids,
            }
            yield pa.record_batch(columns)

    # Spread heavily duplicated rows by their input partition id, which is stable across retries.
    sort_keys = ["doc_id", "text_hash"]
    tiebreakers = [
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    ]
    keyed_docs = docs.select(F.col("doc_id").cast("long"), "text", *tiebreakers)
    ordered = keyed_docs.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    encoded = ordered.mapInArrow(encode_partition, _ENCODED_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    encoded.write.options(**layout.options()).orc(f"{path}/tokens")

    sizes = (
        _read_tokens(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    parts = running_total(sizes, "n_tokens", ["part"])
    parts.select("part", F.col("total_before").alias("part_start")).write.orc(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. The broadcast has one row per file.
    """
    parts = F.broadcast(spark.read.schema(_PARTS_SCHEMA).orc(f"{path}/parts"))
    start = (F.col("part_start") + F.col("offset")).alias("start")
    return (
        _read_tokens(spark, path)
        .join(parts, "part")
        .select("doc_id", start, "n_tokens", "ids")
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
