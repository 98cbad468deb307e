"""Queries that run each corpus operator on a source folder's tables with production settings."""

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.corpus import read_table, normalize_whitespace
from studyloom.llm.decontamination import find_contamination
from studyloom.llm.html_extraction import extract_main_text
from studyloom.llm.language_model import score_documents, train_window_model
from studyloom.llm.line_dedup import remove_repeated_lines
from studyloom.llm.mixing import assign_round_robin_weights, plan_mix
from studyloom.llm.near_duplicates import group_near_duplicates
from studyloom.llm.quality_classifier import classify, train_classifier
from studyloom.llm.quality_rules import evaluate_quality
from studyloom.llm.substring_dedup import remove_repeated_passages
from studyloom.llm.token_files import read_token_files, write_token_files
from studyloom.llm.words import release_memory
from studyloom.sources.scratch import scratch_folder

FOLDS, HELD_OUT_FOLD = 4, 2
MIN_QUALITY_SCORE = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER, END_ID = "byte_bpe_50k.json", 2


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document quality with a classifier trained on all but the held-out fold."""
    docs = read_table(spark, source, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    labels = read_table(spark, source, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    score = F.col("probabilities")[1]
    return classify(docs, train_classifier(docs, labels.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Plan the words taken from each document, using round-robin source weights of 5, 2 and 1."""
    docs = read_table(spark, source, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and keep flag after per-source boilerplate removal."""
    evaluated = evaluate_quality(read_table(spark, source, "documents"))
    n_removed = F.size("removed_lines").cast("long")
    return evaluated.withColumn("n_removed_lines", n_removed).drop("removed_lines")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the representative to keep."""
    clusters = group_near_duplicates(read_table(spark, source, "documents"))
    return clusters.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def pseudo_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a window-based language model trained on the full corpus."""
    docs = read_table(spark, source, "documents")
    return score_documents(docs, train_window_model(docs))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 2 of an earlier line."""
    deduped = remove_repeated_lines(read_table(spark, source, "documents"))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return deduped.select("doc_id", "n_lines", n_removed, "text")


def token_file_contents(spark: SparkSession, source: str) -> DataFrame:
    """Write the documents as token files and summarize the files' contents."""
    return round_trip_tokens(read_table(spark, source, "documents"))


def deduplicated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages and return per-document word counts and a hash of the remaining text."""
    deduped = remove_repeated_passages(read_table(spark, source, "documents"))
    digest = F.sha2(normalize_whitespace(F.col("text")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap benchmark items and hash the matching item ids."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def round_trip_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files and read back each document's offset, length and token id CRC-32.

    ``path`` defaults to a location in the shared scratch folder. ``tokenizer_folder`` defaults to
    the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    path = path or f"{scratch_folder(spark)}/token-files"
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    write_token_files(docs, path, tokenizer_path, END_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, path).mapInArrow(_checksum_ids, schema)


def _checksum_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
    release_memory()
