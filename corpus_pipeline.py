"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode.

Each stage consumes the output of the previous one. All but the last return exactly the columns of
``documents``. Up to the mixing stage, rows with a null id are dropped and rows that share an id are
treated as one document. Mixing repeats a document once per epoch, and the last stage writes every
row. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.corpus import DOCUMENT_COLUMNS, read_table
from studyloom.llm.decontamination import drop_contaminated, find_contamination
from studyloom.llm.mixing import assign_round_robin_weights, plan_mix, apply_mix_plan
from studyloom.llm.near_duplicates import drop_near_duplicates
from studyloom.llm.quality_rules import apply_quality_filter, evaluate_quality
from studyloom.llm.queries import SOURCE_WEIGHTS, round_trip_tokens
from studyloom.llm.steps import checkpoint, checkpoint_result
from studyloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop null, short, repetitive or boilerplate-heavy texts."""
    return _with_char_count(
        apply_quality_filter(docs, evaluate_quality(docs), DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group; texts with no words are always kept."""
    return drop_near_duplicates(docs, DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark; texts with no words are always kept."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, contamination, DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; texts with no words are dropped."""
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return _with_char_count(apply_mix_plan(docs, plan, DOCUMENT_COLUMNS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, then read back each row's position, length and checksum."""
    return round_trip_tokens(docs, output)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet between stages.

    Token files are written to ``output``, which must be a new directory. If it is omitted, they
    are temporary and last only for the session.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, write_stage) = STAGES
    for _, stage in filter_stages:
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
    return checkpoint(write_stage(spark, docs, sf_dir, output))


def main() -> None:
    """Run the pipeline from a shell or with ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    options = parser.parse_args()
    token_stats = run(build_session(), options.source, options.output)
    doc_count, token_count = token_stats.select(F.count("*"), F.sum("n_tokens")).first()
    print(
        f"wrote {token_count or 0} tokens of {doc_count} documents to {options.output}"
    )


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main()
