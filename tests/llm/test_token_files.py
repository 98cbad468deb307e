"""Tests that token files match the tokenizer output exactly and support selective reads."""

import os
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from studyloom.llm import tokenizing
from studyloom.llm.queries import token_file_contents
from studyloom.llm.token_files import OrcLayout, read_token_files, write_token_files
from tests.llm.corpora import make_edge_case_records
from tests.support import rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'aZ9.,×éĊ文\U0001f600",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(get_tokenizer_path()))


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_piecewise_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 2000)
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.Encoder(tokenizer_json, end_id=2)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
        assert encoded == [encode_with_eos(reference, text) for text in texts]

    assert_matches_reference()


def test_sample_round_trips_with_correct_offsets_and_checksums(
    spark, sample_source, tokenizer, many_partitions
):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_source}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = encode_with_eos(tokenizer, row["text"])
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert rows(token_file_contents(spark, sample_source)) == expected


def test_writes_all_edge_case_rows_in_order_as_standard_orc(
    spark, odd_docs, tokenizer, target, many_partitions
):
    write_token_files(odd_docs, target, get_tokenizer_path(), end_id=2)
    files = sorted(Path(target, "tokens").glob("*.orc"))
    orc_rows = [
        (row["doc_id"], row["ids"])
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    doc_ids = [doc_id for doc_id, _ in orc_rows]
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    assert sorted(
        tokenizer.decode(token_ids[:-1]) for _, token_ids in orc_rows
    ) == sorted(row[1] or "" for row in make_edge_case_records())

    all_tokens = [token for _, token_ids in orc_rows for token in token_ids]
    spark_rows = read_token_files(spark, target).collect()
    assert len({row.start for row in spark_rows}) == len(orc_rows)
    assert all(
        all_tokens[row.start : row.start + row.n_tokens] == row.ids
        for row in spark_rows
    )


def test_stripes_are_read_in_parallel_and_lookups_skip_row_groups(
    spark, target, set_conf
):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "100k",
        }
    )
    docs = spark.range(0, 40_000, 2).select(
        F.col("id").alias("doc_id"), F.md5(F.col("id").cast("string")).alias("text")
    )
    write_token_files(
        docs, target, get_tokenizer_path(), 2, OrcLayout(stripe_bytes=100_000)
    )
    (file,) = Path(target, "tokens").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2
    assert (
        read_token_files(spark, target)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )

    def count_scanned_rows(doc_id):
        lookup = read_token_files(spark, target).filter(F.col("doc_id") == doc_id)
        lookup.collect()
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    set_conf({"spark.sql.adaptive.enabled": "false"})
    assert 0 < count_scanned_rows(12_346) <= 1000
    # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(12_345) == 0


def test_writes_empty_input_and_rejects_existing_output_path(spark, no_docs, target):
    write_token_files(no_docs, target, get_tokenizer_path(), end_id=2)
    assert read_token_files(spark, target).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_token_files(no_docs, target, get_tokenizer_path(), end_id=2)
