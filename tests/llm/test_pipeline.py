"""Tests that the output of every pipeline stage is reflected in the token files."""

import pytest

import corpus_pipeline
from studyloom.llm.token_files import read_token_files
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    generate_text,
    split_words,
    write_tables,
)
from tests.support import create_df

LEAKED_TEXT = generate_text("leak", 15)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    records = [
        (n, f"{generate_text(n, 100)}\nRead more on our site", "a") for n in range(10)
    ]
    records += [(n, generate_text(n, 100), "b") for n in range(10, 28)]
    records += [
        (30, "too short", "b"),
        (31, "again and " * 30, "b"),
        (32, generate_text(12, 100), "b"),
        (33, generate_text(13, 104), "a"),
        (34, f"{generate_text(34, 80)} {LEAKED_TEXT}", "b"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=documents(spark, records),
        benchmark=create_df(spark, [(1, LEAKED_TEXT)], "item_id long, text string"),
    )


def test_stages_apply_individually_and_end_to_end(spark, source, target):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, source).toArrow())
        stage_outputs.append(docs.collect())
    clean_ids = set(range(28))
    assert [{row.doc_id for row in rows} - clean_ids for rows in stage_outputs] == [
        {32, 33, 34},
        {34},
        set(),
        set(),
    ]
    assert {row.doc_id: row.text for row in stage_outputs[2]} == {
        n: generate_text(n, 100) for n in clean_ids
    }
    word_counts = {
        name: sum(
            len(split_words(row.text)) for row in stage_outputs[3] if row.source == name
        )
        for name in "ab"
    }
    assert word_counts == {"a": 2000, "b": 800}
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])

    result = corpus_pipeline.run(spark, source, target)
    written = read_token_files(spark, target).drop("ids").orderBy("start").collect()
    assert result.drop("ids_crc32").orderBy("start").collect() == written
    assert [row.doc_id for row in written] == sorted(
        row.doc_id for row in stage_outputs[3]
    )
    assert [row.start for row in written] == [
        0,
        *(row.start + row.n_tokens for row in written[:-1]),
    ]


@pytest.mark.parametrize(
    ("stage", "lost"),
    [
        (corpus_pipeline.filter_quality, {None, 1, 2, 3, 4, 2**62}),
        (corpus_pipeline.deduplicate, {None, 6}),
        (corpus_pipeline.decontaminate, {None}),
        (corpus_pipeline.mix_sources, {None, 1, 2, 3}),
        (corpus_pipeline.write_tokens, set()),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, source, odd_docs, no_docs, stage, lost
):
    result = stage(spark, odd_docs, source)
    empty_result = stage(spark, no_docs, source)
    assert {row[0] for row in make_edge_case_records()} - {
        row.doc_id for row in result.collect()
    } == lost
    assert stage is corpus_pipeline.write_tokens or result.dtypes == no_docs.dtypes
    assert (empty_result.dtypes, empty_result.count()) == (result.dtypes, 0)
