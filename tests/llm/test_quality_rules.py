"""Tests for quality metrics and boilerplate thresholds against hand-computed values."""

from studyloom.llm.quality_rules import (
    QualityThresholds,
    apply_quality_filter,
    evaluate_quality,
)
from tests.llm.corpora import (
    collect_by_id,
    documents,
    get_texts_by_id,
    make_edge_case_records,
    generate_text,
)
from tests.support import rows

COPYRIGHT_NOTICE_TEMPLATE = (
    "All rights reserved by the owners of this site and of its {} other pages"
)


def test_computes_metrics_for_single_document(spark):
    docs = documents(spark, [(1, "a b c d é\n\n<#> x\n \na b c d é\n \na b c d é ")])
    assert rows(evaluate_quality(docs)) == [(1, 17, 19, 3, 1, 15, True, False, 0, [])]


def test_removes_frequent_lines_and_rejects_mostly_boilerplate_documents(spark):
    records = [
        (
            n,
            f"{generate_text(n, 30)}\n{COPYRIGHT_NOTICE_TEMPLATE.format(n)}\nend {generate_text(-n - 1, 3)}",
            "a",
        )
        for n in range(4)
    ]
    records += [
        (4, f"  {COPYRIGHT_NOTICE_TEMPLATE.upper()}!\n{generate_text(4, 14)}", "a"),
        (5, f"{COPYRIGHT_NOTICE_TEMPLATE}\n{generate_text(5, 15)}", "a"),
        (6, f"{COPYRIGHT_NOTICE_TEMPLATE}\n{generate_text(6, 2)}", "b"),
    ]
    docs = documents(spark, records)
    quality_results = evaluate_quality(docs)
    assert rows(
        quality_results.select("doc_id", "base_failed", "kept", "removed_lines")
    ) == [
        *((n, False, True, [1]) for n in range(4)),
        (4, False, False, [0]),
        (5, False, True, [0]),
        (6, False, True, []),
    ]
    assert rows(apply_quality_filter(docs, quality_results)) == [
        *(
            (n, f"{generate_text(n, 30)}\nend {generate_text(-n - 1, 3)}")
            for n in range(4)
        ),
        (5, generate_text(5, 15)),
        (6, records[6][1]),
    ]


def test_boilerplate_must_exceed_both_thresholds_and_duplicates_count_once(spark):
    with_notice = [
        (n, f"{generate_text(n, 30)}\n{COPYRIGHT_NOTICE_TEMPLATE}", None)
        for n in range(6)
    ]
    without_notice = [(n, generate_text(n, 30), None) for n in range(6, 11)]
    docs = documents(
        spark,
        with_notice
        + without_notice
        + [(n, generate_text(0, 40), None) for n in range(100, 2100)],
    )

    def get_modified_ids(**thresholds):
        quality_results = evaluate_quality(docs, limits=QualityThresholds(**thresholds))
        return set(collect_by_id(quality_results.filter("n_removed_words > 0")))

    assert get_modified_ids(max_line_share=0.49) == set(range(6))
    assert get_modified_ids(max_line_share=0.5) == set()
    assert get_modified_ids(max_line_documents=6) == set()


def test_removes_line_shared_by_thousands_of_documents(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(
        spark,
        [
            (n, f"{COPYRIGHT_NOTICE_TEMPLATE}\n{generate_text(n, 20)}")
            for n in range(3000)
        ],
    )
    assert rows(evaluate_quality(docs).groupBy("kept", "removed_lines").count()) == [
        (True, [0], 3000)
    ]


def test_removes_common_phrase_from_large_source_regardless_of_share(spark):
    footers = [
        *["All rights reserved."] * 101,
        *["See you soon."] * 100,
        *["Thank you."] * 101,
    ]
    texts = [generate_text(n, 20) for n in range(11_000)]
    input_texts = [f"{text}\n{footer}" for text, footer in zip(texts, footers)] + texts[
        len(footers) :
    ]
    docs = documents(spark, enumerate(input_texts))
    cleaned = apply_quality_filter(docs, evaluate_quality(docs))
    assert rows(cleaned) == list(enumerate(texts[:101] + input_texts[101:]))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    quality_results = evaluate_quality(odd_docs)
    texts = get_texts_by_id(make_edge_case_records())
    assert set(collect_by_id(quality_results)) == set(texts)
    assert rows(apply_quality_filter(odd_docs, quality_results)) == [
        (n, texts[n]) for n in (-8, 5, 6, 7)
    ]
    assert apply_quality_filter(no_docs, evaluate_quality(no_docs)).count() == 0
