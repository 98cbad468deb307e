"""Tests that results are unchanged when tasks fail midway and retry with a different row order."""

import pytest
from pyspark import TaskContext

from studyloom.llm.mixing import assign_round_robin_weights, plan_mix
from studyloom.llm.near_duplicates import group_near_duplicates
from studyloom.llm.queries import round_trip_tokens
from studyloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import documents, generate_text
from tests.support import rows


def build_mix_plan(docs):
    return plan_mix(docs, assign_round_robin_weights(docs, (2, 1)))


@pytest.mark.parametrize(
    "operator",
    [
        build_mix_plan,
        group_near_duplicates,
        remove_repeated_passages,
        round_trip_tokens,
    ],
)
def test_results_are_deterministic_under_task_retries(spark, operator):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch
                raise ConnectionError("task lost, as staged by the test")
            yield batch.sort_by("text")

    records = [(n, generate_text(n % 7, 30 + n), "ab"[n % 2]) for n in range(40)]
    docs = documents(spark, records).coalesce(2)
    assert rows(operator(docs.mapInArrow(fail_first_attempt, docs.schema))) == rows(
        operator(docs)
    )
