"""Fixtures for the edge-case and empty corpora that every operator must handle."""

import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    with_conflicting_columns,
)


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_records()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
