"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture
def odd_docs(table):
    """Edge-case documents in several partitions, with extra columns to test name collisions."""
    return with_conflicting_columns(
        table(edge_case_documents(), DOCUMENTS_SCHEMA).repartition(3)
    )


@pytest.fixture
def no_docs(table):
    return table([], DOCUMENTS_SCHEMA)
