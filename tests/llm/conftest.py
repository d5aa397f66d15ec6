import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, add_conflicting_columns


@pytest.fixture
def odd_documents(spark):
    """Edge-case documents: nulls in every column, empty and very long texts, ties, duplicates and conflicting column names."""
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
