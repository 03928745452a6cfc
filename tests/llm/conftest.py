"""Shared DataFrame and vocabulary fixtures for the corpus tests."""

import pytest

from tests.llm import corpus
from tradegrain.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus.with_conflicting_columns(
        corpus.create_docs_df(spark, corpus.edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.create_docs_df(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_file()
