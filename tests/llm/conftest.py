"""Fixtures that provide directories of corpus tables."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Nulls in every column, empty and long texts, duplicate rows and IDs, and name collisions."""
    return corpora.write(
        tmp_path_factory.mktemp("odd-corpus"), corpora.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample_data", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
