import pickle

import pytest
from pyspark import SparkContext

from tests.llm.corpus import write_corpus


@pytest.fixture(autouse=True)
def broadcasts_need_no_library_on_the_executors(monkeypatch):
    """Fail if a pickled broadcast value references the daytally package.

    Local workers can import the package, so the dependency would otherwise go undetected.
    """
    original_broadcast = SparkContext.broadcast

    def check_and_broadcast(sc, value):
        assert b"daytally" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", check_and_broadcast)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return str(write_corpus(tmp_path_factory.mktemp("awkward-corpus")))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return str(write_corpus(tmp_path_factory.mktemp("empty-corpus"), empty=True))


@pytest.fixture(
    scope="module", params=["awkward_corpus", "sample_tables", "empty_corpus"]
)
def corpus(request) -> str:
    """Parametrize a test over the edge-case, sample and empty corpus directories."""
    return request.getfixturevalue(request.param)
