import pytest
from hypothesis import HealthCheck, settings

from tests.llm.corpus import make_edge_case_documents, write_data_dir

# Disable Hypothesis timing checks, which are unreliable alongside a busy JVM.
settings.register_profile(
    "untimed",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        {"doc_id": n, "quality": 1, "toxic": int(n == 9)}
        for n in (*range(20), 3, 100, 999)
    ]
    labels += [
        {"doc_id": 4, "quality": 0, "toxic": 1},
        {"doc_id": 20, "quality": None, "toxic": None},
        {"doc_id": 21, "quality": -1, "toxic": 7},
        {"doc_id": None, "quality": 0, "toxic": 1},
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)
