import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_df


@pytest.fixture(scope="session")
def corpus_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def odd_docs(spark):
    return make_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return make_df(spark, [])
