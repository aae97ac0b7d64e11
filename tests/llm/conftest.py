import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_texts


@pytest.fixture(scope="session")
def folder(captured):
    return captured / "sf0.01"


@pytest.fixture(scope="session")
def texts(folder):
    return read_texts(folder)


@pytest.fixture(scope="session")
def odd(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty(spark):
    return make_documents_df(spark, [])
