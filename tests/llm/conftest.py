import pytest

from tests.llm.support import documents, make_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
