import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with ids 0, 1, ... and a column whose name the operators use."""
    def make(texts, ids=None):
        rows = [(i, t, "x") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, node string")
    return make
