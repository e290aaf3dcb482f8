import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a table of documents from texts, with columns whose names
    the operators use inside."""

    def make(texts, ids=None):
        rows = [(i, text, "en", 0.5, 1) for i, text in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, start int")

    return make
