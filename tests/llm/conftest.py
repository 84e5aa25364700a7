import pytest


@pytest.fixture
def docs(spark):
    """Makes a documents table; every row is (doc_id, text) or (doc_id, text, lang, source)."""

    def make(*rows):
        full = [(*r, "en", "web")[:4] if len(r) == 2 else r for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string")

    return make
