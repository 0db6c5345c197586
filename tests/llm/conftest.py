import pytest


@pytest.fixture()
def documents(spark):
    """A table of documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""

    def build(*rows):
        full = [(*row, None, None)[:4] if len(row) < 4 else row for row in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string")

    return build
