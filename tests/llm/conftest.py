import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int, n_words string, kept string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table of (doc_id, text) or (doc_id, text, source), with columns that clash with results."""

    def make(rows):
        full = [(r[0], r[1], None if r[0] == 3 else "en", r[2] if len(r) > 2 else "a", None, "x", None) for r in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return make
